"""Structured Streaming: land drop files once as they arrive, and fold landed
sales into the warehouse micro-batch by micro-batch.

Progress follows arrival (file modification time, landing order), never sale
dates, so a late sale is always accepted and no watermark is used.
"""
