"""Warehouse plans: staging, dimension and fact loads, reports and the nightly refresh."""
