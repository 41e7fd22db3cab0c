"""Column functions: keys, safe arithmetic, dates, URLs, text and geometry.

Each takes and returns Columns built from Spark's own expressions, so they stay
inside whole-stage code generation and need no Python at run time.
"""

from postmart.functions.arithmetic import safe_add, safe_divide, safe_subtract, width_bucket
from postmart.functions.dates import date_key, intervals_between, parse_feed_date
from postmart.functions.geo import haversine_distance
from postmart.functions.keys import (
    commission_paid,
    customer_natural_id,
    reseller_id_from_filename,
    surrogate_key,
)
from postmart.functions.text import slugify
from postmart.functions.web import url_host, url_parameter, url_path

__all__ = [
    "commission_paid", "customer_natural_id", "date_key", "haversine_distance", "intervals_between",
    "parse_feed_date", "reseller_id_from_filename", "safe_add", "safe_divide", "safe_subtract", "slugify",
    "surrogate_key", "url_host", "url_parameter", "url_path", "width_bucket",
]
