"""Declared schemas of the landing tables and of the star schema.

Nothing is inferred: every read names its schema, so a malformed or
drifting source fails loudly instead of changing types silently.
"""

from __future__ import annotations

import re

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_SIMPLE: dict[str, DataType] = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "date": DateType(),
    "timestamp_ntz": TimestampNTZType(), "boolean": BooleanType(), "double": DoubleType(),
}


def _type(name: str) -> DataType:
    m = re.fullmatch(r"decimal\((\d+),(\d+)\)", name)
    return DecimalType(int(m.group(1)), int(m.group(2))) if m else _SIMPLE[name]


def columns(spec: str) -> StructType:
    """A flat schema from 'name type, name type' (simple types and decimals only),
    usable before any Spark session exists."""
    fields = []
    for item in spec.split(", "):
        name, dtype = item.strip().split(" ", 1)
        fields.append(StructField(name, _type(dtype.strip())))
    return StructType(fields)

MONEY = "decimal(18,2)"
RATE = "decimal(5,4)"

TXN_SNAPSHOTS = columns(
    "transaction_id bigint, customer_id string, product_id string, amount decimal(18,2), qty int, "
    "channel_id string, bought_date date, loaded_timestamp timestamp_ntz"
)
CUSTOMER_SNAPSHOTS = columns(
    "customer_id string, first_name string, last_name string, email string, loaded_timestamp timestamp_ntz"
)
PRODUCT_SNAPSHOTS = columns(
    "product_id string, name string, city string, price decimal(18,2), loaded_timestamp timestamp_ntz"
)
CHANNEL_SNAPSHOTS = columns(
    "channel_id string, channel_name string, loaded_timestamp timestamp_ntz"
)
RESELLER_SNAPSHOTS = columns(
    "reseller_id bigint, reseller_name string, commission_pct decimal(5,4), loaded_timestamp timestamp_ntz"
)
CITIES = columns("id int, cityname string, countryname string, regionname string")

# The eleven CSV fields, in header order, kept as raw text.
CSV_FIELDS = (
    "transaction_id", "product_name", "product_id", "quantity", "total_amount", "sales_channel",
    "customer_first_name", "customer_last_name", "customer_email", "series_city", "created_date",
)
# The header line every reseller CSV file starts with.
CSV_HEADER = (
    "Transaction ID,Product name,Product ID,Quantity,Total amount,Sales Channel,"
    "Customer First Name,Customer Last Name,Customer Email,Series City,Created Date"
)
CSV_FEED_LINES = columns(
    "file_name string, line_no int, " + ", ".join(f"{c} string" for c in CSV_FIELDS)
)
XML_FEED_FILES = columns("file_name string, content string")
FEED_LISTING = columns(
    "path string, file_name string, extension string, size_bytes bigint, modified_at timestamp_ntz"
)
FILE_REGISTRY = columns(
    "filename string, extension string, load_date timestamp_ntz, processed boolean, validated boolean"
)

SALE_OFFICES = columns("reseller_id bigint, transaction_id string, office_city string")
CITY_COORDINATES = columns("city_id bigint, latitude double, longitude double")

LANDING = {
    "txn_snapshots": TXN_SNAPSHOTS,
    "customer_snapshots": CUSTOMER_SNAPSHOTS,
    "product_snapshots": PRODUCT_SNAPSHOTS,
    "channel_snapshots": CHANNEL_SNAPSHOTS,
    "reseller_snapshots": RESELLER_SNAPSHOTS,
    "cities": CITIES,
    "csv_feed_lines": CSV_FEED_LINES,
    "xml_feed_files": XML_FEED_FILES,
    "feed_listing": FEED_LISTING,
    "file_registry": FILE_REGISTRY,
    "sale_offices": SALE_OFFICES,
    "city_coordinates": CITY_COORDINATES,
}

# One landed reseller sale, as both feeds produce it after parsing.
FEED_SALE = columns(
    "imported_file string, record_no int, reseller_id bigint, transaction_id string, product_name string, "
    "product_id string, qty int, total_amount decimal(18,2), sales_channel string, customer_first_name string, "
    "customer_last_name string, customer_email string, office_location string, bought_date date, "
    "loaded_timestamp timestamp_ntz"
)

# Star schema.
FACT_COLUMNS = (
    "transaction_id", "sales_agent_key", "customer_key", "product_key", "channel_key", "bought_date_key",
    "geography_key", "total_amount", "qty", "price", "commission_pct", "commission_paid",
)
FACT_SALES = columns(
    "transaction_id string, sales_agent_key bigint, customer_key string, product_key string, "
    "channel_key string, bought_date_key int, geography_key int, total_amount decimal(18,2), qty int, "
    "price decimal(18,2), commission_pct decimal(5,4), commission_paid decimal(18,2), "
    "loaded_timestamp timestamp_ntz"
)
DIM_GEOGRAPHY = columns(
    "geography_key int, city_name string, country_name string, region_name string"
)
DIM_PRODUCT = columns(
    "product_key string, original_product_id string, product_name string, geography_key int, "
    "price decimal(18,2), loaded_timestamp timestamp_ntz"
)
DIM_CHANNEL = columns(
    "channel_key string, original_channel_id string, channel_name string, loaded_timestamp timestamp_ntz"
)
DIM_SALES_AGENT = columns(
    "sales_agent_key bigint, original_reseller_id bigint, reseller_name string, commission_pct decimal(5,4), "
    "loaded_timestamp timestamp_ntz"
)
DIM_CUSTOMER = columns(
    "customer_key string, original_customer_id string, first_name string, last_name string, email string, "
    "sales_agent_key bigint, loaded_timestamp timestamp_ntz"
)

# Sales held back because a member they name is unknown.
HELD_SALES = columns(
    "feed string, transaction_id string, sales_agent_key bigint, missing_member string, held_since timestamp_ntz"
)
CUSTOMER_HISTORY = columns(
    "customer_id string, first_name string, last_name string, email string, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, is_current boolean"
)
