"""Staging: the latest version of each landed member, conformed customers and
fact-shaped sales resolved from the three feeds.

Dimension lookups (products, channels, resellers) are small and bounded by the
catalogue; they are broadcast only after a size check. Sales and customers
grow with the data and are joined by shuffle (AQE re-plans at run time).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmart.functions.dates import date_key
from postmart.functions.keys import commission_paid, customer_natural_id, surrogate_key
from postmart.operators.relational import broadcast_if_small, latest_per_key

# Agent key of direct (non-reseller) sales, and the reseller part of a direct customer's hash.
DIRECT_AGENT = -1
DIRECT_RESELLER_PART = 0

# What tells that every member of a matched sale was found.
DIRECT_RESOLVED = "_product AND _channel AND _customer"
FEED_RESOLVED = "_product AND _channel AND _agent"

# Lookups of the product catalogue, channels and resellers stay far below this.
LOOKUP_MAX_ROWS = 100_000


def _lookup(df: DataFrame, max_rows: int, checked: bool) -> DataFrame:
    """Broadcast a lookup: directly when its size was already checked, else after a check."""
    return F.broadcast(df) if checked else broadcast_if_small(df, max_rows)


def lookups_are_small(products: DataFrame, channels: DataFrame, resellers: DataFrame) -> bool:
    """Whether the staged lookups are within their broadcast bounds (one count each)."""
    return all(df.limit(LOOKUP_MAX_ROWS + 1).count() <= LOOKUP_MAX_ROWS for df in (products, channels, resellers))


def stage_products(products: DataFrame, cities: DataFrame) -> DataFrame:
    """Join each landed product version to the city lookup on the exact city name,
    then keep the latest matching version per product.

    A product whose newest version names an unknown city keeps its older matching
    version; one with no matching version is absent.
    """
    geo = broadcast_if_small(cities.select(F.col("cityname").alias("city"), F.col("id").alias("geography_key")),
                             LOOKUP_MAX_ROWS)
    matched = products.join(geo, "city", "inner").select(
        "product_id", "name", "city", "price", "loaded_timestamp", "geography_key")
    latest = latest_per_key(matched, "product_id", by="loaded_timestamp")
    return latest.select("product_id", "name", "city", "price", "geography_key", "loaded_timestamp")


def stage_channels(channels: DataFrame) -> DataFrame:
    """The most recently landed version of each channel."""
    return latest_per_key(channels, "channel_id")


def stage_resellers(resellers: DataFrame) -> DataFrame:
    """The most recently landed version of each reseller, with its name and commission rate."""
    return latest_per_key(resellers, "reseller_id")


def latest_direct_customers(customers: DataFrame) -> DataFrame:
    """The latest version per customer_id of the customer snapshots."""
    return latest_per_key(customers, "customer_id")


def latest_direct_sales(transactions: DataFrame) -> DataFrame:
    """The latest version per transaction_id of the OLTP sale snapshots."""
    return latest_per_key(transactions, "transaction_id")


def latest_feed_sales(landed: DataFrame) -> DataFrame:
    """The latest landed version per (transaction_id, reseller_id): greatest
    loaded_timestamp, then greatest line or record number."""
    return latest_per_key(landed, ["transaction_id", "reseller_id"], by=["loaded_timestamp", "record_no"])


def latest_of_feeds(csv_landed: DataFrame, xml_landed: DataFrame) -> DataFrame:
    """:func:`latest_feed_sales` of both feeds in one pass, with two more columns: ``feed``
    ('csv' or 'xml'), and ``newest``, false where the other feed has a later version of the sale."""
    keys = ["transaction_id", "reseller_id"]
    order = ["loaded_timestamp", "record_no"]
    order += [c for c in csv_landed.columns if c not in keys + order]
    both = (csv_landed.withColumn("feed", F.lit("csv"))
            .unionByName(xml_landed.withColumn("feed", F.lit("xml"))))
    latest = both.groupBy(*keys).agg(*(F.max(F.when(F.col("feed") == feed, F.struct(*order))).alias(feed)
                                       for feed in ("csv", "xml")))
    csv_wins = F.col("csv") >= F.col("xml")  # NULL when only one feed has the sale
    versions = F.array(*(F.struct(F.lit(feed).alias("feed"), F.coalesce(newest, F.lit(True)).alias("newest"),
                                  F.col(feed).alias("sale")) for feed, newest in (("csv", csv_wins), ("xml", ~csv_wins))))
    return (latest.select(*keys, F.inline(versions)).where("sale IS NOT NULL")
            .select(*keys, "feed", "newest", "sale.*").select(*csv_landed.columns, "feed", "newest"))


def unknown_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """The ``customer_id`` values of direct sales that no customer has. Only ids are
    shuffled, and there are few such customers however many sales there are."""
    return (sales.select("customer_id").where("customer_id IS NOT NULL").distinct()
            .join(customers.select("customer_id"), "customer_id", "left_anti"))


def direct_customer_key(customer_id) -> F.Column:
    """Hash key of a direct customer: MD5 of '0-<customer_id>'."""
    return surrogate_key(F.lit(DIRECT_RESELLER_PART), customer_id)


def reseller_customer_key(reseller_id, transaction_id) -> F.Column:
    """Hash key of a reseller customer: MD5 of '<reseller>-<reseller>-<transaction>'."""
    return surrogate_key(reseller_id, customer_natural_id(reseller_id, transaction_id))


def attach_sales_agent(customers: DataFrame, resellers: DataFrame, lookups_checked: bool = False) -> DataFrame:
    """Add ``sales_agent_key``: the customer's ``reseller_id`` when that reseller is
    staged, else -1 (no agent)."""
    agents = _lookup(resellers.select("reseller_id", F.lit(True).alias("_agent")), LOOKUP_MAX_ROWS, lookups_checked)
    return (customers.join(agents, "reseller_id", "left")
            .withColumn("sales_agent_key", F.when(F.col("_agent"), F.col("reseller_id"))
                        .otherwise(F.lit(DIRECT_AGENT)).cast("bigint"))
            .drop("_agent"))


def conform_customers(customers: DataFrame, landed_feeds: DataFrame, resellers: DataFrame,
                      lookups_checked: bool = False, latest_inputs: bool = False) -> DataFrame:
    """Direct and reseller customers in one shape: customer_key, original_customer_id,
    first_name, last_name, email, sales_agent_key.

    Direct customers: latest snapshot version, agent -1. Reseller customers: one
    per latest landed sale, natural id '<reseller>-<transaction>', agent the
    reseller when it is staged, else -1. ``landed_feeds`` holds the landed rows
    of both feeds; ``resellers`` the staged resellers. With ``latest_inputs`` the
    customers and landed rows given are already the latest versions.
    """
    known = customers if latest_inputs else latest_direct_customers(customers)
    latest = landed_feeds if latest_inputs else latest_feed_sales(landed_feeds)
    direct = known.select(
        direct_customer_key(F.col("customer_id")).alias("customer_key"),
        F.col("customer_id").alias("original_customer_id"),
        "first_name", "last_name", "email",
        F.lit(DIRECT_AGENT).cast("bigint").alias("sales_agent_key"))
    return direct.unionByName(conform_feed_customers(latest, resellers, lookups_checked))


def conform_feed_customers(landed: DataFrame, resellers: DataFrame, lookups_checked: bool = False, extra=()) -> DataFrame:
    """The customer of each landed reseller sale, with ``extra`` columns of the sale."""
    return (attach_sales_agent(landed, resellers, lookups_checked)
            .select(reseller_customer_key(F.col("reseller_id"), F.col("transaction_id")).alias("customer_key"),
                    customer_natural_id(F.col("reseller_id"), F.col("transaction_id")).alias("original_customer_id"),
                    F.col("customer_first_name").alias("first_name"),
                    F.col("customer_last_name").alias("last_name"),
                    F.col("customer_email").alias("email"),
                    "sales_agent_key", *extra))


# ------------------------------------------------------------------ matching

def _product_lookup(products: DataFrame) -> DataFrame:
    """One lookup keyed both by product id and by product name.

    A name shared by several products resolves to the one with the smallest
    number n of 'PA<n>'.
    """
    cols = ["product_id", "geography_key", "price"]
    by_id = products.select(F.concat(F.lit("id:"), "product_id").alias("_pkey"), *cols)
    number = F.regexp_extract("product_id", r"^PA([0-9]+)$", 1).try_cast("decimal(38,0)")
    pick = F.min(F.struct(number.isNull().alias("no_n"), number.alias("n"), *[F.col(c) for c in cols]))
    by_name = (products.groupBy("name").agg(pick.alias("_p"))
               .select(F.concat(F.lit("name:"), "name").alias("_pkey"), *[F.col(f"_p.{c}").alias(c) for c in cols]))
    return by_id.unionByName(by_name)


def _sale_product_key(product_id, product_name) -> F.Column:
    pid = F.col(product_id)
    return F.when(pid.isNull() | (pid == ""), F.concat(F.lit("name:"), F.col(product_name))) \
        .otherwise(F.concat(F.lit("id:"), pid))


def _channel_by_name(channels: DataFrame) -> DataFrame:
    """Channel id per channel name (the smallest id if a name repeats)."""
    return channels.groupBy("channel_name").agg(F.min("channel_id").alias("channel_key"))


def _feed_channel_name(sales_channel) -> F.Column:
    """Feeds write 'CHweb'; one leading 'CH' is removed (case-sensitive)."""
    c = F.col(sales_channel)
    return F.when(c.startswith("CH"), F.substr(c, F.lit(3))).otherwise(c)


def match_direct_sales(latest: DataFrame, products: DataFrame, channels: DataFrame,
                       customers: DataFrame, lookups_checked: bool = False,
                       unknown: DataFrame | None = None) -> DataFrame:
    """Latest direct sales with their matched members (NULL when not matched).

    With ``unknown``, their :func:`unknown_customers`, sales are not shuffled to meet the customers.
    """
    prod = _lookup(products.select("product_id", "geography_key", "price", F.lit(True).alias("_product")),
                   LOOKUP_MAX_ROWS, lookups_checked)
    chan = _lookup(channels.select("channel_id", F.lit(True).alias("_channel")), LOOKUP_MAX_ROWS, lookups_checked)
    matched = latest.join(prod, "product_id", "left").join(chan, "channel_id", "left")
    if unknown is None:
        return matched.join(customers.select("customer_id", F.lit(True).alias("_customer")), "customer_id", "left")
    gone = broadcast_if_small(unknown.select("customer_id", F.lit(True).alias("_unknown")))
    known = F.col("customer_id").isNotNull() & F.col("_unknown").isNull()
    return matched.join(gone, "customer_id", "left").withColumn("_customer", F.when(known, F.lit(True))).drop("_unknown")


def _kept(landing_time: bool, customer_id: bool) -> list[str]:
    return ["loaded_timestamp"] * landing_time + ["customer_id"] * customer_id


def fact_customer_key() -> F.Column:
    """The customer key of resolved sales that kept their ``customer_id``, which reseller sales lack."""
    return (F.when(F.col("customer_id").isNotNull(), direct_customer_key(F.col("customer_id")))
            .otherwise(reseller_customer_key(F.col("sales_agent_key"), F.col("transaction_id"))))


def _fact_select(df: DataFrame, extra=()) -> DataFrame:
    return df.select(
        F.col("transaction_id").cast("string").alias("transaction_id"),
        F.col("sales_agent_key").cast("bigint"),
        "customer_key",
        F.col("product_key").cast("string"),
        F.col("channel_key").cast("string"),
        F.col("bought_date_key").cast("int"),
        F.col("geography_key").cast("int"),
        F.col("total_amount").cast("decimal(18,2)"),
        F.col("qty").cast("int"),
        F.col("price").cast("decimal(18,2)"),
        F.col("commission_pct").cast("decimal(5,4)"),
        F.col("commission_paid").cast("decimal(18,2)"),
        *extra)


def resolve_direct_sales(transactions: DataFrame, products: DataFrame, channels: DataFrame,
                         customers: DataFrame, keep_landing_time: bool = False, latest_inputs: bool = False,
                         lookups_checked: bool = False, unknown: DataFrame | None = None,
                         keep_customer_id: bool = False) -> DataFrame:
    """Fact-shaped rows for the latest version of each direct sale.

    Products, channels and customers are matched on exact ids (``products`` and
    ``channels`` staged, ``customers`` the customer snapshots); a NULL or unknown
    id drops the sale. Price and geography are the staged product's; agent -1,
    no commission. With ``latest_inputs`` the sales and customers given are
    already the latest versions (as the refresh stages them once), and ``unknown``
    may hold the :func:`unknown_customers` of the sales.
    """
    latest = transactions if latest_inputs else latest_direct_sales(transactions)
    known = customers if latest_inputs else latest_direct_customers(customers)
    m = match_direct_sales(latest, products, channels, known, lookups_checked, unknown)
    return direct_fact_rows(m.where(DIRECT_RESOLVED), _kept(keep_landing_time, keep_customer_id))


def direct_fact_rows(matched: DataFrame, extra=()) -> DataFrame:
    """Matched direct sales in the shape of the fact, with ``extra`` columns after it."""
    rows = matched.select(
        "transaction_id",
        F.lit(DIRECT_AGENT).alias("sales_agent_key"),
        direct_customer_key(F.col("customer_id")).alias("customer_key"),
        F.col("product_id").alias("product_key"),
        F.col("channel_id").alias("channel_key"),
        date_key(F.col("bought_date")).alias("bought_date_key"),
        "geography_key",
        F.col("amount").alias("total_amount"),
        "qty", "price",
        F.lit(None).alias("commission_pct"),
        F.lit(None).alias("commission_paid"),
        *extra)
    return _fact_select(rows, extra)


def match_feed_sales(latest: DataFrame, products: DataFrame, channels: DataFrame,
                     resellers: DataFrame, lookups_checked: bool = False) -> DataFrame:
    """Latest feed sales with their matched members (NULL when not matched)."""
    prod = _lookup(_product_lookup(products).withColumn("_product", F.lit(True)), 2 * LOOKUP_MAX_ROWS,
                   lookups_checked)
    chan = _lookup(_channel_by_name(channels).withColumn("_channel", F.lit(True)), LOOKUP_MAX_ROWS,
                   lookups_checked)
    agents = _lookup(resellers.select("reseller_id", "commission_pct", F.lit(True).alias("_agent")),
                     LOOKUP_MAX_ROWS, lookups_checked)
    return (latest.withColumn("_pkey", _sale_product_key("product_id", "product_name"))
            .withColumn("channel_name", _feed_channel_name("sales_channel"))
            .drop("product_id")
            .join(prod, "_pkey", "left")
            .join(chan, "channel_name", "left")
            .join(agents, "reseller_id", "left"))


def resolve_feed_sales(landed: DataFrame, products: DataFrame, channels: DataFrame, resellers: DataFrame,
                       keep_landing_time: bool = False, lookups_checked: bool = False,
                       latest_inputs: bool = False, keep_customer_id: bool = False) -> DataFrame:
    """Fact-shaped rows for the latest landed version of each reseller sale.

    Product by exact id, or by exact name when the id is empty; channel by name
    after removing one leading 'CH'; agent and commission rate from the staged
    reseller. Unmatched sales drop. Commission is amount times rate, half-up to cents.
    With ``latest_inputs`` the rows given are already the latest versions.
    """
    m = match_feed_sales(landed if latest_inputs else latest_feed_sales(landed), products, channels, resellers, lookups_checked)
    return feed_fact_rows(m.where(FEED_RESOLVED), _kept(keep_landing_time, keep_customer_id))


def feed_fact_rows(matched: DataFrame, extra=()) -> DataFrame:
    """Matched reseller sales in the shape of the fact, with ``extra`` columns after it. They have no ``customer_id``."""
    rows = matched.withColumn("customer_id", F.lit(None).cast("string")).select(
        "transaction_id",
        F.col("reseller_id").alias("sales_agent_key"),
        reseller_customer_key(F.col("reseller_id"), F.col("transaction_id")).alias("customer_key"),
        F.col("product_id").alias("product_key"),
        "channel_key",
        date_key(F.col("bought_date")).alias("bought_date_key"),
        "geography_key", "total_amount", "qty", "price", "commission_pct",
        commission_paid(F.col("total_amount"), F.col("commission_pct")).alias("commission_paid"),
        *extra)
    return _fact_select(rows, extra)


def resolve_csv_sales(landed: DataFrame, products: DataFrame, channels: DataFrame, resellers: DataFrame,
                      keep_landing_time: bool = False, lookups_checked: bool = False) -> DataFrame:
    """CSV reseller sales resolved into fact rows (the reseller comes from the file name)."""
    return resolve_feed_sales(landed, products, channels, resellers, keep_landing_time, lookups_checked)


def resolve_xml_sales(landed: DataFrame, products: DataFrame, channels: DataFrame, resellers: DataFrame,
                      keep_landing_time: bool = False, lookups_checked: bool = False) -> DataFrame:
    """XML reseller sales resolved into fact rows (the reseller comes from the record)."""
    return resolve_feed_sales(landed, products, channels, resellers, keep_landing_time, lookups_checked)


def union_sales(*resolved: DataFrame) -> DataFrame:
    """All resolved sales of the three feeds, by column name, duplicates kept."""
    return reduce(lambda a, b: a.unionByName(b), resolved)


def unmatched_sales(transactions: DataFrame, customers: DataFrame, csv_landed: DataFrame, xml_landed: DataFrame,
                    products: DataFrame, channels: DataFrame, resellers: DataFrame, latest_inputs: bool = False,
                    lookups_checked: bool = False, feeds_latest: DataFrame | None = None,
                    unknown: DataFrame | None = None) -> DataFrame:
    """The latest sales that the member joins drop, one row each: ``feed``,
    ``transaction_id``, ``sales_agent_key`` (-1 for direct sales), ``reason`` (the
    first member, in the order product, channel, customer, agent, that finds no
    match; direct sales have no agent check, feed sales no customer check) and
    the ids as landed (``product_id``, ``channel``, ``customer_id``), with
    ``bought_date``. What is already staged may be given: :func:`latest_of_feeds` and
    the :func:`unknown_customers`."""
    latest = transactions if latest_inputs else latest_direct_sales(transactions)
    known = customers if latest_inputs else latest_direct_customers(customers)
    direct = match_direct_sales(latest, products, channels, known, lookups_checked, unknown)
    direct_reason = (F.when(F.col("_product").isNull(), "product").when(F.col("_channel").isNull(), "channel")
                     .when(F.col("_customer").isNull(), "customer"))
    parts = [direct.select(F.lit("direct").alias("feed"), F.col("transaction_id").cast("string"),
                           F.lit(DIRECT_AGENT).cast("bigint").alias("sales_agent_key"),
                           direct_reason.alias("reason"), "product_id", F.col("channel_id").alias("channel"),
                           "customer_id", "bought_date")]
    feed_reason = (F.when(F.col("_product").isNull(), "product").when(F.col("_channel").isNull(), "channel")
                   .when(F.col("_agent").isNull(), "agent"))
    if feeds_latest is None:
        feeds_latest = union_sales(*(latest_feed_sales(landed).withColumn("feed", F.lit(name))
                                     for name, landed in (("csv", csv_landed), ("xml", xml_landed))))
    m = match_feed_sales(feeds_latest.withColumn("_landed_product_id", F.col("product_id")), products, channels,
                         resellers, lookups_checked)
    parts.append(m.select("feed", "transaction_id", F.col("reseller_id").cast("bigint").alias("sales_agent_key"),
                          feed_reason.alias("reason"), F.col("_landed_product_id").alias("product_id"),
                          F.col("sales_channel").alias("channel"), F.lit(None).cast("string").alias("customer_id"),
                          "bought_date"))
    return reduce(lambda a, b: a.unionByName(b), parts).where(F.col("reason").isNotNull())


def unmatched_sales_audit(transactions: DataFrame, customers: DataFrame, csv_landed: DataFrame,
                          xml_landed: DataFrame, products: DataFrame, channels: DataFrame,
                          resellers: DataFrame, latest_inputs: bool = False, lookups_checked: bool = False,
                          feeds_latest: DataFrame | None = None, unknown: DataFrame | None = None) -> DataFrame:
    """Latest sales that the inner joins drop, counted by feed and by the first member
    (product, channel, customer, agent) that finds no match."""
    dropped = unmatched_sales(transactions, customers, csv_landed, xml_landed, products, channels, resellers,
                              latest_inputs, lookups_checked, feeds_latest, unknown)
    return dropped.groupBy("feed", "reason").agg(F.count(F.lit(1)).alias("sales"))
