"""Reseller feeds: parse, validate whole files, and land accepted sales.

A file loads whole or not at all. Each line (CSV) or ``<transaction>`` record
(XML) is checked with Spark expressions; the per-file verdict is a partial
aggregate (a count of bad records per file), so no file's rows are ever
gathered in one place, and accepted rows are selected by a join against the
per-file verdicts, which AQE broadcasts when they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.functions.dates import parse_feed_date
from postmart.functions.keys import reseller_id_from_filename
from postmart.operators.relational import BROADCAST_MAX_ROWS, broadcast_if_small

# A quantity is an optional '-' and digits; an amount may add a '.' and digits.
QTY_PATTERN = r"^-?[0-9]+\z"
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"

# The end of a whole document: the closed root, then only blanks and comments.
XML_END = r"(?:</transactions\s*>|<transactions(?:\s[^<>]*)?/>)\s*(?:<!--(?:[^-]++|-(?!->))*+-->\s*)*\z"

FEED_SALE_COLUMNS = (
    "imported_file", "record_no", "reseller_id", "transaction_id", "product_name", "product_id", "qty",
    "total_amount", "sales_channel", "customer_first_name", "customer_last_name", "customer_email",
    "office_location", "bought_date", "loaded_timestamp",
)

# The XML feed's record, every leaf read as text so one bad value never hides the others.
XML_RECORD_DDL = (
    "_date STRING, `_reseller-id` STRING, transactionId STRING, productName STRING, productID STRING, "
    "qty STRING, totalAmount STRING, salesChannel STRING, "
    "customer STRUCT<firstname: STRING, lastname: STRING, email: STRING>, dateCreated STRING, seriesCity STRING"
)
XML_DOCUMENT_DDL = f"transaction ARRAY<STRUCT<{XML_RECORD_DDL}>>, _corrupt_record STRING"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}


def parse_quantity(text) -> Column:
    """Quantity text as int, NULL unless it is an optional '-' and digits (and fits)."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(QTY_PATTERN), text.try_cast("int"))


def parse_amount(text) -> Column:
    """Amount text as decimal(18,2) rounded half-up to cents, NULL unless it is an
    optional '-', digits and an optional fraction."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("decimal(18,2)"))


def _ok(*checks: Column) -> Column:
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return F.coalesce(ok, F.lit(False))


# ---------------------------------------------------------------- CSV feed

def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Typed CSV feed lines plus a ``bad`` flag.

    Input: ``file_name, line_no`` and the eleven raw text fields. Texts are kept
    exactly ('' stays ''); the reseller comes from the file name.
    """
    qty = parse_quantity("quantity")
    amount = parse_amount("total_amount")
    moment = parse_feed_date("created_date", "yyyy-MM-dd")
    good = _ok(qty.isNotNull(), amount.isNotNull(), moment.isNotNull())
    return lines.select(
        F.col("file_name").alias("imported_file"),
        F.col("line_no").alias("record_no"),
        reseller_id_from_filename("file_name").alias("reseller_id"),
        "transaction_id", "product_name", "product_id",
        qty.alias("qty"),
        amount.alias("total_amount"),
        "sales_channel", "customer_first_name", "customer_last_name", "customer_email",
        F.col("series_city").alias("office_location"),
        moment.cast("date").alias("bought_date"),
        (~good).alias("bad"),
    )


def csv_file_outcomes(parsed: DataFrame) -> DataFrame:
    """Per CSV file with data lines: ``record_count`` and ``bad_records``."""
    return parsed.groupBy(F.col("imported_file").alias("file_name")).agg(
        F.count(F.lit(1)).alias("record_count"),
        F.count_if(F.col("bad")).alias("bad_records"),
    )


# ---------------------------------------------------------------- XML feed

def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all task slots when the input has fewer partitions than the
    cluster's parallelism (a few large files), so CPU-heavy per-row work such as
    XML parsing runs on every core; otherwise leave the partitioning alone."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def parse_xml_documents(files: DataFrame) -> DataFrame:
    """One row per XML document: ``file_name``, ``well_formed`` and its ``records``.

    Parsed JVM-side with ``from_xml``; a document cut short, or with text after
    its root, is not well-formed. An empty ``<transactions>`` has no records.
    """
    files = spread(files)
    doc = F.from_xml(F.col("content"), XML_DOCUMENT_DDL, XML_OPTIONS)
    closed = F.col("content").rlike(XML_END) & (F.regexp_count("content", F.lit(r"</transactions\s*>")) <= 1)
    return (files.select("file_name", doc.alias("doc"), closed.alias("closed"))
            .select("file_name",
                    (F.col("doc._corrupt_record").isNull() & F.col("closed")).alias("well_formed"),
                    F.coalesce(F.col("doc.transaction"), F.array()).alias("records")))


def _blank_as_null(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def _record_ok(r: Column) -> Column:
    return _ok(parse_quantity(r["qty"]).isNotNull(), parse_amount(r["totalAmount"]).isNotNull(),
               parse_feed_date(r["dateCreated"], "yyyyMMdd").isNotNull())


def check_xml_documents(files: DataFrame) -> DataFrame:
    """Parse and judge each XML document in place (a document is one row, so no
    shuffle is needed): ``file_name, records, record_count, bad_records, accepted``.

    ``record_count`` and ``bad_records`` are NULL when the document is not
    well-formed; an empty document is accepted with no records.
    """
    docs = parse_xml_documents(files)
    recs = F.col("records")
    bad = F.aggregate(recs, F.lit(0).cast("bigint"),
                      lambda acc, r: acc + F.when(_record_ok(r), 0).otherwise(1))
    return docs.select(
        "file_name", "records",
        F.when(F.col("well_formed"), F.size(recs).cast("bigint")).alias("record_count"),
        F.when(F.col("well_formed"), bad).alias("bad_records"),
    ).withColumn("accepted", F.coalesce(F.col("bad_records") == 0, F.lit(False)))


def xml_records(documents: DataFrame) -> DataFrame:
    """Typed records of the accepted documents among the given checked ones,
    numbered from 1 in document order. Empty or missing element texts are NULL
    (the transaction id is kept as written).

    Rejected documents explode to no rows instead of being filtered out: a filter
    on the verdict would be pushed below the parse and make Spark parse every
    document again.
    """
    rec = F.col("r")
    records = F.when(F.col("accepted"), F.col("records")) if "accepted" in documents.columns else F.col("records")
    exploded = documents.select("file_name", F.posexplode(records).alias("pos", "r"),
                                *[c for c in documents.columns if c == "loaded_timestamp"])
    return exploded.select(
        F.col("file_name").alias("imported_file"),
        (F.col("pos") + 1).cast("int").alias("record_no"),
        rec["_reseller-id"].try_cast("bigint").alias("reseller_id"),
        rec["transactionId"].alias("transaction_id"),
        _blank_as_null(rec["productName"]).alias("product_name"),
        _blank_as_null(rec["productID"]).alias("product_id"),
        parse_quantity(rec["qty"]).alias("qty"),
        parse_amount(rec["totalAmount"]).alias("total_amount"),
        _blank_as_null(rec["salesChannel"]).alias("sales_channel"),
        _blank_as_null(rec["customer"]["firstname"]).alias("customer_first_name"),
        _blank_as_null(rec["customer"]["lastname"]).alias("customer_last_name"),
        _blank_as_null(rec["customer"]["email"]).alias("customer_email"),
        _blank_as_null(rec["seriesCity"]).alias("office_location"),
        parse_feed_date(rec["dateCreated"], "yyyyMMdd").cast("date").alias("bought_date"),
        *[F.col(c) for c in exploded.columns if c == "loaded_timestamp"],
    )


# ---------------------------------------------------------------- both feeds

def csv_outcomes(listing: DataFrame, csv_lines: DataFrame) -> DataFrame:
    """Verdicts of the listed CSV files; a listed file without lines is header-only (0 records)."""
    listed = listing.where(F.col("extension") == "csv").select("file_name", "extension")
    return (listed.join(csv_file_outcomes(parse_csv_lines(csv_lines)), "file_name", "left")
            .select("file_name", "extension",
                    F.coalesce("record_count", F.lit(0).cast("bigint")).alias("record_count"),
                    F.coalesce("bad_records", F.lit(0).cast("bigint")).alias("bad_records"))
            .withColumn("accepted", F.col("bad_records") == 0))


def xml_outcomes(listing: DataFrame, xml_files: DataFrame) -> DataFrame:
    """Verdicts of the listed XML files; a listed file without a document is unreadable."""
    listed = listing.where(F.col("extension") == "xml").select("file_name", "extension")
    checked = check_xml_documents(xml_files).drop("records")
    return (listed.join(checked, "file_name", "left")
            .select("file_name", "extension", "record_count", "bad_records",
                    F.coalesce("accepted", F.lit(False)).alias("accepted")))


def isolate_bad_files(listing: DataFrame, csv_lines: DataFrame, xml_files: DataFrame) -> DataFrame:
    """The verdict for every listed CSV and XML file.

    ``record_count`` is the number of data lines or ``<transaction>`` records (0
    for a header-only CSV file, NULL for XML that is not well-formed);
    ``bad_records`` counts those failing a rule; ``accepted`` is true exactly when
    the file is readable and has no bad record. Rejected file names form the
    quarantine list (:func:`quarantine`).
    """
    return csv_outcomes(listing, csv_lines).unionByName(xml_outcomes(listing, xml_files))


def quarantine(outcomes: DataFrame) -> DataFrame:
    """Names of the files rejected whole."""
    return outcomes.where(~F.col("accepted")).select("file_name", "extension", "record_count", "bad_records")


def accepted_csv_sales(csv_lines: DataFrame, files: DataFrame, loaded_timestamp: Column | None = None) -> DataFrame:
    """Every line of the given CSV files, typed, when the whole file is accepted.

    ``files`` names the files to land (``file_name``) and, unless
    ``loaded_timestamp`` is given, the ``loaded_timestamp`` of each. The verdict
    is a per-file partial aggregate joined back to the lines, which stay where they
    are unless there are very many files.
    """
    rows = parse_csv_lines(csv_lines)
    verdicts = csv_file_outcomes(rows).where(F.col("bad_records") == 0).select(
        F.col("file_name").alias("imported_file"))
    wanted = files.select(F.col("file_name").alias("imported_file"),
                          *([] if loaded_timestamp is not None else [F.col("loaded_timestamp")]))
    accepted = wanted.join(verdicts, "imported_file", "left_semi")
    few = wanted.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    landed = rows.join(F.broadcast(accepted) if few else accepted, "imported_file", "inner")
    if loaded_timestamp is not None:
        landed = landed.withColumn("loaded_timestamp", loaded_timestamp)
    return landed.select(*FEED_SALE_COLUMNS)


def accepted_xml_sales(xml_files: DataFrame, files: DataFrame, loaded_timestamp: Column | None = None) -> DataFrame:
    """Every record of the given XML documents, typed, when the whole document is accepted."""
    wanted = files.select("file_name", *([] if loaded_timestamp is not None else [F.col("loaded_timestamp")]))
    docs = check_xml_documents(xml_files).join(broadcast_if_small(wanted), "file_name", "inner")
    landed = xml_records(docs)
    if loaded_timestamp is not None:
        landed = landed.withColumn("loaded_timestamp", loaded_timestamp)
    return landed.select(*FEED_SALE_COLUMNS)


def landed_feed_sales(listing: DataFrame, csv_lines: DataFrame, xml_files: DataFrame, feed: str) -> DataFrame:
    """The landed rows of one feed ('csv' or 'xml') as the warehouse stages them:
    every record of every accepted file, stamped with the file's ``modified_at``."""
    files = (listing.where(F.col("extension") == feed)
             .select("file_name", F.col("modified_at").alias("loaded_timestamp")))
    if feed == "csv":
        return accepted_csv_sales(csv_lines, files)
    if feed == "xml":
        return accepted_xml_sales(xml_files, files)
    raise ValueError(f"unknown feed {feed!r}")


def rejection_reasons(listing: DataFrame, csv_lines: DataFrame, xml_files: DataFrame) -> DataFrame:
    """Why each rejected drop file was rejected: ``file_name, extension,
    record_count, bad_quantity, bad_amount, bad_date, unreadable``.

    CSV counts come from one partial aggregate per file; XML counts are computed
    inside each document's own row, so no document is shuffled."""
    parsed = parse_csv_lines(csv_lines)
    csv = (parsed.groupBy(F.col("imported_file").alias("file_name"))
           .agg(F.count(F.lit(1)).alias("record_count"),
                F.count_if(F.col("qty").isNull()).alias("bad_quantity"),
                F.count_if(F.col("total_amount").isNull()).alias("bad_amount"),
                F.count_if(F.col("bought_date").isNull()).alias("bad_date"))
           .withColumn("unreadable", F.lit(False)))
    docs = parse_xml_documents(xml_files)
    recs = F.col("records")

    def bad(test) -> Column:
        return F.when(F.col("well_formed"), F.size(F.filter(recs, test)).cast("bigint"))

    xml = docs.select(
        "file_name",
        F.when(F.col("well_formed"), F.size(recs).cast("bigint")).alias("record_count"),
        bad(lambda r: parse_quantity(r["qty"]).isNull()).alias("bad_quantity"),
        bad(lambda r: parse_amount(r["totalAmount"]).isNull()).alias("bad_amount"),
        bad(lambda r: parse_feed_date(r["dateCreated"], "yyyyMMdd").isNull()).alias("bad_date"),
        (~F.col("well_formed")).alias("unreadable"))
    cols = ["file_name", "extension", "record_count", "bad_quantity", "bad_amount", "bad_date", "unreadable"]
    listed = listing.select("file_name", "extension")
    csv_out = listed.where(F.col("extension") == "csv").join(csv, "file_name").select(*cols)
    xml_out = (listed.where(F.col("extension") == "xml").join(xml, "file_name", "left")
               .select("file_name", "extension", "record_count", "bad_quantity", "bad_amount", "bad_date",
                       F.coalesce("unreadable", F.lit(True)).alias("unreadable")))
    out = csv_out.unionByName(xml_out)
    rejected = (F.col("unreadable") | (F.col("bad_quantity") > 0) | (F.col("bad_amount") > 0)
                | (F.col("bad_date") > 0))
    return out.withColumn("_rejected", rejected).where("_rejected").drop("_rejected")
