"""Raw JSON documents: keep each XML sale record as one JSON text, land it
unparsed, and flatten it into typed columns later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmart.functions.dates import parse_feed_date
from postmart.sources.feeds import FEED_SALE_COLUMNS, parse_amount, parse_quantity

# Stands in for an element that is present but empty while the document is
# serialised, so that it becomes JSON null while a missing element is left out.
_EMPTY = "@@postmart:empty-element@@"

DOCUMENT_DDL = (
    "`@date` STRING, `@reseller-id` STRING, transactionId STRING, productName STRING, productID STRING, "
    "qty STRING, totalAmount STRING, salesChannel STRING, "
    "customer STRUCT<firstname: STRING, lastname: STRING, email: STRING>, dateCreated STRING, seriesCity STRING"
)


def _leaf(c: Column) -> Column:
    return F.when(c == "", F.lit(_EMPTY)).otherwise(c)


def record_to_json(r: Column) -> Column:
    """One parsed XML record (see ``feeds.XML_RECORD_DDL``) as JSON text.

    Attributes are keyed '@date' and '@reseller-id'; every leaf is a JSON string
    holding the unescaped text; a missing element is an absent key and an empty
    element is null. Non-ASCII text is written as is.
    """
    cust = r["customer"]
    customer = F.when(cust.isNotNull(), F.struct(
        _leaf(cust["firstname"]).alias("firstname"), _leaf(cust["lastname"]).alias("lastname"),
        _leaf(cust["email"]).alias("email")))
    doc = F.struct(
        _leaf(r["_date"]).alias("@date"), _leaf(r["_reseller-id"]).alias("@reseller-id"),
        _leaf(r["transactionId"]).alias("transactionId"), _leaf(r["productName"]).alias("productName"),
        _leaf(r["productID"]).alias("productID"), _leaf(r["qty"]).alias("qty"),
        _leaf(r["totalAmount"]).alias("totalAmount"), _leaf(r["salesChannel"]).alias("salesChannel"),
        customer.alias("customer"), _leaf(r["dateCreated"]).alias("dateCreated"),
        _leaf(r["seriesCity"]).alias("seriesCity"))
    return F.replace(F.to_json(doc), F.lit(f'"{_EMPTY}"'), F.lit("null"))


def xml_documents_as_json(checked_documents: DataFrame) -> DataFrame:
    """``imported_file, record_no, data``: one JSON text per record of the accepted
    documents among the given checked XML documents, numbered from 1 in document order."""
    records = F.when(F.col("accepted"), F.col("records"))
    return (checked_documents.select("file_name", F.posexplode(records).alias("pos", "r"))
            .select(F.col("file_name").alias("imported_file"), (F.col("pos") + 1).cast("int").alias("record_no"),
                    record_to_json(F.col("r")).alias("data")))


def xml_to_json_lines(documents: DataFrame, path: str) -> None:
    """Write documents as newline-delimited JSON, one object per line:
    ``{"imported_file": ..., "record_no": ..., "document": {...}}``."""
    head = F.to_json(F.struct("imported_file", "record_no"))
    line = F.concat(F.expr("substr({0}, 1, length({0}) - 1)".format("_head")), F.lit(',"document":'),
                    F.col("data"), F.lit("}"))
    documents.select(head.alias("_head"), "data").select(line.alias("value")).write.mode("errorifexists").text(path)


def land_json_documents(spark, path: str, loaded_at: str) -> DataFrame:
    """Read newline-delimited JSON documents as text and keep each document
    unparsed in ``data``, with its file and record number and the load time."""
    lines = spark.read.text(path)
    return lines.select(
        F.get_json_object("value", "$.imported_file").alias("imported_file"),
        F.get_json_object("value", "$.record_no").cast("int").alias("record_no"),
        F.get_json_object("value", "$.document").alias("data"),
        F.lit(loaded_at).cast("timestamp_ntz").alias("loaded_timestamp"))


def append_documents(landed: DataFrame, table_path: str) -> DataFrame:
    """Append landed documents to the raw-document table and return the whole table."""
    landed.write.mode("append").parquet(table_path)
    return landed.sparkSession.read.schema(landed.schema).parquet(table_path)


def flatten_reseller_documents(documents: DataFrame) -> DataFrame:
    """Typed sale columns from landed JSON documents (``imported_file, record_no,
    data, loaded_timestamp``). An absent, null or unconvertible value is NULL;
    texts are kept exactly; the date is the yyyyMMdd part of 'dateCreated'."""
    d = F.from_json("data", DOCUMENT_DDL)
    doc = F.col("_doc")
    parsed = documents.withColumn("_doc", d)
    return parsed.select(
        "imported_file", "record_no",
        doc["@reseller-id"].try_cast("bigint").alias("reseller_id"),
        doc["transactionId"].alias("transaction_id"),
        doc["productName"].alias("product_name"),
        doc["productID"].alias("product_id"),
        parse_quantity(doc["qty"]).alias("qty"),
        parse_amount(doc["totalAmount"]).alias("total_amount"),
        doc["salesChannel"].alias("sales_channel"),
        doc["customer"]["firstname"].alias("customer_first_name"),
        doc["customer"]["lastname"].alias("customer_last_name"),
        doc["customer"]["email"].alias("customer_email"),
        doc["seriesCity"].alias("office_location"),
        parse_feed_date(doc["dateCreated"], "yyyyMMdd").cast("date").alias("bought_date"),
        "loaded_timestamp",
    ).select(*FEED_SALE_COLUMNS)
