"""The persons behind customer records.

Every reseller sale brings a customer record of its own, so one buyer has many. Two
records are one person when first name, last name and e-mail all agree in lower case
and without blanks around them. A record that lacks one of the three is a person alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.functions.dates import date_from_key
from postmart.operators.relational import broadcast_if_small

_IDENTITY = ["first_name", "last_name", "email"]


def identified(customers: DataFrame) -> DataFrame:
    """``customer_key`` and ``identity``, which is equal for all customers of one person.

    It is a digest, like the customer keys, so that names and e-mails are never shuffled.
    """
    parts = F.array(*(F.lower(F.trim(c)) for c in _IDENTITY))
    missing = F.exists(parts, lambda part: F.coalesce(part == "", F.lit(True)))
    known_by = F.when(missing, F.array("customer_key")).otherwise(parts)
    return customers.select("customer_key", F.unhex(F.md5(F.to_json(known_by))).alias("identity"))


def customer_persons(customers: DataFrame) -> DataFrame:
    """The person of every customer: ``customer_key`` and ``person_key``, the smallest customer key of the person."""
    rows = identified(customers)
    persons = rows.groupBy("identity").agg(F.min("customer_key").alias("person_key"))
    return rows.join(persons, "identity").select("customer_key", "person_key")


def profiles(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """One row per person: ``customers``, ``sales``, ``units``, ``total_amount``, ``first_bought``, ``last_bought``.

    Sales are summed per customer before customers meet their persons, so a person with
    very many records or sales is never gathered in one task. A person without sales
    has zeros and no dates; a missing amount counts as 0.
    """
    bought = sales.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("sales"), F.sum("qty").alias("units"), F.sum("total_amount").alias("total_amount"),
        F.min("bought_date_key").alias("first"), F.max("bought_date_key").alias("last"))

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return (identified(customers).join(bought, "customer_key", "left").groupBy("identity")
            .agg(F.min("customer_key").alias("person_key"), F.count(F.lit(1)).alias("customers"),
                 total("sales").alias("sales"), total("units").alias("units"),
                 total("total_amount").cast("decimal(18,2)").alias("total_amount"),
                 date_from_key(F.min("first")).alias("first_bought"), date_from_key(F.max("last")).alias("last_bought"))
            .drop("identity"))


def retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """How many of the persons who first bought in a month (``cohort``) buy in each later ``month``.

    One row per cohort and month up to the last sale: ``cohort_size``, ``active`` persons
    and their ``total_amount``, both 0 in a month in which none of them bought.
    """
    month = F.trunc(date_from_key("bought_date_key"), "month")
    customer = F.unhex(F.md5("customer_key")).alias("customer")  # half as long as the key, which sales are shuffled by
    monthly = (sales.select(customer, month.alias("month"), "total_amount").where("month IS NOT NULL")
               .join(identified(customers).select(customer, "identity"), "customer")
               .groupBy("identity", "month").agg(F.sum("total_amount").alias("amount")))
    cohort = F.min("month").over(Window.partitionBy("identity"))  # a row per month and person
    found = (monthly.withColumn("cohort", cohort).groupBy("cohort", "month")
             .agg(F.count(F.lit(1)).alias("active"), F.sum("amount").alias("amount")))
    # At most one row per pair of months from here on. A cohort keeps its months in a map, so that sales are read once.
    in_month = F.map_from_entries(F.collect_list(F.struct("month", F.struct("active", "amount"))))
    cohorts = found.groupBy("cohort").agg(in_month.alias("in_month"), F.max("month").alias("last"))
    last = F.max("last").over(Window.partitionBy(F.lit(0)))
    months = F.explode(F.sequence("cohort", "last", F.expr("interval 1 month")))
    bought = F.try_element_at("in_month", F.col("month"))
    return (cohorts.withColumn("last", last).select("cohort", "in_month", months.alias("month"))
            .select("cohort", "month", F.try_element_at("in_month", F.col("cohort"))["active"].alias("cohort_size"),
                    F.coalesce(bought["active"], F.lit(0)).alias("active"),
                    F.coalesce(bought["amount"], F.lit(0)).cast("decimal(18,2)").alias("total_amount")))


def bought_together(customers: DataFrame, sales: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of product names that the same persons bought: their buyers and ``lift``, how many
    times more persons bought both than if one had nothing to do with the other.

    A person counts once for a name. Persons who bought the same names are counted
    together before pairs are formed, and there are never more pairs than the catalogue
    has, so what is shuffled stays small however much one person buys. Until then a
    name is stood for by the smallest product key that has it.
    """
    item = F.min("product_key").over(Window.partitionBy("product_name"))
    catalogue = products.select("product_key", F.when(F.col("product_name").isNotNull(), item).alias("item"), "product_name")
    baskets = (sales.select("customer_key", "product_key").join(identified(customers), "customer_key")
               .join(broadcast_if_small(catalogue.select("product_key", "item")), "product_key")
               .groupBy("identity").agg(F.sort_array(F.collect_set("item")).alias("items"))
               .groupBy("items").agg(F.count(F.lit(1)).alias("persons")))
    first = baskets.select("persons", "items", F.posexplode("items").alias("place", "item_a"))
    pairs = (first.select("persons", "item_a", F.explode(F.slice("items", F.col("place") + 2, F.size("items"))).alias("item_b"))
             .groupBy("item_a", "item_b").agg(F.sum("persons").alias("buyers_both")))
    single = (baskets.select("persons", F.explode("items").alias("product_key")).groupBy("product_key")
              .agg(F.sum("persons").alias("buyers")).join(catalogue, "product_key"))
    everyone = F.broadcast(baskets.agg(F.sum("persons").alias("everyone")))
    sides = [single.select(F.col("item").alias(f"item_{k}"), F.struct(F.col("product_name").alias("name"), "buyers").alias(k))
             for k in "ab"]
    a, b = F.least("a", "b"), F.greatest("a", "b")  # in the order of their names
    lift = F.col("buyers_both").cast("double") * F.col("everyone") / (F.col("buyers_a").cast("double") * F.col("buyers_b"))
    return (pairs.join(sides[0], "item_a").join(sides[1], "item_b").join(everyone)
            .select(a["name"].alias("product_a"), b["name"].alias("product_b"), a["buyers"].alias("buyers_a"),
                    b["buyers"].alias("buyers_b"), "buyers_both", "everyone")
            .select("product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift")))
