"""Analyses of the resolved sales: distances, prices on the day of sale, the wide
dashboard table and unusual days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmart.functions.geo import haversine_distance
from postmart.functions.dates import date_from_key
from postmart.operators.relational import broadcast_if_small
from postmart.plans.reports import DIM_MAX_ROWS

#: Days before a day that it is compared with, and the standard deviations it may differ by.
BASELINE_DAYS, MAX_DEVIATIONS = 28, 3


def product_distances(sales: DataFrame, offices: DataFrame, cities: DataFrame, coordinates: DataFrame) -> DataFrame:
    """Distance from the office that took each reseller sale to the city of its product.

    One row per sale. An office is known by its exact city name (of cities that share
    a name, the smallest id counts). Without an office, its city or a coordinate the
    distance is NULL.
    """
    places = cities.join(coordinates, cities["id"] == coordinates["city_id"], "left").select(
        "id", "cityname", "latitude", "longitude")
    named = places.groupBy("cityname").agg(F.min(F.struct("id", "latitude", "longitude")).alias("office"))
    per_sale = (offices.groupBy("transaction_id", F.col("reseller_id").alias("sales_agent_key"))
                .agg(F.max("office_city").alias("office_city")))
    named = broadcast_if_small(named.withColumnRenamed("cityname", "office_city"), DIM_MAX_ROWS)
    targets = broadcast_if_small(places.select(F.col("id").alias("geography_key"), F.col("cityname").alias("product_city"),
                                               "latitude", "longitude"), DIM_MAX_ROWS)
    ends = ("office.latitude", "office.longitude", "latitude", "longitude")
    return (sales.select("transaction_id", "sales_agent_key", "geography_key")
            .join(per_sale, ["transaction_id", "sales_agent_key"], "left")
            .join(named, "office_city", "left").join(targets, "geography_key", "left")
            .select("transaction_id", "sales_agent_key", "office_city", "product_city",
                    haversine_distance(*ends).alias("distance_mi"), haversine_distance(*ends, unit="km").alias("distance_km")))


def wrong_prices(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Sales whose amount is missing or is not the quantity times the price on the day of sale.

    ``products`` holds every landed product version. A nightly load carries the state
    of the day before, so the latest version loaded by the end of the following day was
    in force; before a product's first load its earliest version counts. The versions
    of a product travel as one array, so a sale never meets more than one row.
    """
    versions = (products.groupBy("product_id", "loaded_timestamp")
                .agg(F.max(F.struct("name", "city", "price")).alias("version"))
                .groupBy(F.col("product_id").alias("product_key"))
                .agg(F.sort_array(F.collect_list(F.struct("loaded_timestamp", F.col("version.price").alias("price"))))
                     .alias("versions")))
    end = F.date_add("bought_date", 2).cast("timestamp_ntz")
    in_force = F.filter("versions", lambda v: v["loaded_timestamp"] < end)
    in_force = F.coalesce(F.try_element_at(in_force, F.lit(-1)), F.get("versions", F.lit(0)))
    return (sales.withColumn("bought_date", date_from_key("bought_date_key"))
            .join(broadcast_if_small(versions, DIM_MAX_ROWS), "product_key", "left")
            .withColumn("price_in_force", in_force["price"])
            .withColumn("expected_amount", (F.col("qty") * F.col("price_in_force")).cast("decimal(18,2)"))
            .where(F.col("total_amount").isNull() | ~F.col("total_amount").eqNullSafe(F.col("expected_amount")))
            .select("transaction_id", "sales_agent_key", "product_key", "bought_date", "qty", "total_amount",
                    "price_in_force", "expected_amount",
                    (F.col("total_amount") - F.col("expected_amount")).cast("decimal(18,2)").alias("difference")))


def dashboard_sales(tables: dict[str, DataFrame]) -> DataFrame:
    """Every sale of the warehouse with the names of its members: one row per fact row.

    ``tables`` holds the warehouse tables by name. Members that are missing, and the
    calendar columns of dates outside the calendar, are NULL.
    """
    def names(table: str, *columns: str) -> DataFrame:
        return broadcast_if_small(tables[table].select(*columns), DIM_MAX_ROWS)

    products = tables["dim_product"].select("product_key", "product_name", "geography_key").join(
        names("dim_geography", "geography_key", "city_name", "country_name", "region_name"), "geography_key", "left")
    return (tables["fact_sales"].drop("geography_key")
            .join(tables["dim_customer"].select("customer_key", "first_name", "last_name"), "customer_key", "left")
            .join(names("dim_sales_agent", "sales_agent_key", "reseller_name"), "sales_agent_key", "left")
            .join(names("dim_channel", "channel_key", "channel_name"), "channel_key", "left")
            .join(broadcast_if_small(products, DIM_MAX_ROWS), "product_key", "left")
            .join(names("dim_date", F.col("date_key").alias("bought_date_key"), "year_actual", "week_of_year", "weekend_indr"),
                  "bought_date_key", "left")
            .select("transaction_id", "sales_agent_key", "reseller_name", "channel_name", "product_name", "city_name",
                    "country_name", "region_name", "first_name", "last_name", date_from_key("bought_date_key").alias("bought_date"),
                    "year_actual", "week_of_year", "weekend_indr", "qty", "total_amount", "commission_paid"))


def unusual_days(fact: DataFrame, products: DataFrame, geography: DataFrame) -> DataFrame:
    """Days on which a region sold far more or fewer units than in the four weeks before.

    A day is compared with the mean and the sample standard deviation of the 28 days
    before it, days without sales included; the first 28 days are not judged. The
    comparison is made in whole numbers, so a day at exactly three deviations never
    appears. The fact is reduced to units per product and day before any join.
    """
    per_product = fact.groupBy("product_key", "bought_date_key").agg(F.sum("qty").alias("units"))
    daily = (per_product
             .join(broadcast_if_small(products.select("product_key", "geography_key"), DIM_MAX_ROWS), "product_key")
             .join(broadcast_if_small(geography.select("geography_key", "region_name"), DIM_MAX_ROWS), "geography_key")
             .groupBy("region_name", date_from_key("bought_date_key").alias("sale_date")).agg(F.sum("units").alias("units")))
    first, last = fact.agg(F.min(date_from_key("bought_date_key")), F.max(date_from_key("bought_date_key"))).first()
    every_day = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    spine = daily.select("region_name").distinct().select("region_name", F.explode(every_day).alias("sale_date"))
    before = Window.partitionBy("region_name").orderBy("sale_date").rowsBetween(-BASELINE_DAYS, -1)
    units = F.col("units").cast("decimal(18,0)")
    days = F.lit(BASELINE_DAYS).cast("decimal(2,0)")
    judged = (spine.join(daily, ["region_name", "sale_date"], "left")
              .withColumn("units", F.coalesce("units", F.lit(0)).cast("bigint"))
              .select("region_name", "sale_date", "units", F.avg("units").over(before).alias("baseline_mean"),
                      F.stddev_samp("units").over(before).alias("baseline_stddev"),
                      F.count("*").over(before).alias("_days"), F.sum(units).over(before).alias("_sum"),
                      F.sum(units * units).over(before).alias("_squares"))
              .where(F.col("_days") == BASELINE_DAYS))
    # |units - mean| > k * stddev, squared and multiplied by days^2 * (days - 1)
    off = days * units - F.col("_sum")
    spread = days * F.col("_squares") - F.col("_sum") * F.col("_sum")
    return (judged.where(off * off * (BASELINE_DAYS - 1) > spread * (MAX_DEVIATIONS ** 2 * BASELINE_DAYS))
            .select("region_name", "sale_date", "units", "baseline_mean", "baseline_stddev"))
