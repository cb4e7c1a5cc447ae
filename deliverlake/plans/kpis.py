"""The marketplace's key figures per day, as a table whose days are replaced one by one.

Everything counts on the day an order was placed, in its current version. The
table is partitioned by day; a run overwrites only the days that its result holds,
so a nightly run may be repeated, or cover just the last days, without doubling any.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.functions.time import minutes_between, utc_date
from deliverlake.operators.merge import distinct_rows
from deliverlake.operators.versions import current_orders
from deliverlake.session import run_folder
from deliverlake.sources.landed import read_table

COLUMNS = "orders bigint, customers bigint, new_customers bigint, revenue double, delivered bigint, door_minutes double, reviewed bigint, mean_rating double, day date"


def daily_kpis(orders: DataFrame, deliveries: DataFrame, reviews: DataFrame, since: dt.date | None = None) -> DataFrame:
    """One row per day with orders, from ``since`` on (all days if not given)."""
    placed = current_orders(orders, ["customerId"]).where(F.col("timestamp").isNotNull())
    placed = placed.withColumn("day", utc_date("timestamp"))
    wanted = F.lit(True) if since is None else F.col("day") >= F.lit(since)

    arrivals = deliveries.where("orderId is not null").groupBy("orderId").agg(F.min("actualDeliveryTime").alias("arrived"), F.lit(True).alias("delivered"))
    ratings = distinct_rows(reviews.where("orderId is not null"), ["orderId", F.col("overallRating").cast("double").alias("rating")])
    ratings = ratings.groupBy("orderId").agg(F.sum("rating").alias("rating"), F.count("rating").alias("rated"), F.lit(True).alias("reviewed"))
    joined = placed.where(wanted).join(arrivals, "orderId", "left").join(ratings, "orderId", "left")
    figures = joined.groupBy("day").agg(
        F.count("*").alias("orders"),
        F.sum("totalAmount").alias("revenue"),
        F.count("delivered").alias("delivered"),
        F.avg(minutes_between("arrived", "timestamp")).alias("door_minutes"),
        F.count("reviewed").alias("reviewed"),
        (F.sum("rating") / F.nullif(F.sum("rated"), F.lit(0))).alias("mean_rating"),
    )
    # Customers are counted apart from orders, once for each day they ordered on.
    days = placed.where("customerId is not null").groupBy("customerId", "day").count()
    first = days.groupBy("customerId").agg(F.min("day").alias("first_day"))
    customers = days.where(wanted).groupBy("day").agg(F.count("*").alias("customers"))
    new = first.groupBy(F.col("first_day").alias("day")).agg(F.count("*").alias("new_customers"))
    counted = figures.join(customers, "day", "left").join(new, "day", "left").na.fill(0, ["customers", "new_customers"])
    return counted.select(*[c.split()[0] for c in COLUMNS.split(", ")])


def replace_days(spark: SparkSession, folder: str, kpis: DataFrame) -> DataFrame:
    """Write ``kpis`` over the same days of the table in ``folder`` and return the whole table.

    There is one small row a day, so each day is one small file.
    """
    kpis.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(folder)
    return spark.read.schema(COLUMNS).parquet(folder)


def marketplace_daily_kpis(spark: SparkSession, root: str, out: str | None = None, since: dt.date | None = None) -> DataFrame:
    """Orders, customers, revenue, delivery minutes and ratings per day.

    With ``out``, the days from ``since`` on are replaced in the table standing there.
    """
    tables = (read_table(spark, root, t) for t in ("order_placed_events", "order_delivery_events", "review_events"))
    table = replace_days(spark, out or run_folder(spark, "daily-kpis"), daily_kpis(*tables, since=since))
    return table.select("day", *[c for c in table.columns if c != "day"])


MARKETPLACE_DAILY_KPIS_SQL = """
WITH v AS (SELECT *, CAST("timestamp" AS DATE) AS placed_on
           FROM (SELECT * FROM order_placed_events WHERE orderId IS NOT NULL
                 QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY "timestamp" DESC NULLS LAST, totalAmount DESC NULLS LAST) = 1)
           WHERE "timestamp" IS NOT NULL),
     a AS (SELECT orderId, min(actualDeliveryTime) AS arrived FROM order_delivery_events WHERE orderId IS NOT NULL GROUP BY 1),
     r AS (SELECT orderId, sum(CAST(overallRating AS DOUBLE)) AS rating, count(overallRating) AS rated
           FROM (SELECT DISTINCT * FROM review_events) WHERE orderId IS NOT NULL GROUP BY 1),
     f AS (SELECT customerId, min(placed_on) AS placed_on FROM v WHERE customerId IS NOT NULL GROUP BY 1),
     n AS (SELECT placed_on, count(*) AS new_customers FROM f GROUP BY 1)
SELECT v.placed_on AS day, count(*) AS orders, count(DISTINCT customerId) AS customers, coalesce(any_value(new_customers), 0) AS new_customers,
       sum(totalAmount) AS revenue, count(a.orderId) AS delivered,
       avg((epoch_us(arrived) - epoch_us("timestamp")) / 60000000.0) AS door_minutes,
       count(r.orderId) AS reviewed, sum(rating) / nullif(sum(rated), 0) AS mean_rating
FROM v LEFT JOIN a USING (orderId) LEFT JOIN r USING (orderId) LEFT JOIN n ON v.placed_on = n.placed_on
GROUP BY v.placed_on
"""
