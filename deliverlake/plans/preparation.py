"""How long restaurants really take to prepare orders, against what they declare."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.functions.time import minutes_between, utc_date
from deliverlake.operators.versions import current_entities
from deliverlake.sources.landed import read_table


def preparation_minutes(started: DataFrame, ready: DataFrame) -> DataFrame:
    """``restaurantId, start, minutes`` of every order, from its earliest start to its earliest time ready for pickup.

    Both sides are reduced to one row per order before they are joined. Orders
    without a start, a ready time or a restaurant are left out.
    """
    first = F.min(F.struct("prepStartTime", F.col("restaurantId").isNull().alias("unnamed"), "restaurantId")).alias("first")
    starts = started.where("orderId is not null and prepStartTime is not null").groupBy("orderId").agg(first)
    ends = ready.where("orderId is not null and pickupTime is not null").groupBy("orderId").agg(F.min("pickupTime").alias("ready"))
    return (
        starts.where("first.restaurantId is not null")
        .join(ends, "orderId")
        .select("first.restaurantId", F.col("first.prepStartTime").alias("start"), minutes_between("ready", "first.prepStartTime").alias("minutes"))
    )


def restaurant_prep_time_drift(spark: SparkSession, root: str) -> DataFrame:
    """Measured preparation minutes per restaurant and week next to the declared average."""
    orders = preparation_minutes(read_table(spark, root, "order_preparation_events"), read_table(spark, root, "order_ready_events"))
    measured = orders.groupBy("restaurantId", F.trunc(utc_date("start"), "week").alias("week")).agg(
        F.count(F.lit(1)).alias("orders"), F.avg("minutes").alias("measured_minutes")
    )
    declared = current_entities(read_table(spark, root, "restaurant_created_events"), ["avgPrepTime"]).select(
        F.col("id").alias("restaurantId"), F.col("avgPrepTime").alias("declared_minutes")
    )
    return measured.join(declared, "restaurantId", "left").withColumn("drift_minutes", F.col("measured_minutes") - F.col("declared_minutes"))


RESTAURANT_PREP_TIME_DRIFT_SQL = """
WITH s AS (SELECT orderId, restaurantId, prepStartTime FROM order_preparation_events
           WHERE orderId IS NOT NULL AND prepStartTime IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY prepStartTime, restaurantId NULLS LAST) = 1),
     e AS (SELECT orderId, min(pickupTime) AS ready FROM order_ready_events GROUP BY 1),
     m AS (SELECT restaurantId, CAST(date_trunc('week', prepStartTime) AS DATE) AS week, count(*) AS orders,
                  avg((epoch_us(ready) - epoch_us(prepStartTime)) / 6e7) AS measured_minutes
           FROM s JOIN e USING (orderId) WHERE restaurantId IS NOT NULL AND ready IS NOT NULL GROUP BY 1, 2),
     c AS (SELECT id, avgPrepTime FROM restaurant_created_events WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC NULLS LAST) = 1)
SELECT m.*, c.avgPrepTime AS declared_minutes, measured_minutes - c.avgPrepTime AS drift_minutes
FROM m LEFT JOIN c ON m.restaurantId = c.id
"""
