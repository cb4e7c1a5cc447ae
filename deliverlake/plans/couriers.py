"""Courier analytics over the landed ``partner_location_events`` pings.

One courier can send a large share of all pings, so nothing here partitions
a window by courier. Consecutive pings are paired over range partitions of
``(courier, time)``, which split a hot courier into many balanced tasks, and
the pairs that cross a partition boundary are completed from a one-row-per-
partition summary (see ``deliverlake.operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.functions.geo import haversine_km
from deliverlake.functions.time import utc_date, utc_hour, utc_hour_start
from deliverlake.operators.merge import distinct_rows
from deliverlake.operators.sequences import gap_sessions, with_previous
from deliverlake.operators.versions import latest_by_key
from deliverlake.sources.landed import read_table

PINGS = "partner_location_events"
SESSION_GAP_SECONDS = 30 * 60


def load_pings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, PINGS)


def distinct_pings(pings: DataFrame, columns: list) -> DataFrame:
    """``columns`` of the pings with exact repeated rows counted once."""
    return distinct_rows(pings, columns)


def courier_latest_location(spark: SparkSession, root: str) -> DataFrame:
    """Each courier's latest ping: position, status, order and the number of pings seen."""
    p = load_pings(spark, root).where(
        F.col("partnerId").isNotNull() & F.col("timestamp").isNotNull() & F.col("newLocation").isNotNull()
    ).select("partnerId", "timestamp", "updateTime", "newLocation", "status", "orderId")
    latest = latest_by_key(
        p, ["partnerId"], [F.col("timestamp"), F.col("updateTime")], extra_aggs={"pings": F.count(F.lit(1))}
    )
    return latest.select(
        "partnerId",
        F.col("timestamp").alias("seen_at"),
        F.col("newLocation.lat").alias("lat"),
        F.col("newLocation.lon").alias("lon"),
        "status",
        "orderId",
        "pings",
    )


def courier_daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Kilometres each courier travelled per UTC day, summed over consecutive pings."""
    p = (
        load_pings(spark, root)
        .where(
            F.col("partnerId").isNotNull()
            & F.col("timestamp").isNotNull()
            & F.col("newLocation.lat").isNotNull()
            & F.col("newLocation.lon").isNotNull()
        )
    )
    p = distinct_pings(
        p,
        [
            "partnerId",
            "timestamp",
            utc_date("timestamp").alias("day"),
            F.col("newLocation.lat").cast("double").alias("lat"),
            F.col("newLocation.lon").cast("double").alias("lon"),
        ],
    )
    paired = with_previous(p, keys=["partnerId", "day"], order=["timestamp", "lat", "lon"], carry=["lat", "lon"])
    step = haversine_km(F.col("prev.lat"), F.col("prev.lon"), F.col("lat"), F.col("lon"))
    paired = paired.withColumn("step", F.when(F.col("prev").isNotNull(), step).otherwise(F.lit(0.0)))
    return paired.groupBy("partnerId", "day").agg(
        F.count(F.lit(1)).alias("pings"),
        F.sum("step").alias("km"),
        F.min("timestamp").alias("first_ping"),
        F.max("timestamp").alias("last_ping"),
    )


def courier_shift_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Working sessions per courier: pings separated by quiet gaps of at least ``gap_seconds``."""
    p = load_pings(spark, root).where(F.col("partnerId").isNotNull() & F.col("timestamp").isNotNull())
    p = distinct_pings(p, ["partnerId", "timestamp", "orderId"])
    s = gap_sessions(p, key="partnerId", ts="timestamp", gap_seconds=gap_seconds)
    return s.groupBy("partnerId", "session_start").agg(
        F.max("timestamp").alias("last_ping"),
        F.count(F.lit(1)).alias("pings"),
        F.countDistinct("orderId").alias("orders"),
    )


def courier_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of reported speed per courier (negative = unknown)."""
    p = load_pings(spark, root).where(F.col("partnerId").isNotNull() & (F.col("speed") >= 0))
    speed = F.col("speed").cast("double")
    q = F.percentile_approx(speed, [0.5, 0.95], 1000)
    out = p.groupBy("partnerId").agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max(speed).alias("max_speed"))
    return out.select("partnerId", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "max_speed")


def courier_utilisation_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Per hour of day, how many couriers on duty carry an order, pooled over all dates.

    A courier is on duty in a calendar hour with a ping in it, and carries if one of those pings names an order.
    """
    pings = load_pings(spark, root).where(F.col("partnerId").isNotNull() & F.col("timestamp").isNotNull())
    duty = pings.groupBy("partnerId", utc_hour_start("timestamp").alias("hour_start")).agg(
        F.max(F.col("orderId").isNotNull().cast("int")).alias("carries")
    )
    return duty.groupBy(utc_hour("hour_start").alias("hour")).agg(
        F.count(F.lit(1)).alias("active"), F.sum("carries").alias("carrying"), F.avg("carries").alias("share")
    )


# --- reference SQL (DuckDB over views named after the tables) -----------------

COURIER_LATEST_LOCATION_SQL = """
WITH p AS (SELECT * FROM partner_location_events
           WHERE partnerId IS NOT NULL AND "timestamp" IS NOT NULL AND newLocation IS NOT NULL),
     c AS (SELECT partnerId, count(*) AS pings FROM p GROUP BY 1),
     l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY partnerId
                                                     ORDER BY "timestamp" DESC, updateTime DESC NULLS LAST) = 1)
SELECT l.partnerId, l."timestamp" AS seen_at, l.newLocation.lat AS lat, l.newLocation.lon AS lon,
       l.status, l.orderId, c.pings
FROM l JOIN c ON l.partnerId = c.partnerId
"""

COURIER_SHIFT_SESSIONS_SQL = """
WITH p AS (SELECT DISTINCT * FROM partner_location_events WHERE partnerId IS NOT NULL AND "timestamp" IS NOT NULL),
     s AS (SELECT partnerId, "timestamp" AS ts, orderId,
                  CASE WHEN lag("timestamp") OVER w IS NULL
                         OR epoch_us("timestamp") - epoch_us(lag("timestamp") OVER w) >= 1800000000
                       THEN 1 ELSE 0 END AS start
           FROM p WINDOW w AS (PARTITION BY partnerId ORDER BY "timestamp")),
     g AS (SELECT *, sum(start) OVER (PARTITION BY partnerId ORDER BY ts, start DESC
                                     ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT partnerId, min(ts) AS session_start, max(ts) AS last_ping, count(*) AS pings,
       count(DISTINCT orderId) AS orders
FROM g
GROUP BY partnerId, sid
"""

COURIER_DAILY_DISTANCE_SQL = """
WITH p AS (SELECT DISTINCT * FROM partner_location_events
           WHERE partnerId IS NOT NULL AND "timestamp" IS NOT NULL
             AND newLocation.lat IS NOT NULL AND newLocation.lon IS NOT NULL),
     q AS (SELECT partnerId, "timestamp" AS ts,
                  DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000.0) AS INTEGER) AS day,
                  CAST(newLocation.lat AS DOUBLE) AS lat, CAST(newLocation.lon AS DOUBLE) AS lon
           FROM p),
     s AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
           FROM q WINDOW w AS (PARTITION BY partnerId, day ORDER BY ts, lat, lon))
SELECT partnerId, day, count(*) AS pings,
       sum(CASE WHEN plat IS NULL THEN 0.0 ELSE
           2 * 6371.0 * asin(sqrt(least(1.0,
               pow(sin(radians(lat - plat) / 2), 2)
               + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2)))) END) AS km,
       min(ts) AS first_ping, max(ts) AS last_ping
FROM s
GROUP BY 1, 2
"""

COURIER_UTILISATION_BY_HOUR_SQL = """
WITH duty AS (SELECT partnerId, epoch_us("timestamp") // 3600000000 AS hours, max(CAST(orderId IS NOT NULL AS INTEGER)) AS carries
              FROM partner_location_events
              WHERE partnerId IS NOT NULL AND "timestamp" IS NOT NULL
              GROUP BY 1, 2)
SELECT CAST(hours % 24 AS INTEGER) AS hour, count(*) AS active, CAST(sum(carries) AS BIGINT) AS carrying, avg(carries) AS share
FROM duty
GROUP BY 1
"""
