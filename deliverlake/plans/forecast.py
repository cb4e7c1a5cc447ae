"""Expected orders of every restaurant for each hour of the coming week.

Most restaurants get few orders in any one hour, so their own hourly means are
mostly noise. Each restaurant therefore starts from the daily rhythm of all
restaurants, scaled to its own number of orders, and moves away from it as far as
its orders justify: the counts are taken as Poisson, their means as spread around
the common rhythm by a gamma distribution, whose width is measured over all
restaurants. The less restaurants truly differ, the more they share. Weekdays
raise or lower all hours alike, shrunk the same way.

Orders are counted once, by restaurant and hour; everything after works on these
counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.operators.versions import current_orders
from deliverlake.session import run_folder
from deliverlake.sources.landed import read_table

ORIGIN = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)
DAYS = 21
_HOUR = 3_600_000_000


def _micros(t: dt.datetime) -> int:
    return int(t.timestamp()) * 1_000_000


def hourly_counts(orders: DataFrame, start: dt.datetime, hours: int) -> DataFrame:
    """``restaurantId, slot, orders``: current orders in each of the ``hours`` from ``start`` that has any."""
    micros = F.unix_micros("timestamp") - _micros(start)
    placed = current_orders(orders, ["restaurantId"]).where(F.col("restaurantId").isNotNull() & (micros >= 0) & (micros < hours * _HOUR))
    return placed.groupBy("restaurantId", F.floor(micros / _HOUR).cast("int").alias("slot")).agg(F.count("*").alias("orders"))


def shared_strength(counts: DataFrame, seen: str, expected: str) -> DataFrame:
    """One row, ``strength``: how many expected orders outweigh what was seen.

    Counts scatter by chance as much as their mean; what they scatter beyond that
    is true difference. Without any, the strength is beyond all counts.
    """
    chance = F.sum(F.pow(F.col(seen) - F.col(expected), 2) - F.col(expected))
    return counts.agg((F.sum(F.pow(expected, 2)) / chance).alias("ratio")).select(
        F.when(F.col("ratio") > 0, F.least("ratio", F.lit(1e9))).otherwise(1e9).alias("strength")
    )


def _shrunk(seen: Column, expected: Column, strength: Column) -> Column:
    return expected * (seen + strength) / (expected + strength)


def forecast_orders(counts: DataFrame, origin: dt.datetime = ORIGIN, days: int = DAYS) -> DataFrame:
    """``restaurantId, hour_start, expected_orders, baseline`` for the 168 hours from ``origin``.

    ``counts`` are the ``hourly_counts`` of the ``days`` (whole weeks) before
    ``origin``; they are read several times. Restaurants with an order then are
    covered. ``baseline`` is the restaurant's mean in the same hour of day.
    """
    spark = counts.sparkSession
    totals = counts.groupBy("restaurantId").agg(F.sum("orders").alias("total"))
    everything = totals.agg(F.sum("total").alias("all_orders"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    weekdays = spark.range(7).select(F.col("id").cast("int").alias("weekday"))

    # Tables of 24, 7 and 1 rows are joined to the others whole.
    by_hour = counts.groupBy((F.col("slot") % 24).alias("hour")).agg(F.sum("orders").alias("hour_orders"))
    rhythm = F.broadcast(hours.join(by_hour, "hour", "left").crossJoin(everything).select("hour", (F.coalesce("hour_orders", F.lit(0)) / F.col("all_orders")).alias("hour_share")))
    own = counts.groupBy("restaurantId", (F.col("slot") % 24).alias("hour")).agg(F.sum("orders").alias("seen"))
    grid = totals.join(rhythm).join(own, ["restaurantId", "hour"], "left").select(
        "restaurantId", "hour", F.coalesce("seen", F.lit(0)).alias("seen"), (F.col("total") * F.col("hour_share")).alias("expected")
    )
    mean = _shrunk(F.col("seen"), F.col("expected"), F.col("strength")) / days
    daily = grid.join(F.broadcast(shared_strength(grid, "seen", "expected"))).select("restaurantId", "hour", mean.alias("mean"), (F.col("seen") / days).alias("baseline"))

    by_day = counts.groupBy((F.floor(F.col("slot") / 24) % 7).cast("int").alias("weekday")).agg(F.sum("orders").alias("seen"))
    week = weekdays.join(by_day, "weekday", "left").crossJoin(everything).select("weekday", F.coalesce("seen", F.lit(0)).alias("seen"), (F.col("all_orders") / 7).alias("expected"))
    factor = _shrunk(F.col("seen"), F.col("expected"), F.col("strength")) / F.col("expected")
    week = F.broadcast(week.join(F.broadcast(shared_strength(week, "seen", "expected"))).select("weekday", factor.alias("factor")))

    start = F.timestamp_micros(F.lit(_micros(origin)) + (F.col("weekday") * 24 + F.col("hour")).cast("long") * _HOUR)
    return daily.join(week).select("restaurantId", start.alias("hour_start"), (F.col("mean") * F.col("factor")).alias("expected_orders"), "baseline")


def forecast_errors(orders: DataFrame, forecast: DataFrame, origin: dt.datetime = ORIGIN) -> DataFrame:
    """One row, ``forecast_error, baseline_error``: mean squared differences from the orders placed in the week."""
    placed = hourly_counts(orders, origin, 168).withColumn("hour_start", F.timestamp_micros(F.lit(_micros(origin)) + F.col("slot").cast("long") * _HOUR))
    both = forecast.join(placed, ["restaurantId", "hour_start"], "left").withColumn("orders", F.coalesce("orders", F.lit(0)))
    error = lambda c: F.avg(F.pow(F.col(c) - F.col("orders"), 2))
    return both.agg(error("expected_orders").alias("forecast_error"), error("baseline").alias("baseline_error"))


def restaurant_demand_forecast(spark: SparkSession, root: str, origin: dt.datetime = ORIGIN, out: str | None = None) -> DataFrame:
    """Expected orders per restaurant and hour of the week from ``origin``; its errors are written beside it."""
    folder = out or run_folder(spark, "demand-forecast")
    orders = read_table(spark, root, "order_placed_events")
    hourly_counts(orders, origin - dt.timedelta(days=DAYS), 24 * DAYS).write.parquet(f"{folder}/counts")
    forecast_orders(spark.read.parquet(f"{folder}/counts"), origin).write.parquet(f"{folder}/forecast")
    forecast = spark.read.parquet(f"{folder}/forecast")
    forecast_errors(orders, forecast, origin).write.parquet(f"{folder}/errors")
    return forecast.drop("baseline")
