"""The demand forecast: at least as good as hourly means, on the tables and on invented orders."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from deliverlake.plans import forecast


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_error_is_at_most_the_baseline(spark, tmp_path, folder):
    out = str(tmp_path / "out")
    rows = forecast.restaurant_demand_forecast(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), out=out)
    (errors,) = spark.read.parquet(f"{out}/errors").collect()
    assert 0 < errors.forecast_error <= errors.baseline_error
    n = rows.select("restaurantId").distinct().count()
    assert rows.count() == 168 * n == rows.select("restaurantId", "hour_start").distinct().count()
    assert rows.where("expected_orders is null or expected_orders < 0").isEmpty()


def test_restaurants_keep_a_rhythm_of_their_own(spark):
    """Two invented restaurants: one sells at noon, one at night, both enough to show it."""
    rng, rows = np.random.default_rng(1), []
    for day in range(28):
        for hour in range(24):
            for name, peak in (("noon", 12), ("night", 23)):
                for i in range(rng.poisson(20 if hour == peak else 1)):
                    at = forecast.ORIGIN + dt.timedelta(days=day - 21, hours=hour, seconds=i)
                    rows.append((f"{name}{len(rows)}", at, 1.0, name))
    rows.append(("later", forecast.ORIGIN, 1.0, "opens this week"))
    orders = spark.createDataFrame(rows, "orderId string, timestamp timestamp, totalAmount double, restaurantId string")
    past = lambda rows: forecast.hourly_counts(rows, forecast.ORIGIN - dt.timedelta(days=21), 24 * 21)
    found = forecast.forecast_orders(past(orders))
    means = {(r.restaurantId, r.hour): r.m for r in found.groupBy("restaurantId", F.hour("hour_start").alias("hour")).agg(F.avg("expected_orders").alias("m")).collect()}
    assert {name for name, _ in means} == {"noon", "night"}
    assert means["noon", 12] > 15 and means["night", 12] < 3 and means["night", 23] > 15
    assert forecast.forecast_orders(past(orders.limit(0))).isEmpty()
