"""Predicting order-to-door minutes from distance, hour, preparation time and courier.

Rows join each current order version to its restaurant's catalogue entry, its
first actual delivery and the courier who made it. Features are the
restaurant-to-door distance, the UTC hour of placement (as its sine and cosine,
so 23:00 is next to 00:00), the restaurant's average preparation time and the
courier's mean minutes on their other training orders.

Delivery clocks are sometimes wrong by years. No row is left out for that:
learning takes minutes beyond the fences (three quartile ranges outside the
quartiles of the training rows) as lying on the fence, and the regression's
Huber loss keeps those rows from pulling hard. Held-out rows are judged on their
minutes as they are. A fifth of the orders, told by a hash of their id, is held out.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.functions.geo import haversine_km
from deliverlake.functions.time import minutes_between, utc_hour
from deliverlake.operators.merge import write_snapshot
from deliverlake.operators.versions import current_entities, current_orders
from deliverlake.session import run_folder
from deliverlake.sources.landed import read_table

FEATURES = ["km", "hour_sin", "hour_cos", "prep_minutes", "courier_mean"]
METRICS = "predictor string, rmse double, mae double, median_error double, r2 double, train_rows bigint, test_rows bigint"


def training_rows(spark: SparkSession, root: str) -> DataFrame:
    """One row per delivered order whose distance, preparation time and minutes are known."""
    v = current_orders(read_table(spark, root, "order_placed_events"), ["restaurantId", "deliveryAddress"])
    shops = current_entities(read_table(spark, root, "restaurant_created_events"), ["location", "avgPrepTime"]).select(
        F.col("id").alias("restaurantId"), F.col("location").alias("shop"), F.col("avgPrepTime").alias("prep_minutes")
    )
    known = F.col("orderId").isNotNull() & F.col("actualDeliveryTime").isNotNull()
    delivered = read_table(spark, root, "order_delivery_events").where(known).groupBy("orderId").agg(
        F.min(F.struct("actualDeliveryTime", "deliveryPartnerId")).alias("first")
    )
    j = v.join(shops, "restaurantId").join(delivered, "orderId")
    km = haversine_km(F.col("shop.lat"), F.col("shop.lon"), F.col("deliveryAddress.lat"), F.col("deliveryAddress.lon"))
    hour = utc_hour("timestamp").cast("double")
    return j.select(
        "orderId",
        # An order without a courier stands alone, so that such orders form no group.
        F.coalesce("first.deliveryPartnerId", F.concat(F.lit("order "), "orderId")).alias("courier"),
        km.alias("km"),
        F.sin(hour * F.lit(2 * math.pi / 24)).alias("hour_sin"),
        F.cos(hour * F.lit(2 * math.pi / 24)).alias("hour_cos"),
        F.col("prep_minutes").cast("double").alias("prep_minutes"),
        minutes_between("first.actualDeliveryTime", "timestamp").alias("minutes"),
    ).dropna(subset=["km", "prep_minutes", "minutes"])


def fence(minutes: str, quartiles: list[float]) -> Column:
    low, _, high = quartiles
    reach = 3 * (high - low)
    return F.greatest(F.least(F.col(minutes), F.lit(high + reach)), F.lit(low - reach))


def with_courier_mean(rows: DataFrame, median: float) -> DataFrame:
    """Each courier's mean over training rows, leaving the row itself out; the median where there is no other."""
    own = F.when(F.col("held_out"), 0.0).otherwise(F.col("fenced"))
    one = F.when(F.col("held_out"), 0).otherwise(1)
    stats = rows.where(~F.col("held_out")).groupBy("courier").agg(F.sum("fenced").alias("s"), F.count(F.lit(1)).alias("n"))
    others = F.col("n") - one
    mean = F.when(others > 0, (F.col("s") - own) / others).otherwise(F.lit(median))
    return rows.join(stats, "courier", "left").withColumn("courier_mean", mean).drop("s", "n")


def _errors(name: str, prediction: Column) -> list[Column]:
    error = F.col("minutes") - prediction
    return [
        F.sqrt(F.avg(error * error)).alias(f"{name}_rmse"),
        F.avg(F.abs(error)).alias(f"{name}_mae"),
        F.percentile_approx(F.abs(error), 0.5, 10000).alias(f"{name}_median_error"),
        F.try_subtract(F.lit(1.0), F.try_divide(F.avg(error * error), F.var_pop("minutes"))).alias(f"{name}_r2"),
    ]


def delivery_minutes_model(spark: SparkSession, root: str, seed: int = 11) -> DataFrame:
    """Held-out accuracy of the delivery-minutes model next to always saying the mean or the median.

    No rows if there is nothing to learn from or nothing held out.
    """
    split = training_rows(spark, root).withColumn("held_out", F.pmod(F.xxhash64("orderId", F.lit(seed)), F.lit(5)) == 0)
    rows = write_snapshot(split, run_folder(spark, "delivery-minutes-rows"))
    train_minutes = F.when(~F.col("held_out"), F.col("minutes"))
    n_train, n_test, mean, quartiles = rows.agg(
        F.count(train_minutes), F.count_if("held_out"), F.avg(train_minutes),
        F.percentile_approx(train_minutes, [0.25, 0.5, 0.75], 10000),
    ).first()
    if not n_train or not n_test:
        return spark.createDataFrame([], METRICS)
    encoded = with_courier_mean(rows.withColumn("fenced", fence("minutes", quartiles)), quartiles[1])
    featured = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(encoded)
    regression = LinearRegression(labelCol="fenced", loss="huber", regParam=0.1, maxIter=200)
    scored = regression.fit(featured.where(~F.col("held_out"))).transform(featured.where("held_out"))
    predictors = {"model": F.col("prediction"), "mean_baseline": F.lit(mean), "median_baseline": F.lit(quartiles[1])}
    errors = scored.agg(*[c for name, p in predictors.items() for c in _errors(name, p)]).first()
    return spark.createDataFrame(
        [(p, *[errors[f"{p}_{m}"] for m in ("rmse", "mae", "median_error", "r2")], n_train, n_test) for p in predictors],
        METRICS,
    )
