"""Delivery zones: k-means clustering of delivery addresses.

Addresses of current order versions are clustered with MLlib's distributed
k-means (k-means|| initialisation), on coordinates scaled to kilometres so
that a degree of longitude counts for what it is worth at that latitude.
The result is one row per zone: its centre, the orders in it and their mean
and 90th-percentile distance to the centre, which sizes the courier pool a
zone needs.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.functions.geo import haversine_km
from deliverlake.operators.versions import current_orders
from deliverlake.sources.landed import read_table

KM_PER_DEGREE = 111.195
DEFAULT_ZONES = 8


def address_points(orders: DataFrame) -> DataFrame:
    """Current order versions with a usable delivery address, as km-scaled coordinates."""
    v = current_orders(orders, ["deliveryAddress"])
    lat, lon = F.col("deliveryAddress.lat"), F.col("deliveryAddress.lon")
    pts = v.where(lat.isNotNull() & lon.isNotNull() & (F.abs(lat) <= 90) & (F.abs(lon) <= 180))
    pts = pts.select("orderId", lat.alias("lat"), lon.alias("lon"))
    return pts.withColumns(
        {"y_km": F.col("lat") * F.lit(KM_PER_DEGREE), "x_km": F.col("lon") * F.lit(KM_PER_DEGREE) * F.cos(F.radians("lat"))}
    )


def fit_zones(points: DataFrame, k: int = DEFAULT_ZONES, seed: int = 7, max_iter: int = 30):
    assembled = VectorAssembler(inputCols=["x_km", "y_km"], outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="zone").fit(assembled)
    return model, model.transform(assembled)


def delivery_zone_clusters(spark: SparkSession, root: str, k: int = DEFAULT_ZONES) -> DataFrame:
    """Zones of delivery addresses with centre, size and spread; none without addresses."""
    points = address_points(read_table(spark, root, "order_placed_events"))
    if points.isEmpty():
        return spark.createDataFrame([], "zone int, center_lat double, center_lon double, orders long, mean_km double, p90_km double")
    model, assigned = fit_zones(points, k)
    centres = [(i, float(c[1]) / KM_PER_DEGREE, float(c[0])) for i, c in enumerate(model.clusterCenters())]
    centre_rows = [(i, lat, x / (KM_PER_DEGREE * max(math.cos(math.radians(lat)), 1e-9))) for i, lat, x in centres]
    centre_df = spark.createDataFrame(centre_rows, "zone int, center_lat double, center_lon double")
    # k centres: a table of k rows, bounded by the parameter.
    j = assigned.select(F.col("zone").cast("int").alias("zone"), "lat", "lon").join(F.broadcast(centre_df), "zone")
    dist = haversine_km(F.col("lat"), F.col("lon"), F.col("center_lat"), F.col("center_lon"))
    return j.groupBy("zone", "center_lat", "center_lon").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(dist).alias("mean_km"),
        F.percentile_approx(dist, 0.9, 1000).alias("p90_km"),
    ).orderBy("zone")
