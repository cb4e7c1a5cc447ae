"""Review analytics over the landed ``review_events`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deliverlake.functions.text import repair_escaped_text
from deliverlake.operators.merge import distinct_rows
from deliverlake.operators.stats import (
    auto_histogram,
    correlation_matrix,
    density_curve,
    density_sql,
    histogram_sql,
    summary_stats_by_label,
)
from deliverlake.operators.versions import current_entities, current_orders
from deliverlake.sources.landed import read_table

REVIEWS = "review_events"
RATINGS = ("foodRating", "deliveryRating", "overallRating")


def load_reviews(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, REVIEWS)


def rating_stats(reviews: DataFrame) -> DataFrame:
    return summary_stats_by_label(reviews, RATINGS, label="rating")


def rating_histogram(reviews: DataFrame) -> DataFrame:
    return auto_histogram(reviews, list(RATINGS), label="rating")


def rating_density(reviews: DataFrame) -> DataFrame:
    return density_curve(reviews, list(RATINGS), label="rating")


def rating_correlation(reviews: DataFrame) -> DataFrame:
    return correlation_matrix(reviews, RATINGS)


def review_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of each of the three ratings, one row per rating."""
    return rating_stats(load_reviews(spark, root))


def review_rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Automatically sized equal-width bins of each rating."""
    return rating_histogram(load_reviews(spark, root))


def review_rating_density(spark: SparkSession, root: str) -> DataFrame:
    """200-point kernel density of each rating."""
    return rating_density(load_reviews(spark, root))


def review_rating_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation matrix of the three ratings, pairwise complete."""
    return rating_correlation(load_reviews(spark, root))


def restaurant_rating_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared restaurant rating next to the mean food and overall ratings of its reviews."""
    r = load_reviews(spark, root).where(F.col("restaurantId").isNotNull())
    r = distinct_rows(r, ["restaurantId", "foodRating", "overallRating"])
    per = r.groupBy("restaurantId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.col("foodRating").cast("double")).alias("mean_food"),
        F.avg(F.col("overallRating").cast("double")).alias("mean_overall"),
    )
    shops = current_entities(read_table(spark, root, "restaurant_created_events"), ["rating"]).select(
        F.col("id").alias("restaurantId"), F.col("rating").alias("declared_rating")
    )
    return per.join(shops, "restaurantId", "left")


def courier_rating_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared courier rating next to the delivery ratings given in reviews of their orders."""
    r = load_reviews(spark, root).where(F.col("deliveryPartnerId").isNotNull())
    r = distinct_rows(r, ["deliveryPartnerId", "deliveryRating"])
    dr = F.col("deliveryRating").cast("double")
    per = r.groupBy("deliveryPartnerId").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(dr).alias("mean_delivery"),
        F.avg(F.when(dr.isNotNull(), F.when(dr < 3, 1.0).otherwise(0.0))).alias("low_share"),
    )
    couriers = current_entities(read_table(spark, root, "delivery_partner_created_events"), ["rating"]).select(
        F.col("id").alias("deliveryPartnerId"), F.col("rating").alias("declared_rating")
    )
    return per.join(couriers, "deliveryPartnerId", "left")


def review_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per restaurant: orders flagged for review, how many got one, and unflagged reviews."""
    v = current_orders(read_table(spark, root, "order_placed_events"), ["restaurantId", "reviewGenerated"]).where(
        F.col("restaurantId").isNotNull()
    )
    reviewed = load_reviews(spark, root).where(F.col("orderId").isNotNull()).select("orderId").distinct()
    j = v.join(reviewed.withColumn("reviewed", F.lit(True)), "orderId", "left")
    flagged = F.coalesce(F.col("reviewGenerated"), F.lit(False))
    got = F.col("reviewed").isNotNull()
    return j.groupBy("restaurantId").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(flagged, 1)).alias("flagged"),
        F.count(F.when(flagged & got, 1)).alias("flagged_reviewed"),
        F.count(F.when(~flagged & got, 1)).alias("unflagged_reviewed"),
    )


def repair_review_comments(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Review comments with backslash-escaped bytes decoded and enclosing quotes stripped."""
    r = load_reviews(spark, root)
    return r.select("reviewId", "comment", repair_escaped_text(F.col("comment"), strict=strict).alias("repaired"))


# --- reference SQL (DuckDB over views named after the tables) -----------------
# DuckDB's corr() uses the rows where both values are present, as the query does.

_RATINGS_SQL = " UNION ALL ".join(f"SELECT '{r}' AS rating, {r} AS x FROM review_events" for r in RATINGS)
REVIEW_RATING_HISTOGRAM_SQL = histogram_sql(_RATINGS_SQL, label="rating")
REVIEW_RATING_DENSITY_SQL = density_sql(_RATINGS_SQL, label="rating")

RESTAURANT_RATING_CHECK_SQL = """
WITH r AS (SELECT DISTINCT * FROM review_events),
     per AS (SELECT restaurantId, count(*) AS reviews,
                    avg(CAST(foodRating AS DOUBLE)) AS mean_food, avg(CAST(overallRating AS DOUBLE)) AS mean_overall
             FROM r WHERE restaurantId IS NOT NULL GROUP BY 1),
     s AS (SELECT id, rating FROM restaurant_created_events WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC NULLS LAST) = 1)
SELECT per.restaurantId, reviews, mean_food, mean_overall, s.rating AS declared_rating
FROM per LEFT JOIN s ON per.restaurantId = s.id
"""

COURIER_RATING_CHECK_SQL = """
WITH r AS (SELECT DISTINCT * FROM review_events),
     per AS (SELECT deliveryPartnerId, count(*) AS reviews,
                    avg(CAST(deliveryRating AS DOUBLE)) AS mean_delivery,
                    avg(CASE WHEN deliveryRating IS NULL THEN NULL WHEN deliveryRating < 3 THEN 1.0 ELSE 0.0 END) AS low_share
             FROM r WHERE deliveryPartnerId IS NOT NULL GROUP BY 1),
     s AS (SELECT id, rating FROM delivery_partner_created_events WHERE id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC NULLS LAST) = 1)
SELECT per.deliveryPartnerId, reviews, mean_delivery, low_share, s.rating AS declared_rating
FROM per LEFT JOIN s ON per.deliveryPartnerId = s.id
"""

REVIEW_COVERAGE_SQL = """
WITH v AS (SELECT * FROM order_placed_events WHERE orderId IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY "timestamp" DESC NULLS LAST,
                                      totalAmount DESC NULLS LAST) = 1),
     r AS (SELECT DISTINCT orderId FROM review_events WHERE orderId IS NOT NULL)
SELECT v.restaurantId, count(*) AS orders,
       count(*) FILTER (WHERE coalesce(v.reviewGenerated, false)) AS flagged,
       count(*) FILTER (WHERE coalesce(v.reviewGenerated, false) AND r.orderId IS NOT NULL) AS flagged_reviewed,
       count(*) FILTER (WHERE NOT coalesce(v.reviewGenerated, false) AND r.orderId IS NOT NULL) AS unflagged_reviewed
FROM v LEFT JOIN r ON v.orderId = r.orderId
WHERE v.restaurantId IS NOT NULL
GROUP BY 1
"""

REVIEW_RATING_CORRELATION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{a}' AS rating_a, '{b}' AS rating_b, "
    f"CASE WHEN var_samp(CASE WHEN {b} IS NOT NULL THEN {a} END) > 0 "
    f"AND var_samp(CASE WHEN {a} IS NOT NULL THEN {b} END) > 0 "
    f"THEN {'1.0' if a == b else f'corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))'} END AS correlation "
    f"FROM review_events"
    for a in RATINGS
    for b in RATINGS
)
