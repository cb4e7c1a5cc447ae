"""Order analytics over the landed ``order_placed_events`` table.

Queries take ``(spark, root)``, where ``root`` is the folder holding the
landed tables, and return a lazy DataFrame. Amount statistics, distributions,
hourly counts and the top 10 use every landed row, as the exploration reports
do; the business queries (revenue, payment mix, baskets, retention) count
each order once, in its current version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from deliverlake.functions.events import parse_strictly
from deliverlake.functions.time import utc_date, utc_hour, utc_hour_start, utc_week_start
from deliverlake.operators.stats import (
    auto_histogram,
    count_by,
    density_curve,
    density_sql,
    fixed_histogram,
    histogram_sql,
    summary_stats,
    top_k,
)
from deliverlake.operators.versions import current_orders
from deliverlake.sources.landed import read_table

ORDERS = "order_placed_events"


def load_orders(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ORDERS)


# --- the orders report's figures, over every landed row ----------------------

def amount_stats(orders: DataFrame) -> DataFrame:
    return summary_stats(orders, "totalAmount")


def amount_histogram(orders: DataFrame) -> DataFrame:
    return auto_histogram(orders, "totalAmount")


def amount_density(orders: DataFrame) -> DataFrame:
    return density_curve(orders, "totalAmount")


def by_hour_of_day(orders: DataFrame) -> DataFrame:
    """Rows per UTC hour of day (null timestamps form a null group), hour order, null last."""
    counts = count_by(orders, utc_hour("timestamp"), "hour", "orders")
    return counts.orderBy(F.col("hour").asc_nulls_last())


def top_restaurants(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` restaurants with the most rows; ids compare exactly; null may rank."""
    counts = orders.groupBy("restaurantId").agg(F.count(F.lit(1)).alias("orders"))
    return top_k(counts, "restaurantId", "orders", k)


def orders_amount_stats(spark: SparkSession, root: str) -> DataFrame:
    """n, mean, stddev, min, approximate quartiles and max of ``totalAmount``."""
    return amount_stats(load_orders(spark, root))


def orders_amount_histogram(spark: SparkSession, root: str) -> DataFrame:
    """``totalAmount`` in equal-width bins whose number is chosen from the data."""
    return amount_histogram(load_orders(spark, root))


def orders_amount_histogram_20(spark: SparkSession, root: str) -> DataFrame:
    """``totalAmount`` in twenty equal-width bins over the observed range."""
    return fixed_histogram(load_orders(spark, root), "totalAmount", 20)


def orders_amount_density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of ``totalAmount`` at 200 points."""
    return amount_density(load_orders(spark, root))


def orders_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Landed order rows per hour of day, pooled over dates."""
    return by_hour_of_day(load_orders(spark, root))


def orders_top10_restaurants(spark: SparkSession, root: str) -> DataFrame:
    """The ten restaurants with the most landed order rows, ranked 1-10."""
    return top_restaurants(load_orders(spark, root), 10)


def orders_hourly_series(spark: SparkSession, root: str) -> DataFrame:
    """Orders and amount per calendar hour, as a time series in ascending time."""
    orders = load_orders(spark, root)
    series = orders.groupBy(utc_hour_start("timestamp").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("totalAmount").alias("amount")
    )
    return series.orderBy(F.col("hour_start").asc_nulls_last())


# --- business queries over current order versions ----------------------------

def restaurant_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Orders, revenue and delivery fees per restaurant and UTC day, each order once."""
    v = current_orders(load_orders(spark, root), ["restaurantId", "deliveryCost"])
    v = v.where(F.col("restaurantId").isNotNull() & F.col("timestamp").isNotNull())
    return v.groupBy("restaurantId", utc_date("timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("totalAmount").alias("revenue"),
        F.sum("deliveryCost").alias("fees"),
    )


def count_orders(orders: DataFrame) -> int:
    """How many orders there are, whatever number of versions each has."""
    return orders.agg(F.countDistinct("orderId")).first()[0]


def normalised_text(c: str):
    """Lower-cased text without white space at its ends, so that ' CASH' and 'cash' are one value."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def payment_method_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of orders and revenue per payment method, spellings merged."""
    orders = load_orders(spark, root)
    v = current_orders(orders, ["paymentMethod"])
    per = v.groupBy(normalised_text("paymentMethod").alias("method")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("totalAmount").alias("revenue")
    )
    total = F.lit(float(count_orders(orders)))
    return per.select("method", "orders", (F.col("orders") / total).alias("share"), "revenue")


def item_list(c: str = "itemIds"):
    """``itemIds`` parsed as a JSON array, each element as text; null when it is not an array."""
    return parse_strictly(F.col(c), ArrayType(StringType()))


def text_items(c: str = "itemIds"):
    """``itemIds`` parsed as a JSON array of strings and nulls; null when it is anything else.

    Once its strings and nulls are taken out, such an array is down to brackets, commas and white space.
    """
    frame = F.regexp_replace(F.col(c), r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|null', "")
    return F.when(frame.rlike(r"^\s*\[[\s,]*\]\s*$"), item_list(c))


def basket_size_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Orders and mean order value by the number of items in the basket."""
    v = current_orders(load_orders(spark, root), ["itemIds"])
    items = F.size(item_list()).cast("int")
    sized = v.select(F.when(F.col("itemIds").isNotNull(), F.when(items >= 0, items)).alias("items"), "totalAmount")
    out = sized.groupBy("items").agg(F.count(F.lit(1)).alias("orders"), F.avg("totalAmount").alias("mean_amount"))
    return out.orderBy(F.col("items").asc_nulls_last())


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Customers and orders per week since the week of the customer's first order.

    Orders are first reduced to one row per (customer, week); the cohort is
    then the minimum week over each customer's few rows, so even a customer
    with a huge share of orders costs one small window partition.
    """
    v = current_orders(load_orders(spark, root), ["customerId"]).where(
        F.col("customerId").isNotNull() & F.col("timestamp").isNotNull()
    )
    weekly = v.groupBy("customerId", utc_week_start("timestamp").alias("week")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    cohort = F.min("week").over(Window.partitionBy("customerId"))
    offset = F.floor((F.unix_seconds("week") - F.unix_seconds("cohort")) / F.lit(7 * 86400)).cast("int")
    with_cohort = weekly.withColumn("cohort", cohort)
    return with_cohort.groupBy("cohort", offset.alias("week_offset")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders")
    )


def approx_distinct_customers_by_restaurant(spark: SparkSession, root: str) -> DataFrame:
    """Order rows and approximate distinct customers per restaurant (HyperLogLog++, 2% error)."""
    orders = load_orders(spark, root).where(F.col("restaurantId").isNotNull())
    return orders.groupBy("restaurantId").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customerId", 0.02).alias("customers"),
    )


# --- reference SQL (DuckDB over views named after the tables) -----------------
# Hours are taken from epoch microseconds so that no session zone is involved.

# The current version of each order, as a common table expression.
CURRENT_ORDERS_SQL = """
SELECT * FROM order_placed_events WHERE orderId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY orderId ORDER BY "timestamp" DESC NULLS LAST, totalAmount DESC NULLS LAST) = 1
"""

_AMOUNTS_SQL = "SELECT totalAmount AS x FROM order_placed_events"
ORDERS_AMOUNT_HISTOGRAM_SQL = histogram_sql(_AMOUNTS_SQL)
ORDERS_AMOUNT_HISTOGRAM_20_SQL = histogram_sql(_AMOUNTS_SQL, 20)
ORDERS_AMOUNT_DENSITY_SQL = density_sql(_AMOUNTS_SQL)

ORDERS_HOURLY_SERIES_SQL = """
SELECT to_timestamp((epoch_us("timestamp") // 3600000000) * 3600) AS hour_start,
       count(*) AS orders, sum(totalAmount) AS amount
FROM order_placed_events
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

RESTAURANT_DAILY_REVENUE_SQL = f"""
WITH v AS ({CURRENT_ORDERS_SQL})
SELECT restaurantId,
       DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000.0) AS INTEGER) AS day,
       count(*) AS orders, sum(totalAmount) AS revenue, sum(deliveryCost) AS fees
FROM v
WHERE restaurantId IS NOT NULL AND "timestamp" IS NOT NULL
GROUP BY 1, 2
"""

PAYMENT_METHOD_SHARE_SQL = f"""
WITH v AS ({CURRENT_ORDERS_SQL})
SELECT lower(trim(paymentMethod)) AS method, count(*) AS orders,
       count(*) / sum(count(*)) OVER () AS share, sum(totalAmount) AS revenue
FROM v
GROUP BY 1
"""

BASKET_SIZE_DISTRIBUTION_SQL = f"""
WITH v AS ({CURRENT_ORDERS_SQL})
SELECT CAST(json_array_length(itemIds) AS INTEGER) AS items, count(*) AS orders, avg(totalAmount) AS mean_amount
FROM v
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH v AS ({CURRENT_ORDERS_SQL}),
     d AS (SELECT customerId, CAST(floor(epoch_us("timestamp") / 86400000000.0) AS BIGINT) AS day
           FROM v WHERE customerId IS NOT NULL AND "timestamp" IS NOT NULL),
     w AS (SELECT customerId, day - ((day + 3) % 7) AS monday FROM d),
     c AS (SELECT customerId, monday, min(monday) OVER (PARTITION BY customerId) AS first_monday FROM w)
SELECT to_timestamp(first_monday * 86400) AS cohort,
       CAST((monday - first_monday) // 7 AS INTEGER) AS week_offset,
       count(DISTINCT customerId) AS customers, count(*) AS orders
FROM c
GROUP BY 1, 2
"""

ORDERS_BY_HOUR_SQL = """
SELECT CAST(floor(((epoch_us("timestamp") // 1000000) % 86400) / 3600) AS INTEGER) AS hour,
       count(*) AS orders
FROM order_placed_events
GROUP BY 1
ORDER BY 1 NULLS LAST
"""

ORDERS_TOP10_RESTAURANTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY orders DESC, restaurantId ASC NULLS FIRST) AS INTEGER) AS rank,
       restaurantId, orders
FROM (SELECT restaurantId, count(*) AS orders FROM order_placed_events GROUP BY 1)
ORDER BY orders DESC, restaurantId ASC NULLS FIRST
LIMIT 10
"""
