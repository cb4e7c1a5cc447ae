"""The three exploration reports: orders, deliveries and reviews.

Each report reads one landed table below ``root`` (a parameter), writes its
side outputs as Parquet tables below ``out`` and returns its headline table.
The side outputs replace the charts of an interactive exploration: every
figure is computed by Spark, none of the rows travels to the driver. The
few columns a report reads are decoded once and shared by all its passes,
and the outputs, being independent jobs, are submitted together from a
small thread pool and run side by side on the cluster.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from deliverlake.plans import deliveries, orders, reviews
from deliverlake.session import analytics_defaults, run_folder


def _write(df: DataFrame, path: str) -> None:
    # Side outputs are small (bins, points, hours, ranks); one file each.
    df.coalesce(1).write.mode("errorifexists").parquet(path)


def write_outputs(outputs: dict[str, Callable[[], DataFrame]], out: str) -> None:
    """Build and write each output to ``out/<name>``, the jobs running concurrently."""
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        futures = [pool.submit(lambda n=name, f=build: _write(f(), f"{out}/{n}")) for name, build in outputs.items()]
        for fut in futures:
            fut.result()


@contextmanager
def shared_scan(df: DataFrame, columns: list[str]):
    """The few columns a report reads, kept once for all of its passes.

    Every output and every pass (quartile refinement, bin counts, kernel
    sums) reads the same columns; they are decoded from Parquet once, kept in
    executor memory and disk (lost blocks are recomputed from the scan) and
    released when the report is written.
    """
    narrow = df.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        narrow.count()
        yield narrow
    finally:
        narrow.unpersist()


def orders_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Amount statistics (returned); histogram, density, orders by hour and top 10 (written)."""
    out = out or run_folder(spark, "orders-report")
    with shared_scan(orders.load_orders(spark, root), ["timestamp", "restaurantId", "totalAmount"]) as o:
        write_outputs(
            {
                "amount_stats": lambda: orders.amount_stats(o),
                "amount_histogram": lambda: orders.amount_histogram(o),
                "amount_density": lambda: orders.amount_density(o),
                "orders_by_hour": lambda: orders.by_hour_of_day(o),
                "top10_restaurants": lambda: orders.top_restaurants(o, 10),
            },
            out,
        )
    return spark.read.parquet(f"{out}/amount_stats")


def deliveries_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delivery-minute statistics (returned); histogram, density and mean by hour (written)."""
    out = out or run_folder(spark, "deliveries-report")
    with shared_scan(deliveries.load_deliveries(spark, root), ["timestamp", "actualDeliveryTime"]) as d:
        write_outputs(
            {
                "minutes_stats": lambda: deliveries.minutes_stats(d),
                "minutes_histogram": lambda: deliveries.minutes_histogram(d),
                "minutes_density": lambda: deliveries.minutes_density(d),
                "minutes_by_hour": lambda: deliveries.minutes_by_hour(d),
            },
            out,
        )
    return spark.read.parquet(f"{out}/minutes_stats")


def reviews_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Rating correlation matrix (returned); statistics, histograms and densities per rating (written)."""
    out = out or run_folder(spark, "reviews-report")
    with shared_scan(reviews.load_reviews(spark, root), list(reviews.RATINGS)) as r:
        write_outputs(
            {
                "rating_correlation": lambda: reviews.rating_correlation(r),
                "rating_stats": lambda: reviews.rating_stats(r),
                "rating_histogram": lambda: reviews.rating_histogram(r),
                "rating_density": lambda: reviews.rating_density(r),
            },
            out,
        )
    return spark.read.parquet(f"{out}/rating_correlation")


REPORTS = {"orders": orders_report, "deliveries": deliveries_report, "reviews": reviews_report}


def main(argv: list[str] | None = None) -> None:
    """``python -m deliverlake.plans.reports <landed root> <output folder> [orders|deliveries|reviews ...]``."""
    import argparse

    parser = argparse.ArgumentParser(description="Write the exploration reports of landed tables.")
    parser.add_argument("root", help="folder holding the landed tables")
    parser.add_argument("out", help="folder to write the reports to (one subfolder per report)")
    parser.add_argument("reports", nargs="*", default=list(REPORTS), choices=list(REPORTS))
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("deliverlake-reports").getOrCreate()
    analytics_defaults(spark)
    for name in args.reports:
        REPORTS[name](spark, args.root, f"{args.out.rstrip('/')}/{name}").show(truncate=False)


if __name__ == "__main__":
    main()
