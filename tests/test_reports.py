"""Reports write side outputs equal to the standalone queries."""

import math

from deliverlake.plans import orders, reports


def rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def test_orders_report_outputs(spark, tables_dir, tmp_path):
    out = str(tmp_path / "orders")
    head = reports.orders_report(spark, tables_dir, out)
    assert head.columns == ["n", "mean", "stddev", "min", "p25", "p50", "p75", "max"]
    assert rows(head) == rows(orders.orders_amount_stats(spark, tables_dir))
    read = spark.read.parquet
    assert rows(read(f"{out}/amount_histogram")) == rows(orders.orders_amount_histogram(spark, tables_dir))
    assert rows(read(f"{out}/amount_density")) == rows(orders.orders_amount_density(spark, tables_dir))
    assert rows(read(f"{out}/orders_by_hour")) == rows(orders.orders_by_hour(spark, tables_dir))
    assert rows(read(f"{out}/top10_restaurants")) == rows(orders.orders_top10_restaurants(spark, tables_dir))
