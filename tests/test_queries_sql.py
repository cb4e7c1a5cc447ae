"""Queries over the test tables compared with their reference SQL in DuckDB."""

import math

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from deliverlake.plans import couriers, orders

TABLES = [
    "topic_messages",
    "order_placed_events", "order_preparation_events", "order_ready_events", "order_delivery_events", "review_events", "partner_location_events",
    "restaurant_created_events", "menu_item_created_events", "delivery_partner_created_events", "user_created_events",
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _spark_rows(df):
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(f.dataType, T.DateType):
            c = F.unix_date(c)
        cols.append(c.alias(f.name))
    return [tuple(_norm(x) for x in r) for r in df.select(*cols).collect()]


def _duck_rows(con, sql):
    """Rows of the SQL with instants as epoch microseconds and dates as epoch days, taken inside DuckDB."""
    rel = con.sql(sql)
    exprs = []
    for name, typ in zip(rel.columns, rel.types):
        ref = f'"{name}"'
        if str(typ).startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({ref})")
        elif str(typ) == "DATE":
            exprs.append(f"({ref} - DATE '1970-01-01')")
        else:
            exprs.append(ref)
    out = []
    for r in con.execute(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall():
        out.append(tuple(_norm(float(x) if x is not None and not isinstance(x, (int, float, str, bool)) else x) for x in r))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _amounts(tables_dir):
    import pyarrow.parquet as pq
    import numpy as np

    col = pq.read_table(f"{tables_dir}/order_placed_events.parquet", columns=["totalAmount"]).column(0).to_numpy(zero_copy_only=False)
    col = np.array([v for v in col if v is not None], dtype=float)
    return col[~np.isnan(col)]


def test_amount_histogram_matches_numpy_auto(spark, tables_dir):
    import numpy as np

    x = _amounts(tables_dir)
    counts, edges = np.histogram(x, bins="auto")
    got = orders.orders_amount_histogram(spark, tables_dir).collect()
    assert [r.rows for r in got] == counts.tolist()
    assert [r.lower for r in got] == pytest.approx(edges[:-1].tolist(), rel=1e-12)


def test_amount_density_matches_numpy(spark, tables_dir):
    import numpy as np

    x = _amounts(tables_dir)
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 200)
    want = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * math.sqrt(2 * math.pi))
    got = orders.orders_amount_density(spark, tables_dir).collect()
    assert [r.point for r in got] == list(range(200))
    assert [r.density for r in got] == pytest.approx(want.tolist(), rel=1e-9)
    assert [r.x for r in got] == pytest.approx(grid.tolist(), rel=1e-12)


def test_top10_in_rank_order(spark, tables_dir):
    rows = orders.orders_top10_restaurants(spark, tables_dir).collect()
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert all(a.orders >= b.orders for a, b in zip(rows, rows[1:]))


def test_by_hour_in_order_with_null_last(spark, tables_dir):
    hours = [r.hour for r in orders.orders_by_hour(spark, tables_dir).collect()]
    known = [h for h in hours if h is not None]
    assert known == sorted(known) and (None not in hours or hours[-1] is None)
