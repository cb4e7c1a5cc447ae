"""Broker-record queries on the test tables against brute-force Python over the same records."""

import datetime as dt
import json
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from deliverlake.plans import broker, reviews
from deliverlake.streaming import ingest, live
from deliverlake.topics import REQUIRED_FIELDS, TOPICS, topic_schema
from test_parse_brute_force import brute_force

NULL_LAST = float("inf")


def records(tables_dir):
    """Distinct records as dicts of the parsed fields, with topic and coordinates."""
    rows = pq.read_table(f"{tables_dir}/topic_messages.parquet").to_pylist()
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["kafka_partition"], r["kafka_offset"])
        if k in seen:
            continue
        seen.add(k)
        try:
            schema = topic_schema(r["topic"])
        except KeyError:
            continue
        parsed = dict(zip([f.name for f in schema.fields], brute_force(r["value"], schema)))
        out.append((r, parsed))
    return out


@pytest.fixture(scope="module")
def recs(spark, tables_dir):
    return records(tables_dir)


def test_order_lifecycle(spark, tables_dir, recs):
    stage = {
        "order_preparation_events": ("prep_started_at", "prepStartTime"),
        "order_ready_events": ("ready_at", "pickupTime"),
        "delivery_partner_assignment_events": ("assigned_at", "timestamp"),
        "order_pickup_events": ("picked_up_at", "pickupTime"),
        "order_delivery_events": ("delivered_at", "actualDeliveryTime"),
        "order_cancellation_events": ("cancelled_at", "cancellationTime"),
        "order_placed_events": ("placed_at", "timestamp"),
    }
    want = defaultdict(lambda: defaultdict(lambda: None))
    first = {}
    kinds = defaultdict(set)
    for r, p in recs:
        if r["topic"] not in stage or p.get("orderId") is None:
            continue
        o = p["orderId"]
        kinds[o].add(r["topic"])
        col, field = stage[r["topic"]]
        v = p.get(field)
        if v is not None and (want[o][col] is None or v < want[o][col]):
            want[o][col] = v
        if r["topic"] == "order_placed_events":
            t = p["timestamp"] if p["timestamp"] is not None else NULL_LAST
            if o not in first or t < first[o][0]:
                first[o] = (t, p["restaurantId"])
    got = broker.order_lifecycle(spark, tables_dir)
    cols = ["placed_at", "prep_started_at", "ready_at", "assigned_at", "picked_up_at", "delivered_at", "cancelled_at"]
    rows = got.select("orderId", "restaurantId", "status", *[F.unix_micros(c).alias(c) for c in cols]).collect()
    assert {r.orderId for r in rows} == set(kinds)
    for r in rows:
        k = kinds[r.orderId]
        status = "delivered" if "order_delivery_events" in k else "cancelled" if "order_cancellation_events" in k else "open"
        assert r.status == status
        assert r.restaurantId == (first[r.orderId][1] if r.orderId in first else None)
        for c in cols:
            assert r[c] == want[r.orderId][c], (r.orderId, c)


def test_cancellation_rate(spark, tables_dir, recs):
    first, cancelled = {}, set()
    for r, p in recs:
        o = p.get("orderId")
        if o is None:
            continue
        if r["topic"] == "order_cancellation_events":
            cancelled.add(o)
        elif r["topic"] == "order_placed_events":
            t = p["timestamp"] if p["timestamp"] is not None else NULL_LAST
            if o not in first or t < first[o][0]:
                first[o] = (t, p["restaurantId"])
    orders, canc = defaultdict(int), defaultdict(int)
    for o, (_, rid) in first.items():
        if rid is not None:
            orders[rid] += 1
            canc[rid] += o in cancelled
    got = {r.restaurantId: (r.orders, r.cancelled, r.share) for r in broker.cancellation_rate_by_restaurant(spark, tables_dir).collect()}
    assert got == {rid: (n, canc[rid], pytest.approx(canc[rid] / n)) for rid, n in orders.items()}


def test_required_field_violations(spark, tables_dir, recs):
    counts = defaultdict(lambda: [0, 0])
    for r, p in recs:
        f = REQUIRED_FIELDS.get(r["topic"])
        if f:
            counts[r["topic"]][0] += 1
            counts[r["topic"]][1] += p[f] is None
    got = {r.topic: (r.field, r.records, r.violations) for r in broker.required_field_violations(spark, tables_dir).collect()}
    assert got == {t: (REQUIRED_FIELDS[t], n, v) for t, (n, v) in counts.items()}


def test_live_status(spark, tables_dir, recs):
    best, n = {}, defaultdict(int)
    for r, p in recs:
        if r["topic"] != "restaurant_status_events" or p["restaurantId"] is None or p["timestamp"] is None:
            continue
        rid = p["restaurantId"]
        n[rid] += 1
        order = (p["timestamp"], r["broker_time"], r["kafka_partition"], r["kafka_offset"])
        if rid not in best or order > best[rid][0]:
            best[rid] = (order, p["capacity"], p["prepTime"])
    got = broker.restaurant_live_status(spark, tables_dir).select(
        "restaurantId", F.unix_micros("updated_at").alias("t"), "capacity", "prepTime", "updates"
    ).collect()
    assert {r.restaurantId: (r.t, r.capacity, r.updates) for r in got} == {
        rid: (b[0][0], b[1], n[rid]) for rid, b in best.items()
    }


def test_payload_text(spark, tables_dir):
    rows = pq.read_table(f"{tables_dir}/topic_messages.parquet").to_pylist()
    want = {}
    for r in rows:
        text = None if r["value"] is None else r["value"].decode("utf-8", "replace")
        want[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = text
    got = live.topic_payload_text(spark, tables_dir).collect()
    assert len(got) == len(want)
    assert {(g.topic, g.kafka_partition, g.kafka_offset): g.payload for g in got} == want


def test_late_rows_by_hour(spark, tables_dir, recs):
    want = defaultdict(lambda: [0, 0])
    for r, p in recs:
        if r["topic"] != "order_placed_events":
            continue
        t = p["timestamp"]
        if t is None:
            key = (None, None, None, None)
            late = False
        else:
            d = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=t)
            key = (d.year, d.month, d.day, d.hour)
            b = r["broker_time"]
            late = int(b.timestamp() * 1_000_000) - t > 10 * 60 * 1_000_000
        want[key][0] += 1
        want[key][1] += late
    got = {(g.year, g.month, g.day, g.hour): [g.rows, g.late_rows] for g in live.late_rows_by_hour(spark, tables_dir).collect()}
    assert got == dict(want)


def quarantine_rule(value, schema):
    if value is None:
        return "null"
    text = value.decode("utf-8", "replace")
    if text.strip() == "":
        return "empty"
    try:
        obj = json.loads(text)
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "malformed"
    return "no_values" if all(v is None for v in brute_force(value, schema)) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_reasons_on_records(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    rows = pq.read_table(f"{root}/topic_messages.parquet").to_pylist()
    want = {}
    for r in rows:
        if r["topic"] not in TOPICS:
            continue
        reason = quarantine_rule(r["value"], topic_schema(r["topic"]))
        if reason:
            want[(r["topic"], r["kafka_partition"], r["kafka_offset"])] = reason
    got = {(g.topic, g.kafka_partition, g.kafka_offset): g.reason for g in broker.quarantine_bad_messages(spark, root).collect()}
    assert got == want


def test_rows_landed_per_topic(spark, tables_dir, recs):
    want = defaultdict(lambda: [0, 0])
    for r, p in recs:
        want[r["topic"]][0] += 1
        want[r["topic"]][1] += p["timestamp"] is None
    got = {g.topic: [g.landed_rows, g.null_time_rows] for g in ingest.ingest_all_topics(spark, tables_dir).collect()}
    assert got == dict(want)


def test_stage_minutes_from_lifecycle(spark, tables_dir):
    lc = broker.order_lifecycle(spark, tables_dir).select(
        "restaurantId", "status",
        *[F.unix_micros(c).alias(c) for c in ["placed_at", "prep_started_at", "ready_at", "picked_up_at", "delivered_at"]],
    ).collect()
    spans = {"to_prep": ("placed_at", "prep_started_at"), "prep": ("prep_started_at", "ready_at"),
             "wait": ("ready_at", "picked_up_at"), "ride": ("picked_up_at", "delivered_at")}
    acc = defaultdict(lambda: defaultdict(list))
    for r in lc:
        if r.restaurantId is None:
            continue
        acc[r.restaurantId]["orders"].append(1)
        acc[r.restaurantId]["cancelled"].append(r.status == "cancelled")
        for name, (a, b) in spans.items():
            if r[a] is not None and r[b] is not None:
                acc[r.restaurantId][name].append((r[b] - r[a]) / 60e6)
    got = {g.restaurantId: g for g in broker.restaurant_stage_minutes(spark, tables_dir).collect()}
    assert set(got) == set(acc)
    for rid, a in acc.items():
        g = got[rid]
        assert g.orders == len(a["orders"]) and g.cancelled == sum(a["cancelled"])
        for name in spans:
            vals = a[name]
            assert g[name] == (pytest.approx(sum(vals) / len(vals)) if vals else None)


def test_repair_comments_as_the_rule_says(spark, tables_dir):
    import codecs

    def rule(s):
        if s is None or s == "":
            return s
        try:
            return codecs.decode(s.encode("latin-1"), "unicode_escape").encode("latin-1").decode("utf-8").strip('"')
        except (UnicodeError, ValueError):
            return None

    rows = reviews.repair_review_comments(spark, tables_dir).collect()
    assert len(rows) == pq.read_metadata(f"{tables_dir}/review_events.parquet").num_rows
    assert all(r.repaired == rule(r.comment) for r in rows)
    assert any(r.comment and "\\" in r.comment and r.repaired for r in rows)
