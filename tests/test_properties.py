"""Properties of the merge operators over generated change batches."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary import schemas
from tributary.operators import gold, silver

KEYS = st.sampled_from(["K1", "K2", "K3", "K4", ""])
CHANGES = st.lists(
    st.tuples(KEYS, st.integers(min_value=1, max_value=40), st.integers(min_value=0, max_value=999)),
    min_size=1,
    max_size=25,
)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def log_rows(spark, changes):
    rows = [(key, seq, f"{seq:04d}", f"f{seq % 3}", float(value)) for key, seq, value in changes]
    return spark.createDataFrame(rows, "OrderID string, _seq long, _event_timestamp string, _file string, v double")


def expected_latest(changes):
    best = {}
    for key, seq, value in changes:
        ordering = (seq, f"{seq:04d}", f"f{seq % 3}", float(value))
        if key not in best or ordering > best[key]:
            best[key] = ordering
    return {k: v[0] for k, v in best.items()}


@SETTINGS
@given(changes=CHANGES)
def test_latest_per_key_matches_brute_force(spark, changes):
    got = silver.latest_per_key(log_rows(spark, changes), "OrderID", columns=["_seq"]).collect()
    assert {r["OrderID"]: r["_seq"] for r in got} == expected_latest(changes)


@SETTINGS
@given(changes=CHANGES, split=st.integers(min_value=1, max_value=24))
def test_merge_in_any_split_equals_one_merge(spark, changes, split):
    rows = log_rows(spark, changes).withColumnRenamed("OrderID", "k").withColumnRenamed("_event_timestamp", "event_timestamp")
    empty = rows.limit(0)
    one = silver.merge_latest(empty, rows, "k")
    first = rows.where(F.col("_seq") <= split)
    second = rows.where(F.col("_seq") > split)
    two = silver.merge_latest(silver.merge_latest(empty, second, "k"), first, "k")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, two.collect()))


@SETTINGS
@given(changes=CHANGES)
def test_upsert_is_idempotent_and_keeps_keys_unique(spark, changes):
    target = spark.createDataFrame([("K1", 1.0), ("K9", 2.0)], "k string, v double")
    batch = silver.latest_per_key(
        log_rows(spark, changes).withColumnRenamed("OrderID", "k"), "k", columns=["v"]
    )
    once = silver.upsert(target, batch, "k")
    twice = silver.upsert(once, batch, "k")
    keys = [r["k"] for r in once.collect()]
    assert len(keys) == len(set(keys))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert "K9" in keys


@SETTINGS
@given(days=st.lists(st.integers(min_value=0, max_value=20), min_size=1, max_size=15), refresh=st.integers(0, 5))
def test_refresh_never_alters_rows_before_cutoff(spark, days, refresh):
    base = dt.date(2024, 3, 1)
    history = spark.createDataFrame(
        [(base + dt.timedelta(days=d), "R", 1, 1.0, 1.0, 1, dt.datetime(2024, 1, 1)) for d in sorted(set(days))],
        schemas.DAILY_SALES,
    )
    as_of = base + dt.timedelta(days=10)
    cutoff = gold.refresh_cutoff(as_of, refresh)
    fresh = spark.createDataFrame([(as_of, "R", 2, 4.0, 2.0, 1, dt.datetime(2024, 3, 11))], schemas.DAILY_SALES)
    out = gold.replace_window(history, fresh, cutoff)
    before = sorted(map(tuple, history.where(F.col("order_date") < cutoff).collect()))
    assert sorted(map(tuple, out.where(F.col("order_date") < cutoff).collect())) == before
    assert out.where(F.col("order_date") >= cutoff).count() == 1


@SETTINGS
@given(
    changes=st.lists(
        st.tuples(st.sampled_from(["hot", "P2", "P3"]), st.integers(1, 500), st.one_of(st.none(), st.integers(0, 60))),
        min_size=1,
        max_size=40,
        unique_by=lambda c: (c[0], c[1]),
    ),
    buckets=st.integers(min_value=1, max_value=9),
)
def test_sliced_previous_value_matches_plain_lag(spark, changes, buckets):
    from tributary.operators.history import previous_value

    rows = spark.createDataFrame(
        [(k, s, None if v is None else float(v)) for k, s, v in changes], "productid string, seq long, stock double"
    )
    got = {(r["productid"], r["seq"]): r["previous_stock"] for r in previous_value(rows, "productid", "seq", "stock", buckets).collect()}
    expected = {}
    for key in {k for k, _, _ in changes}:
        ordered = sorted((s, v) for k, s, v in changes if k == key)
        for i, (s, _) in enumerate(ordered):
            prev = ordered[i - 1][1] if i else None
            expected[(key, s)] = None if prev is None else float(prev)
    assert got == expected


@SETTINGS
@given(changes=CHANGES, split=st.integers(min_value=1, max_value=24))
def test_staged_merge_equals_unstaged_merge(spark, changes, split):
    import tempfile

    rows = log_rows(spark, changes).withColumnRenamed("OrderID", "k").withColumnRenamed("_event_timestamp", "event_timestamp")
    rows = silver.latest_per_key(rows, "k")
    first = rows.where(F.col("_seq") <= split)
    second = rows.where(F.col("_seq") > split)
    state = spark.createDataFrame([("K1", 0, "0000", "f0", 1.0), (None, 0, "0000", "f0", 2.0)], rows.schema)
    folder = tempfile.mkdtemp(prefix="merge-")
    staged_once = silver.merge_latest(state, second, "k", stage_dir=f"{folder}/a")
    staged_twice = silver.merge_latest(staged_once, first, "k", stage_dir=f"{folder}/b")
    plain = silver.merge_latest(silver.merge_latest(state, second, "k"), first, "k")
    expected = sorted(map(tuple, plain.collect()), key=str)
    got = sorted(map(tuple, staged_twice.collect()), key=str)
    assert got == expected
