"""Generic operators against brute-force versions on small made-up data."""

from __future__ import annotations

import random
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridefold.functions import normalize_payment, parse_flag, parse_iso_timestamp, standardize_city
from ridefold.operators import latest_per_key, left_join_dimension, upsert_guarded
from ridefold.operators.heavy_hitters import heavy_keys, misra_gries

VERSIONS = [
    # key, version, payload (made up); None key and None version included
    (1, 3, "a"), (1, 5, "b"), (1, 5, "c"), (1, None, "z"),
    (2, None, "x"), (2, None, "y"),
    (None, 1, "n1"), (None, 2, "n2"), (None, 2, "n2"),
    (3, 7, "only"),
]


def test_latest_per_key_orders_nulls_lowest_and_breaks_ties_by_columns(spark):
    df = spark.createDataFrame(VERSIONS, "k bigint, v bigint, p string")
    got = {r["k"]: (r["v"], r["p"]) for r in latest_per_key(df, ["k"], ["v"]).collect()}
    assert got == {1: (5, "c"), 2: (None, "y"), None: (2, "n2"), 3: (7, "only")}


@settings(max_examples=4, deadline=None)
@given(st.permutations([0, 1, 2, 3]))
def test_guarded_upsert_is_order_independent(spark, order):
    df = spark.createDataFrame(VERSIONS, "k bigint, v bigint, p string")
    batches = [df.where(F.pmod(F.hash("p"), F.lit(4)) == i) for i in range(4)]
    state = spark.createDataFrame([], df.schema)
    for i in order:
        state = upsert_guarded(state, batches[i], ["k"], ["v"])
    state = upsert_guarded(state, batches[order[0]], ["k"], ["v"])  # a replayed batch changes nothing
    assert sorted(map(tuple, state.collect()), key=str) == \
        sorted(map(tuple, latest_per_key(df, ["k"], ["v"]).collect()), key=str)


def test_skew_aware_left_join_equals_plain_left_join(spark):
    rnd = random.Random(7)
    # 40% of the made-up facts share one key, some keys are NULL or unknown.
    facts = [(i, 42 if i % 5 < 2 else (None if i % 7 == 0 else rnd.randint(0, 30))) for i in range(500)]
    fact = spark.createDataFrame(facts, "id bigint, key bigint")
    dim = spark.createDataFrame([(k, f"name{k}") for k in range(0, 50, 2) if k != 42] + [(42, "hot")], "key bigint, name string")
    got = left_join_dimension(fact, dim, "key", hot_keys=[42])
    want = fact.join(dim, "key", "left").select("id", "key", "name")
    assert got.count() == fact.count()
    assert Counter(map(tuple, got.select("id", "key", "name").collect())) == Counter(map(tuple, want.collect()))


def test_misra_gries_finds_every_heavy_key(spark):
    rnd = random.Random(3)
    keys = [7] * 3000 + [8] * 400 + [rnd.randint(100, 100000) for _ in range(20000)] + [None] * 50
    df = spark.createDataFrame([(k,) for k in keys], "k bigint").repartition(6)
    exact = Counter(k for k in keys if k is not None)
    n = sum(exact.values())
    summary, total = misra_gries(df, "k", k=50)
    assert total == n
    est = {r["k"]: r["Estimate"] for r in summary.collect()}
    for key, cnt in exact.items():
        if cnt > n / 51:
            assert key in est and cnt - n / 51 <= est[key] <= cnt
    assert set(heavy_keys(df, "k", min_share=0.01, k=50)) >= {k for k, c in exact.items() if c >= 0.01 * n}


def test_text_and_time_rules(spark):
    df = spark.createDataFrame([
        (" BLR", "e-wallet", " yes ", "2024-02-30 00:00:00"),
        ("BLR", "  net banking ", "maybe", "2024-01-01T08:00:00.250"),
        ("hyd", None, "0", "02/01/2024 03:04"),
        (None, "UPI", None, "2024"),
    ], "city string, pay string, flag string, ts string")
    got = df.select(standardize_city("city"), normalize_payment("pay"), parse_flag("flag"),
                    parse_iso_timestamp("ts").cast("string")).collect()
    assert [tuple(r) for r in got] == [
        (" BLR", "E-wallet", True, None),
        ("Bangalore", "Net Banking", None, "2024-01-01 08:00:00.25"),
        ("hyd", None, False, None),
        (None, "Upi", None, None),
    ]
