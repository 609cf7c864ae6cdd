"""Exact amounts at any size, and plans without needless joins."""

from __future__ import annotations

from ridefold import jobs
from ridefold.functions import exact_mean, exact_sum, pct, round2
from ridefold.functions.numeric import ratio2


def amounts(spark, *values):
    return spark.createDataFrame([(v,) for v in values], "x double")


def test_large_amounts_are_summed(spark):
    assert amounts(spark, 2e12, 5.0, None).agg(round2(exact_sum("x"))).first()[0] == 2000000000005.0
    assert amounts(spark, 9e14, 1e14, 0.25).agg(round2(exact_sum("x"))).first()[0] == 1000000000000000.25
    assert amounts(spark, 1e15, 0.25).agg(exact_mean("x")).first()[0] == 500000000000000.13


def test_nan_and_infinity_count_as_missing(spark):
    frame = amounts(spark, float("nan"), float("inf"), float("-inf"), 3.0, 4.0)
    assert frame.agg(round2(exact_sum("x")), exact_mean("x")).first()[:] == (7.0, 3.5)
    assert amounts(spark, float("nan")).agg(exact_sum("x"), exact_mean("x")).first()[:] == (None, None)


def test_ratios_round_half_up_once(spark):
    cases = [(1, 3, 33.33), (1, 800, 0.13), (-1, 800, -0.13), (1, -800, -0.13), (2469, 20000, 12.35),
             (1, 0, None), (None, 5, None), (5, None, None), (0, 7, 0.0)]
    frame = spark.createDataFrame([c[:2] for c in cases], "a long, b long")
    assert [r[0] for r in frame.select(pct("a", "b")).collect()] == [c[2] for c in cases]
    big = spark.createDataFrame([(3e15, 9e15)], "a double, b double")
    assert big.select(pct("a", "b", scale=6), ratio2("b", "a", scale=6)).first()[:] == (33.33, 3.0)


def test_reports_join_only_what_they_read(spark, sf0001):
    joins = lambda job: job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString().count("Join ")
    assert joins(jobs.city_demand_report) == 0
    assert joins(jobs.driver_performance_report) == 1
    assert joins(jobs.trips_enriched) == 2
