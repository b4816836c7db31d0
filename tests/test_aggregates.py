"""Histogram median and discrete quantiles against brute force on random groups."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.operators.aggregates import exact_median, exact_median_by
from ledgerlens.plans import scores

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c"]), st.one_of(st.none(), st.integers(-50, 50).map(float))),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(ROWS)
def test_median_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_median_by(df, ["g"], "v", "m").collect()}
    groups = {}
    for g, v in rows:
        if v is not None:
            groups.setdefault(g, []).append(v)
    assert got.keys() == groups.keys()
    for g, values in groups.items():
        assert math.isclose(got[g], statistics.median(values))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.integers(0, 15), st.integers(1, 40), min_size=1, max_size=16))
def test_discrete_quantiles_match_brute_force(spark, hist):
    day = dt.date(2024, 5, 6)
    df = spark.createDataFrame([("near", day, s, c) for s, c in hist.items()], "chain string, score_date date, score int, count_with_score bigint")
    r = scores.score_spread(df).collect()[0]
    values = sorted(s for s, c in hist.items() for _ in range(c))
    n = len(values)

    def smallest_reaching(pct):
        # the smallest score whose cumulative count is at least pct percent of all counts
        return next(v for i, v in enumerate(values, start=1) if i * 100 >= n * pct)

    assert math.isclose(r.avg_score, sum(values) / n)
    assert (r.median_score, r.percentile90_score, r.percentile99_score) == tuple(smallest_reaching(p) for p in (50, 90, 99))


def test_exact_median_equals_the_built_in(spark):
    draw = random.Random(2)
    rows = [(draw.choice([None, 0.0, -5.5, 1e-9, float(draw.randint(-40, 40)), draw.lognormvariate(3, 4)]), float(i % 2), None) for i in range(501)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    assert exact_median(df, ["a", "b", "c"]).first() == df.agg(*[F.median(c) for c in "abc"]).first()
    assert tuple(exact_median(df.limit(0), ["a"]).first()) == (None,)
