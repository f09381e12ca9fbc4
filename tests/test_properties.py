"""Request rules and seller figures against a plain-Python version, on random requests made up here."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pricelake import schemas
from pricelake.operators import requests as req

EDGES = [None, float("nan"), float("inf"), -float("inf"), 0.0, 0.005, 0.01, 0.5, 0.9, 1.0, 4.4, 4.5,
         5.0, 5.3, 7.5, 60.0, 61.0, 200.0, 200.5, -1.0, 82.03, 1e16]
value = st.one_of(st.sampled_from(EDGES), st.floats(min_value=-1000, max_value=1000, allow_nan=False))
request = st.tuples(value, value, value, value, value)


def python_errors(cost, freight, days, score):
    def missing(x):
        return x is None or math.isnan(x)
    errors = []
    if missing(cost) or cost < 0.01:
        errors.append("cost_price")
    if missing(freight) or not 0 <= freight <= 200:
        errors.append("freight_value")
    if missing(days) or not 0 <= days <= 60 or days != math.floor(days):
        errors.append("delivery_days")
    if missing(score) or not 1 <= score <= 5:
        errors.append("review_score")
    return errors


def python_figures(cost, freight, days, asking):
    if asking is None:
        return None
    p = math.floor(asking * 100 + 0.5) / 100 if abs(asking) < 1e15 else asking
    profit = None if cost is None or freight is None else p - cost - freight
    if profit is None:
        margin = None
    else:
        margin = profit / p * 100 if p > 0 else 0.0
    per_day = None if days is None else p / max(days, 1.0) if not math.isnan(days) else float("nan")
    return p, profit, margin, per_day


def python_tier(x, limits, rest, above):
    if x is None:
        return None
    for limit, name in limits:
        if (x >= limit) if above else (x <= limit):
            return name
    return rest


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    if math.isinf(a) or math.isinf(b):
        return a == b
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(request, min_size=1, max_size=60))
def test_rules_and_figures_match_python(spark, rows):
    sent = dt.datetime(2024, 1, 1)
    data = [(i, "s", "p", sent, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(data, schemas.PRICE_REQUESTS)
    got = {r["request_id"]: r["errors"] for r in req.validate_requests(df).collect()}
    for i, (cost, freight, days, score, _) in enumerate(rows):
        assert got[i] == python_errors(cost, freight, days, score), rows[i]
    tiers = {r["request_id"]: r for r in req.with_tiers(req.distinct_requests(df)).collect()}
    for i, (cost, freight, days, score, _) in enumerate(rows):
        assert tiers[i]["delivery_tier"] == python_tier(days, [(5, "fast"), (10, "standard")], "slow", above=False)
        assert tiers[i]["review_tier"] == python_tier(score, [(4.5, "excellent"), (3.5, "good")], "low", above=True)
    figures = {r["request_id"]: r for r in req.figures_at_asking_price(df).collect()}
    for i, (cost, freight, days, score, asking) in enumerate(rows):
        expected = python_figures(cost, freight, days, asking)
        if expected is None:
            assert i not in figures
            continue
        r = figures[i]
        for name, want in zip(["price", "gross_profit", "profit_margin", "price_per_day"], expected):
            assert same(r[name], want), (name, rows[i], r[name], want)
