"""Seller price requests: validation, typing, figures and texts, on requests made up for the test."""

import datetime as dt

import pytest

from pricelake import schemas
from pricelake.operators import requests as req

SENT = dt.datetime(2024, 1, 1)


def requests_df(spark, rows):
    full = [(i, "s1", "p1", SENT, *r) for i, r in rows]
    return spark.createDataFrame(full, schemas.PRICE_REQUESTS)


def by_id(df):
    return {r["request_id"]: r for r in df.collect()}


def test_validation_bounds(spark):
    nan = float("nan")
    rows = [(1, (0.01, 200.0, 60.0, 1.0, None)), (2, (0.0, 200.5, 61.0, 0.9, None)),
            (3, (50.0, 15.5, 7.5, 4.2, None)), (4, (None, nan, None, 5.3, None)),
            (5, (50.0, 0.0, 0.0, 5.0, None)), (5, (50.0, 0.0, 0.0, 5.0, None))]
    got = by_id(req.validate_requests(requests_df(spark, rows)))
    assert len(got) == 5
    assert got[1]["valid"] and got[1]["errors"] == []
    assert got[2]["errors"] == ["cost_price", "freight_value", "delivery_days", "review_score"]
    assert got[3]["errors"] == ["delivery_days"]
    assert got[4]["errors"] == ["cost_price", "freight_value", "delivery_days", "review_score"]
    assert got[5]["valid"]


def test_conform_types(spark):
    got = by_id(req.conform_requests(requests_df(spark, [(1, (18.672710418701172, 13.64, 14.0, 5.0, None)),
                                                         (2, (1.0, 2.0, 3.0, 4.2, None)),
                                                         (3, (None, None, None, None, None))])))
    assert got[1]["review_score"] == "5.0" and got[2]["review_score"] == "4.2"
    assert got[1]["cost_price"] == pytest.approx(18.67271, rel=1e-6)
    assert got[3]["review_score"] is None


def test_figures_at_asking_price(spark):
    rows = [(1, (50.0, 15.5, 5.0, 4.2, 82.03)), (2, (50.0, 15.5, 5.0, 4.2, 0.0)),
            (3, (50.0, 15.5, 0.0, 4.2, 60.0)), (4, (50.0, 15.5, 5.0, 4.2, None)),
            (5, (None, 15.5, None, 4.2, 99.999))]
    got = by_id(req.figures_at_asking_price(requests_df(spark, rows)))
    assert set(got) == {1, 2, 3, 5}
    assert got[1]["gross_profit"] == pytest.approx(16.53)
    assert got[1]["profit_margin"] == pytest.approx(20.15, abs=0.005)
    assert got[1]["price_per_day"] == pytest.approx(16.406)
    assert got[2]["profit_margin"] == 0.0 and got[2]["price_per_day"] == 0.0
    assert got[3]["gross_profit"] == pytest.approx(-5.5) and got[3]["price_per_day"] == 60.0
    assert got[3]["is_loss"] is True
    assert got[5]["price"] == 100.0 and got[5]["gross_profit"] is None and got[5]["is_loss"] is None
    assert got[5]["price_per_day"] is None


def test_format_figures(spark):
    rows = [(1, (50.0, 15.5, 7.0, 4.2, 82.03)), (2, (50.0, 15.5, 7.9, 4.25, 0.0)),
            (3, (50.0, 15.5, None, None, 60.0))]
    texts = by_id(req.format_figures(req.figures_at_asking_price(requests_df(spark, rows))))
    assert texts[1]["price_text"] == "R$ 82.03" and texts[1]["days_text"] == "7 days"
    assert texts[1]["score_text"] == "4.2/5" and texts[1]["profit_text"] == "R$ 16.53"
    assert texts[1]["margin_text"] == "20.2%"
    assert texts[2]["margin_text"] is None and texts[2]["days_text"] == "7 days"
    assert texts[2]["score_text"] == "4.3/5" and texts[2]["profit_text"] == "R$ -65.50"
    assert texts[3]["days_text"] is None and texts[3]["per_day_text"] is None


def test_feature_profile(spark):
    rows = [(1, (750.0, 100.0, None, 5.0, None)), (1, (750.0, 100.0, None, 5.0, None)),
            (2, (-1.0, 250.0, 30.0, 2.5, None))]
    got = {(r["request_id"], r["feature"]): r for r in req.feature_profile(requests_df(spark, rows)).collect()}
    assert len(got) == 8
    assert got[(1, "Cost Price")]["normalized_value"] == 1.0
    assert got[(1, "Freight Value")]["normalized_value"] == 0.5
    assert got[(1, "Delivery Days")]["normalized_value"] is None
    assert got[(2, "Cost Price")]["normalized_value"] == 0.0
    assert got[(2, "Review Score")]["normalized_value"] == 0.5


def test_loss_making_by_seller(spark):
    rows = [(1, (50.0, 15.5, 5.0, 4.0, 60.0)), (2, (50.0, 10.0, 5.0, 4.0, 60.0)),
            (3, (40.0, 10.0, 5.0, 4.0, 60.0)), (4, (None, 10.0, 5.0, 4.0, 60.0))]
    got = req.loss_making_by_seller(requests_df(spark, rows)).first()
    assert (got["requests"], got["loss_requests"]) == (3, 1)
    assert got["loss_share"] == pytest.approx(1 / 3)
