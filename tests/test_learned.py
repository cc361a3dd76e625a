"""Learned analyses checked on held-out data and on rows built here."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from martforge.jobs.current import CurrentModels
from martforge.operators import learned


def test_return_model_is_calibrated_on_held_out_orders(spark, sf001):
    c = CurrentModels(spark, sf001)
    feats = learned.return_features(c.m.customers, c.orders, c.payments)
    assert feats.count() == c.orders.count()
    train, test = feats.where("settled").randomSplit([0.8, 0.2], seed=7)
    model = learned.fit_return_model(train)
    scored = learned.score_returns(model, test)
    row = scored.agg(F.avg("return_probability").alias("p"), F.avg(F.col("is_returned").cast("double")).alias("y")).first()
    assert 0.0 <= row.p <= 1.0
    assert abs(row.p - row.y) < 0.05


def test_forecast_beats_or_matches_flat_mean_on_held_out_days(spark, sf001):
    orders = CurrentModels(spark, sf001).orders
    counts = learned.daily_order_counts(orders)
    last = counts.agg(F.max("order_date")).first()[0]
    cut = last - dt.timedelta(days=28)
    history = orders.where(F.col("order_date") <= F.lit(cut))
    forecast = learned.order_volume_forecast(spark, history, horizon_days=28)
    assert forecast.count() == 28
    actual = {r.order_date: r.orders for r in counts.where(F.col("order_date") > F.lit(cut)).collect()}
    pred = {r.forecast_date: r.predicted_orders for r in forecast.collect()}
    days = [cut + dt.timedelta(days=i) for i in range(1, 29)]
    recent = counts.where(F.col("order_date") <= F.lit(cut)).agg(F.avg("orders")).first()[0]
    model_err = sum(abs(pred[d] - actual.get(d, 0.0)) for d in days) / 28
    flat_err = sum(abs(recent - actual.get(d, 0.0)) for d in days) / 28
    assert model_err <= flat_err


def test_injected_outliers_are_flagged(spark):
    providers = spark.createDataFrame([(1, "A", "x"), (2, "B", "x")], "provider_id bigint, provider_name string, specialty string")
    rows = [(i, 1, 1, Decimal(100 + (i % 7))) for i in range(60)]
    rows += [(1000, 1, 1, Decimal("5000.00")), (1001, 1, 1, Decimal("-400.00"))]
    rows += [(2000 + i, 1, 2, Decimal(100 + (i % 5))) for i in range(5)]  # few: scored mostly by specialty
    rows += [(3000, 1, 2, Decimal("9000.00"))]
    claims = spark.createDataFrame(rows, "claim_id bigint, patient_id bigint, provider_id bigint, claim_amount decimal(10,2)")
    out = {r.claim_id: r for r in learned.claim_amount_anomalies(claims, providers).collect()}
    assert out[1000].is_anomaly and out[1001].is_anomaly and out[3000].is_anomaly
    assert out[3000].provider_weight < out[1000].provider_weight < 1
    assert not any(out[i].is_anomaly for i in range(60))


def test_return_model_tells_returned_orders_apart(spark):
    """Orders made up for the test: those with a failed payment come back."""
    start = dt.date(2024, 1, 1)
    states = lambda i: "placed" if i % 10 == 9 else "returned" if i % 3 == 0 else "completed"
    orders = spark.createDataFrame([(i, i, start, states(i)) for i in range(400)], "id long, user_id long, order_date date, state string")
    payments = spark.createDataFrame(
        [(i, i, 1000, "failed" if i % 3 == 0 else "success", "coupon") for i in range(400)],
        "id long, order_id long, amount long, state string, payment_method string",
    )
    customers = spark.range(400)
    scores = {r.order_id: r.return_probability for r in learned.return_risk_scores(customers, orders, payments).collect()}
    assert min(scores[i] for i in scores if i % 3 == 0) > max(scores[i] for i in scores if i % 3)
    # Open orders with a failed payment are at risk too, though none has come back yet.
    assert scores[9] > 0.5 > scores[19]


def test_forecast_reaches_months_outside_the_history(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(151)]
    orders = spark.createDataFrame([(d,) for d in days for _ in range(5)], "order_date date")
    rows = learned.order_volume_forecast(spark, orders).collect()
    assert {r.forecast_date.month for r in rows} == {6}
    assert all(abs(r.predicted_orders - 5) < 1 for r in rows)
    assert learned.order_volume_forecast(spark, orders.limit(0)).count() == 0
