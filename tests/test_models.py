"""Hand-worked cases for the shop models, checks and claims reports."""

import datetime as dt
from decimal import Decimal

import pytest

from martforge.operators import marts, quality, staging

D = dt.date


@pytest.fixture(scope="module")
def shop(spark):
    customers = spark.createDataFrame(
        [(1, "Ada", "L."), (2, "Bo", "K."), (3, "Ada", "L."), (4, None, "Q.")],
        "id bigint, first_name string, last_name string",
    )
    orders = spark.createDataFrame(
        [
            (10, 1, D(2024, 1, 1), "completed"),
            (11, 1, D(2024, 1, 3), "returned"),
            (12, 2, D(2024, 1, 3), "placed"),
            (13, 9, D(2024, 1, 4), "cancelled"),
        ],
        "id bigint, user_id bigint, order_date date, state string",
    )
    payments = spark.createDataFrame(
        [
            (100, 10, "credit_card", "completed", 1000, None),
            (101, 10, "coupon", "failed", 250, None),
            (102, 11, "gift_card", "completed", -199, None),
            (103, 13, None, "pending", 0, None),
            (104, 99, "bank_transfer", "completed", 500, None),
        ],
        "id bigint, order_id bigint, payment_method string, state string, amount bigint, created date",
    )
    stg_c = staging.stg_customers(customers)
    stg_o = staging.stg_orders(orders)
    stg_p = staging.stg_payments(payments)
    dim = marts.dim_customers(stg_c, stg_o)
    fct = marts.fct_orders(stg_o, stg_p)
    oa = marts.order_analytics(fct, dim)
    return {"stg_customers": stg_c, "dim": dim, "fct": fct, "oa": oa}


def test_fact_and_reporting_amounts(shop):
    fct = {(r.order_id, r.payment_id): (r.amount, r.discount_percent) for r in shop["fct"].collect()}
    assert fct == {
        (10, 100): (Decimal("10"), Decimal("0.00")),
        (10, 101): (Decimal("2.5"), Decimal("0.05")),
        (11, 102): (Decimal("-1.99"), Decimal("0.00")),
        (12, None): (None, None),
        (13, 103): (Decimal("0"), Decimal("0.00")),
    }
    oa = {(r.order_id, r.payment_id): (r.amount, r.customer_id, r.first_name) for r in shop["oa"].collect()}
    assert oa == {
        (10, 100): (Decimal("30.00"), 1, "Ada"),
        (10, 101): (Decimal("7.50"), 1, "Ada"),
        (11, 102): (Decimal("-5.97"), 1, "Ada"),
        (12, None): (None, 2, "Bo"),
        (13, 103): (Decimal("0.00"), 9, None),
    }


def test_dimension(shop):
    dim = {r.customer_id: (r.first_order_date, r.most_recent_order_date, r.number_of_orders) for r in shop["dim"].collect()}
    assert dim == {
        1: (D(2024, 1, 1), D(2024, 1, 3), 2),
        2: (D(2024, 1, 3), D(2024, 1, 3), 1),
        3: (None, None, 0),
        4: (None, None, 0),
    }


def test_checks(shop):
    assert [tuple(r) for r in quality.unique(shop["stg_customers"], "surr_col").select("n_records").collect()] == [(2,)]
    states = quality.accepted_values(shop["oa"], "state", quality.ACCEPTED_ORDER_STATES)
    assert [tuple(r) for r in states.collect()] == [("cancelled", 1)]
    methods = quality.accepted_values(shop["oa"], "payment_method", quality.ACCEPTED_PAYMENT_METHODS)
    assert methods.count() == 0
    neg = quality.non_negative_total(shop["oa"])
    assert [tuple(r) for r in neg.collect()] == [(11, Decimal("-5.97"))]
    nn = quality.not_null(shop["stg_customers"], ["customer_id", "first_name", "last_name", "surr_col"])
    assert [(r.column_name, r.customer_id) for r in nn.collect()] == [("first_name", 4)]


def test_check_suite_counts_values_and_passes_clean_checks(spark, shop):
    checks = [
        quality.Check("t", "surr_col", "unique"),
        quality.Check("t", "first_name", "not_null"),
        quality.Check("t", "customer_id", "unique"),
        quality.Check("o", "state", "accepted_values", quality.ACCEPTED_ORDER_STATES),
        quality.Check("o", "amount", "positive_amount"),
    ]
    out = quality.run_checks(spark, {"t": shop["stg_customers"], "o": shop["oa"]}, checks)
    got = {(r.table_name, r.column_name, r.check_name): (r.failures, r.status) for r in out.collect()}
    assert got == {
        ("t", "surr_col", "unique"): (1, "fail"),
        ("t", "first_name", "not_null"): (1, "fail"),
        ("t", "customer_id", "unique"): (0, "pass"),
        ("o", "state", "accepted_values"): (1, "fail"),
        ("o", "amount", "positive_amount"): (1, "fail"),
    }


def test_contract_violations(spark, shop):
    oa = shop["oa"]
    assert quality.schema_violations(oa, quality.ORDER_ANALYTICS_CONTRACT) == []
    assert quality.null_violations(oa, quality.ORDER_ANALYTICS_CONTRACT).count() == 0
    broken = oa.drop("state").withColumn("amount", oa["amount"].cast("double"))
    assert sorted(quality.schema_violations(broken, quality.ORDER_ANALYTICS_CONTRACT)) == [
        ("amount", "type", None),
        ("state", "missing", None),
    ]


def test_freshness_is_exact(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 30, 23, 24, 57, 667294),), (None,)], "t timestamp_ntz"
    )
    r = quality.freshness(df, "t", dt.timedelta(hours=6), "2024-01-31 06:00:00", "revenue").first()
    assert r.status == "warn"
    assert r.age_seconds == pytest.approx(6 * 3600 + 35 * 60 + 2.332706, abs=1e-6)
    ok = quality.freshness(df, "t", dt.timedelta(hours=7), "2024-01-31 06:00:00", "revenue").first()
    assert ok.status == "pass"
    empty = quality.freshness(df.where("t is null"), "t", dt.timedelta(hours=6), None, "x").first()
    assert (empty.max_loaded_at, empty.age_seconds, empty.status) == (None, None, "warn")


@pytest.fixture(scope="module")
def claim_tables(spark):
    patients = spark.createDataFrame([(1, "P1"), (2, "P2")], "patient_id bigint, patient_name string")
    providers = spark.createDataFrame(
        [(1, "Lee", "cardiology"), (2, "Lee", "dermatology"), (3, None, "general")],
        "provider_id bigint, provider_name string, specialty string",
    )
    cl = spark.createDataFrame(
        [
            (1, 1, 1, Decimal("100.00")),
            (2, 2, 2, Decimal("50.01")),
            (3, 9, 1, Decimal("10.00")),
            (4, 1, 3, Decimal("20.00")),
            (5, 2, 1, None),
        ],
        "claim_id bigint, patient_id bigint, provider_id bigint, claim_amount decimal(10,2)",
    )
    return patients, cl, providers


def test_time_spine_excludes_end(spark):
    from table_helpers import duck

    spine = marts.time_spine(spark)
    assert spine.count() == 9862
    want = {r[0] for r in duck(".").execute(marts.TIME_SPINE_SQL).fetchall()}
    assert {r.date_day for r in spine.collect()} == want
    r = spine.agg({"date_day": "min"}).first()[0], spine.agg({"date_day": "max"}).first()[0]
    assert r == (D(2000, 1, 1), D(2026, 12, 31))
