"""Sliding activity, changes between two table states, settlements and household
claims, on small rows made up for the tests and on the test tables."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from martforge.jobs import analysis
from martforge.operators import activity, campaigns, current, marts, quality, reporting, settlements

from table_helpers import DATA_ROOT, as_bag

FOLDERS = [d for d in ("sf0.01", "odd") if os.path.isdir(os.path.join(DATA_ROOT, d))]


def test_customer_ordering_on_days_1_10_and_60(spark):
    first = dt.date(2024, 1, 1)
    orders = [(i, 7, first + dt.timedelta(days=day - 1), Decimal(day)) for i, day in enumerate((1, 1, 10, 60))]
    orders += [(9, None, first, Decimal(5)), (10, 8, dt.date(2023, 12, 20), Decimal(0)), (11, 8, None, Decimal(1))]
    totals = spark.createDataFrame(orders, "order_id long, customer_id long, order_date date, collected_amount decimal(38,6)")
    rows = activity.rolling_customer_activity(totals, marts.time_spine(spark, "2024-01-01", "2024-04-01")).orderBy("date_day").collect()
    seen = {(r.date_day - first).days + 1: (r.orders, r.active_customers, r.collected_amount) for r in rows}
    assert len(seen) == 91
    assert seen[1] == (4, 2, Decimal(7))
    assert seen[16] == (5, 2, Decimal(17)) and seen[17] == (4, 1, Decimal(17))
    assert seen[28] == (4, 1, Decimal(17)) and seen[29] == (1, 1, Decimal(10))
    assert seen[37] == (1, 1, Decimal(10)) and seen[38] == (0, 0, Decimal(0))
    assert seen[60] == seen[87] == (1, 1, Decimal(60)) and seen[88] == (0, 0, Decimal(0))


def test_settlements_of_every_kind(spark):
    payments = spark.createDataFrame(
        [(1, "completed", 1000), (2, "completed", 500), (3, "failed", 700), (4, "completed", 0), (5, "completed", None), (6, "pending", 900)],
        "id long, state string, amount long",
    )
    paid = spark.createDataFrame(
        [(1, 400), (1, 600), (3, 700), (5, None), (99, 5), (99, -5), (None, 3), (None, None), (6, 900), (6, -900)], "payment_id long, settled_amount long"
    )
    found = settlements.settlement_reconciliation(payments, paid).collect()
    assert {(r.payment_id, r.problem, r.state, r.due_amount, r.settled_amount) for r in found} == {
        (2, "not_settled", "completed", Decimal(5), Decimal(0)),
        (3, "wrong_amount", "failed", Decimal(0), Decimal(7)),
        (99, "unknown_payment", None, Decimal(0), Decimal(0)),
        (None, "unknown_payment", None, Decimal(0), Decimal("0.03")),
    }


def test_balance_can_be_negative_and_ignores_other_dates(spark):
    day = dt.date(2024, 1, 1)
    payments = spark.createDataFrame([("completed", 100, day), ("completed", 7, dt.date(1999, 1, 1)), ("failed", 9, day)], "state string, amount long, created date")
    paid = spark.createDataFrame([(300, dt.datetime(2024, 1, 2, 18)), (5, None), (-50, dt.datetime(2024, 1, 3))], "settled_amount long, settled_at timestamp_ntz")
    rows = settlements.daily_settlement_balance(payments, paid, marts.time_spine(spark, "2024-01-01", "2024-01-04")).orderBy("date_day").collect()
    assert [r.outstanding_amount for r in rows] == [Decimal(1), Decimal(-2), Decimal("-1.5")]


def test_campaigns_from_event_properties(spark):
    rows = [(1, 5, "USD", '{"channel":"web","campaign":"a b"}', 2.0)] * 2
    rows += [(2, 5, "USD", '{"campaign":"a b","channel":"web"}', 3.0), (3, None, "USD", None, 1.0), (4, 6, "USD", '{"x":{"channel":"no"}}', None)]
    rows += [(5, 6, "USD", "{broken", -1.0), (6, 6, "usd", '{"channel":"Web","campaign":null}', None)]
    revenue = spark.createDataFrame(rows, "event_id long, user_id long, currency string, properties string, value double")
    assert as_bag(campaigns.campaign_revenue(revenue).collect()) == as_bag(
        [("web", "a b", "USD", 2, 1, 5.0), (None, None, "USD", 3, 1, 0.0), ("Web", None, "usd", 1, 1, None)]
    )


def test_sources_before_their_first_load_are_stale(spark):
    loads = spark.createDataFrame([(dt.datetime(2024, 1, 1, 3, 30),), (dt.datetime(2024, 1, 1, 4),), (None,)], "t timestamp_ntz")
    hours = [dt.datetime(2024, 1, 1, h) for h in range(8)]
    rows = quality.stale_moments({"s": (loads, "t", dt.timedelta(hours=2))}, hours[0], hours[-1], dt.timedelta(hours=1)).orderBy("as_of").collect()
    assert [(r.as_of, r.stale_since, r.stale_seconds) for r in rows] == [(h, None, None) for h in hours[:4]] + [(hours[7], hours[6], 3600.0)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_household_claims(spark, folder):
    tables = os.path.join(DATA_ROOT, folder)

    def read(name):
        return spark.read.parquet(f"{tables}/{name}.parquet")

    def places(rows, key):
        found = {}
        for r in rows.select(key, reporting.address_form("address").alias("form"), "postal_code").collect():
            if r.form is not None and r.postal_code is not None:
                found.setdefault((r.form, r.postal_code), set()).add(r[0])
        return found

    groups = {r.customer_id: (r.household_id, r.household_size) for r in analysis.customer_household_groups_job(spark, tables).collect()}
    homes = {place: {groups[c] for c in customers} for place, customers in places(read("customer_addresses"), "customer_id").items()}
    patients = {}
    for place, ids in places(read("patient_addresses"), "patient_id").items():
        for household in homes.get(place, ()):
            patients.setdefault(household, set()).update(ids)
    claimed = {}
    for r in current.latest_claims(read("claims")).collect():
        claimed.setdefault(r.patient_id, []).append(r.claim_amount or Decimal(0))
    want = [(*h, len(ids), sum(len(claimed.get(p, ())) for p in ids), sum((sum(claimed.get(p, ())) for p in ids), Decimal(0))) for h, ids in patients.items()]
    assert as_bag(analysis.household_claims_summary_job(spark, tables).collect()) == as_bag(want)


def test_patient_at_an_address_of_two_customers_counts_once(spark):
    schema = "customer_id long, address string, postal_code string"
    homes = spark.createDataFrame([(1, "1 Main St.", "1"), (2, "1 main street", "1"), (2, "2 Oak Ave", "1"), (3, "x", None)], schema)
    patients = spark.createDataFrame([(7, "1  MAIN Street", "1"), (8, "2 oak avenue", "1"), (9, "x", None), (10, None, "1")], schema.replace("customer", "patient"))
    claims = spark.createDataFrame([(1, 7, Decimal(5)), (2, 7, Decimal(-1)), (3, 9, Decimal(9))], "claim_id long, patient_id long, claim_amount decimal(10,2)")
    from martforge.operators.households import household_claims

    assert [tuple(r) for r in household_claims(homes, patients, claims).collect()] == [(1, 2, 2, 2, Decimal(4))]
