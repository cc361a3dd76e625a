"""Jobs that continue earlier runs in a named schema, and rejected rows."""

import datetime as dt
import uuid

from pyspark.sql import functions as F

from martforge.jobs import current as current_jobs
from martforge.jobs import scheduled, shop
from martforge.jobs.current import CurrentModels
from martforge.plans import history, schedule, validated
from martforge.sources import RawTables, Workspace

from table_helpers import as_bag


def test_second_session_continues_every_relation(spark, sf0001):
    name = f"shop_{uuid.uuid4().hex[:8]}"
    first = scheduled.scheduled_shop_runs_job(spark, sf0001, name, ("2022-01-01", "2024-07-01"))
    held = {(r.run, r.relation): r.row_count for r in first.collect()}
    assert len(held) == 8 and held[1, "fct_orders"] < held[2, "fct_orders"]
    later = spark.newSession()
    ws = Workspace.open(later, name)
    seen = later.table(ws.table("revenue_events")).count()
    assert seen == held[2, "revenue_events"]
    log = scheduled.scheduled_shop_runs_job(later, sf0001, name, ("2027-01-01", "2027-01-01")).collect()
    assert {r.run for r in log} == {3, 4}
    now = {(r.run, r.relation): r.row_count for r in log}
    assert all(now[3, relation] == now[4, relation] for _, relation in now)
    for relation, job in (
        ("fct_orders", shop.fct_orders_job), ("dim_customers", shop.dim_customers_job),
        ("order_analytics_current", current_jobs.order_analytics_current_job),
    ):
        want = job(later, sf0001)
        assert as_bag(later.table(ws.table(relation)).drop("_bucket").select(want.columns).collect()) == as_bag(want.collect())
    events = RawTables(later, sf0001).source("revenue").distinct()
    assert as_bag(later.table(ws.table("revenue_events")).collect()) == as_bag(events.collect())


def test_events_landed_twice_count_once(spark, sf0001):
    ws, raw = Workspace.create(spark, "landed"), RawTables(spark, sf0001)
    moment = dt.datetime(2024, 1, 1)
    # A run that stopped after landing its rows, before it noted how far it got.
    schedule.seen_by(raw.source("revenue"), "load_timestamp", moment).write.parquet(ws.path("landing", "revenue"))
    table = schedule.stream_revenue_events(raw, ws, moment)
    assert table.count() == table.select("event_id").distinct().count() > 0


def test_failed_publish_keeps_the_table_and_is_recorded(spark, tmp_path):
    customers = "id bigint, first_name string, last_name string"
    orders = "id bigint, user_id bigint, order_date date, state string, _etl_loaded_at timestamp_ntz"
    payments = "id bigint, order_id bigint, payment_method string, state string, amount bigint, created date, _batched_at timestamp_ntz"
    day = [dt.datetime(2024, 1, d) for d in range(1, 6)]
    spark.createDataFrame([(1, "A", "B")], customers).write.parquet(str(tmp_path / "shop_customers.parquet"))
    rows = [(1, 1, day[0], "placed", day[1]), (2, None, day[0], "placed", day[2])]
    spark.createDataFrame(rows, orders).write.parquet(str(tmp_path / "shop_orders.parquet"))
    spark.createDataFrame([(1, 2, "coupon", "failed", 1, day[0], day[3]), (2, 2, None, None, 1, None, day[3])], payments).write.parquet(str(tmp_path / "payments.parquet"))
    name = f"reports_{uuid.uuid4().hex[:8]}"
    moments = tuple(str(d) for d in day[:4])
    found = scheduled.order_analytics_publish_history_job(spark, str(tmp_path), name, moments[:3]).orderBy("run").collect()
    assert [tuple(r)[2:] for r in found] == [("pass", 0, 0, 0), ("pass", 1, 0, 1), ("fail", 2, 1, 1)]
    found = scheduled.order_analytics_publish_history_job(spark.newSession(), str(tmp_path), name, moments[3:]).orderBy("run").collect()
    assert [r.run for r in found] == [1, 2, 3, 4] and tuple(found[3])[2:] == ("fail", 3, 2, 1)
    assert [r.order_id for r in spark.table(f"{name}.order_analytics").collect()] == [1]
    # Nothing was ever published where the first run already fails.
    only = history.publish_and_record(RawTables(spark, str(tmp_path)), Workspace.create(spark, "reports"), day[4]).first()
    assert (only.run, only.verdict, only.published_rows) == (1, "fail", None)


def test_order_rejected_only_by_the_sum_of_its_payments(spark):
    day = dt.date(2024, 1, 1)
    orders = spark.createDataFrame(
        [(1, 5, day, "placed"), (2, 5, day, "placed"), (3, None, day, "lost"), (4, 5, day, "placed")], "id long, user_id long, order_date date, state string"
    )
    payments = spark.createDataFrame(
        [(1, 1, "coupon", "completed", 100, day), (2, 1, "coupon", "completed", -300, day), (3, 1, None, "completed", 900, day), (4, 3, "coupon", "x", 1, day)]
        + [(5, 8, "coupon", "x", 1, day), (6, None, "coupon", None, 1, day), (7, 2, "coupon", "x", 5, day), (8, 2, "gift_card", "x", -5, day)],
        "id long, order_id long, payment_method string, state string, amount long, created date",
    )
    checked_orders, checked_payments = validated.validate(orders, payments)
    assert {r.id: r.reasons for r in checked_orders.collect()} == {
        1: ["payments sum to less than zero"], 2: [], 3: ["user_id is missing", "state is not accepted"], 4: []
    }
    assert {r.id: r.reasons for r in checked_payments.collect()} == {
        1: ["order is rejected"], 2: ["order is rejected"], 3: ["payment_method is missing", "order is rejected"], 4: ["order is rejected"],
        5: ["order is unknown"], 6: ["order_id is missing", "state is missing"], 7: [], 8: [],
    }


def test_every_row_is_published_or_in_quarantine(spark, sf0001):
    models, ws = CurrentModels(spark, sf0001), Workspace.create(spark, "validated")
    published = validated.publish_validated_orders(ws, models.m.customers, models.orders, models.payments)
    aside = spark.table(ws.table("quarantine"))
    assert aside.where(F.size("reasons") == 0).count() == 0
    for kind, column, rows in (("order", "order_id", models.orders), ("payment", "payment_id", models.payments)):
        kept = [r[0] for r in published.select(column).where(F.col(column).isNotNull()).distinct().collect()]
        gone = [r.id for r in aside.where(F.col("kind") == kind).collect()]
        assert sorted(kept + gone) == sorted(r.id for r in rows.collect())
