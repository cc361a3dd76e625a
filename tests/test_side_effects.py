"""Publishing, loading and streaming: what is written, replaced or kept."""

import datetime as dt
from decimal import Decimal
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from table_helpers import as_bag

from martforge.jobs import loading, shop
from martforge.sources import RawTables, Workspace, publish_table, publish_view
from martforge.sources.contract import publish_checked
from martforge.sources.loader import load_tables, qualify
from martforge.sources.raw import MissingColumnError, SourceSpec, read_source
from martforge.streaming import feeds


def test_publish_table_replaces_and_survives_a_failed_job(spark):
    ws = Workspace.create(spark, "t")
    name = publish_table(spark.range(5), ws, "t")
    assert spark.table(name).count() == 5
    publish_table(spark.range(3), ws, "t")
    assert spark.table(name).count() == 3
    failing = spark.range(10).select(
        F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id")
    )
    with pytest.raises(Exception):
        publish_table(failing, ws, "t")
    assert sorted(r.id for r in spark.table(name).collect()) == [0, 1, 2]


def test_contract_breach_leaves_old_table(spark):
    ws = Workspace.create(spark, "c")
    good = spark.createDataFrame(
        [(1, 2, "a", "b", dt.date(2024, 1, 1), "placed", 3, "coupon", None, None, None, None)],
        "order_id bigint, customer_id bigint, first_name string, last_name string, order_date date, "
        "state string, payment_id bigint, payment_method string, amount decimal(16,2), created_at date, "
        "first_order_date date, most_recent_order_date date",
    )
    assert publish_checked(spark, good, ws, "oa").count() == 0
    bad = good.withColumn("customer_id", F.lit(None).cast("bigint"))
    v = publish_checked(spark, bad, ws, "oa").collect()
    assert [(r.column_name, r.problem, r.n_rows) for r in v] == [("customer_id", "null", 1)]
    assert spark.table(ws.table("oa")).first().customer_id == 2


def test_later_session_reads_the_view_and_sees_added_files(spark, tmp_path):
    ws = Workspace.create(spark, "v")
    orders = "id bigint, user_id bigint, order_date date, state string, _etl_loaded_at timestamp_ntz"
    spark.createDataFrame([(1, "A", None)], "id bigint, first_name string, last_name string").write.parquet(str(tmp_path / "shop_customers.parquet"))
    spark.createDataFrame([(10, 1, dt.date(2024, 1, 1), "placed", dt.datetime(2024, 1, 1))], orders).write.parquet(str(tmp_path / "shop_orders.parquet"))
    view = publish_view(ws, "dim", shop.dim_customers_query(RawTables(spark, str(tmp_path))))
    assert spark.table(view).first().number_of_orders == 1
    # A program other than Spark adds a file to the orders' folder.
    rows = {"id": [11], "user_id": [1], "order_date": [dt.date(2024, 2, 1)], "state": ["placed"], "_etl_loaded_at": [dt.datetime(2024, 2, 1)]}
    pq.write_table(pa.table(rows), tmp_path / "shop_orders.parquet" / "added.parquet")
    for session in (spark, spark.newSession()):
        again = session.table(view).first()
        assert (again.number_of_orders, again.most_recent_order_date) == (2, dt.date(2024, 2, 1))


def test_read_source_checks_declaration(spark):
    df = spark.createDataFrame([(1, "a")], "ID bigint, First_Name string")
    spec = SourceSpec("c", "c", ("id", "first_name"))
    assert read_source(df, spec).columns == ["id", "first_name"]
    with pytest.raises(MissingColumnError, match="last_name"):
        read_source(df, SourceSpec("c", "c", ("id", "first_name", "last_name")))
    with pytest.raises(MissingColumnError, match="not a timestamp"):
        read_source(df.withColumn("ts", F.lit("x")), SourceSpec("r", "r", None, loaded_at="ts"))


def test_load_stamped_source_reads_text_time_as_timestamp(spark):
    spec = SourceSpec("t", "t", None, loaded_at="order_date", read_loaded_at_as_timestamp=True)
    ok = spark.createDataFrame([(1, "2024-06-03 02:13:47.74053"), (2, None)], "id bigint, order_date string")
    rows = read_source(ok, spec).collect()
    assert rows[0].order_date == dt.datetime(2024, 6, 3, 2, 13, 47, 740530) and rows[1].order_date is None
    bad = spark.createDataFrame([(1, "yesterday")], "id bigint, order_date string")
    with pytest.raises(Exception, match="not a timestamp"):
        read_source(bad, spec).collect()
    with pytest.raises(MissingColumnError):
        read_source(bad.drop("order_date"), spec)


def test_fact_table_rerun_gives_same_rows(spark, sf0001):
    first = shop.fct_orders_job(spark, sf0001).count()
    assert shop.fct_orders_job(spark, sf0001).count() == first


def test_loader_dry_run_positional_append_and_repeat(spark, tmp_path):
    ws = Workspace.create(spark, "l")
    raw = ws.subschema("raw")
    arch = ws.subschema("archive")
    spark.createDataFrame([("1", "x"), ("2", "y")], "a string, b string").write.saveAsTable(f"{raw}.src")
    spark.sql(f"CREATE TABLE {arch}.tgt (n bigint, label string) USING parquet")
    # Made-up control rows for the test: one source copied twice, names in mixed case.
    control = spark.createDataFrame(
        [("SRC", "Raw", "tgt", "archive"), ("src", "raw", "TGT", "ARCHIVE")],
        "source_table string, source_schema string, target_table string, target_schema string",
    )
    resolve = qualify({"raw": raw, "archive": arch})
    plan = load_tables(spark, control, resolve, dry_run=True).collect()
    assert [tuple(r) for r in plan] == [(1, "raw.src", "archive.tgt"), (2, "raw.src", "archive.tgt")]
    assert spark.table(f"{arch}.tgt").count() == 0
    load_tables(spark, control, resolve, dry_run=False)
    rows = spark.table(f"{arch}.tgt").collect()
    assert sorted((r.n, r.label) for r in rows) == [(1, "x"), (1, "x"), (2, "y"), (2, "y")]
    load_tables(spark, control, resolve, dry_run=False)
    assert spark.table(f"{arch}.tgt").count() == 8


def test_loader_validates_before_writing(spark):
    ws = Workspace.create(spark, "lv")
    raw = ws.subschema("raw")
    arch = ws.subschema("archive")
    spark.createDataFrame([(1,)], "a bigint").write.saveAsTable(f"{raw}.ok")
    spark.sql(f"CREATE TABLE {arch}.t1 (a bigint) USING parquet")
    control = spark.createDataFrame(
        [("ok", "raw", "t1", "archive"), ("missing", "raw", "t1", "archive")],
        "source_table string, source_schema string, target_table string, target_schema string",
    )
    with pytest.raises(ValueError, match="missing does not exist"):
        load_tables(spark, control, qualify({"raw": raw, "archive": arch}), dry_run=False)
    assert spark.table(f"{arch}.t1").count() == 0


def test_reconciliation_is_ok(spark, sf0001):
    rows = loading.load_reconciliation_job(spark, sf0001).collect()
    assert rows and all(r.status == "ok" and r.expected_rows == r.added_rows for r in rows)


def _write_batches(folder, batches, schema):
    for i, rows in enumerate(batches):
        table = pa.Table.from_pylist(rows, schema=schema)
        pq.write_table(table, os.path.join(folder, f"part-{i:03d}.parquet"))


def test_stream_restart_neither_loses_nor_doubles(spark):
    folder = tempfile.mkdtemp(prefix="stream-src-", dir="/tmp")
    schema = pa.schema([("id", pa.int64()), ("order_date", pa.timestamp("us"))])
    t = dt.datetime(2024, 6, 1, 12)
    _write_batches(folder, [[{"id": 1, "order_date": t}, {"id": 1, "order_date": t}], [{"id": 2, "order_date": t}]], schema)
    ws = Workspace.create(spark, "s")
    spark_schema = spark.read.parquet(folder).schema
    stream = feeds.read_stream(spark, folder, spark_schema, max_files=1)
    out = feeds.append_stream(stream, ws, "copy")
    assert out.count() == 3
    # A restart with the same checkpoint after a new file lands copies only the new rows.
    pq.write_table(pa.Table.from_pylist([{"id": 3, "order_date": t}], schema=schema), os.path.join(folder, "part-100.parquet"))
    stream = feeds.read_stream(spark, folder, spark_schema, max_files=1)
    again = feeds.append_stream(stream, ws, "copy")
    assert sorted(r.id for r in again.collect()) == [1, 1, 2, 3]
    later = spark.newSession().table(ws.table("copy"))
    assert later.count() == 4


def test_stream_latest_orders_ignores_late_older_version(spark):
    folder = tempfile.mkdtemp(prefix="stream-orders-", dir="/tmp")
    schema = pa.schema(
        [("id", pa.int64()), ("user_id", pa.int64()), ("order_date", pa.date32()), ("state", pa.string()),
         ("_etl_loaded_at", pa.timestamp("us"))]
    )
    d, t1, t2 = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 5)
    _write_batches(
        folder,
        [
            [{"id": 1, "user_id": 5, "order_date": d, "state": "returned", "_etl_loaded_at": t2}],
            [{"id": 1, "user_id": 5, "order_date": d, "state": "placed", "_etl_loaded_at": t1},
             {"id": 2, "user_id": 6, "order_date": d, "state": None, "_etl_loaded_at": t1}],
        ],
        schema,
    )
    ws = Workspace.create(spark, "sl")
    shop_stream = feeds.StreamingShop(spark, os.path.dirname(folder), max_files=1, locations={"shop_orders": folder})
    got = {r.id: r.state for r in feeds.stream_latest_orders(shop_stream, ws).collect()}
    assert got == {1: "returned", 2: None}


def test_raw_tables_reads_folder(spark, sf0001):
    assert RawTables(spark, sf0001).source("orders").columns == ["id", "user_id", "order_date", "state", "_etl_loaded_at"]


def test_stateful_stream_restart_keeps_dedup_state_and_counts(spark):
    folder = tempfile.mkdtemp(prefix="stream-revenue-", dir="/tmp")
    schema = pa.schema(
        [("event_id", pa.int64()), ("user_id", pa.int64()), ("sku", pa.string()), ("value", pa.float64()),
         ("currency", pa.string()), ("properties", pa.string()), ("load_timestamp", pa.timestamp("us"))]
    )

    def event(i, value, day=1, currency="USD"):
        return {"event_id": i, "user_id": 1, "sku": "s", "value": value, "currency": currency,
                "properties": None, "load_timestamp": dt.datetime(2024, 1, day, 10)}

    _write_batches(folder, [[event(1, 10.0), event(2, 5.0)], [event(1, 10.0), event(3, None, currency=None)]], schema)
    ws = Workspace.create(spark, "sr")
    shop_stream = feeds.StreamingShop(spark, "/nonexistent", max_files=1, locations={"revenue": folder})
    first = {(r.load_date, r.currency): (r.events, r.revenue) for r in feeds.stream_daily_revenue(shop_stream, ws).collect()}
    assert first == {(dt.date(2024, 1, 1), "USD"): (2, 15.0), (dt.date(2024, 1, 1), None): (1, None)}
    # After a restart, a repeat of event 2 is still a repeat; a new event adds to the day.
    pq.write_table(
        pa.Table.from_pylist([event(2, 5.0), event(4, 1.0)], schema=schema), os.path.join(folder, "part-100.parquet")
    )
    again = {(r.load_date, r.currency): (r.events, r.revenue) for r in feeds.stream_daily_revenue(shop_stream, ws).collect()}
    assert again == {(dt.date(2024, 1, 1), "USD"): (3, 16.0), (dt.date(2024, 1, 1), None): (1, None)}


ORDER_SCHEMA = pa.schema(
    [("id", pa.int64()), ("user_id", pa.int64()), ("order_date", pa.date32()), ("state", pa.string()),
     ("_etl_loaded_at", pa.timestamp("us"))]
)
PAYMENT_SCHEMA = pa.schema(
    [("id", pa.int64()), ("order_id", pa.int64()), ("payment_method", pa.string()), ("state", pa.string()),
     ("amount", pa.int64()), ("created", pa.date32()), ("_batched_at", pa.timestamp("us"))]
)


def test_stream_order_analytics_handles_arrival_order_and_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-oa-", dir="/tmp")
    folders = {name: os.path.join(root, name) for name in ("shop_orders", "payments", "shop_customers")}
    for f in folders.values():
        os.makedirs(f)
    pq.write_table(
        pa.Table.from_pylist([{"id": 1, "first_name": "Ada", "last_name": "L."}],
                             schema=pa.schema([("id", pa.int64()), ("first_name", pa.string()), ("last_name", pa.string())])),
        os.path.join(folders["shop_customers"], "c.parquet"),
    )
    d, t = dt.date(2024, 1, 1), dt.datetime(2024, 1, 1, 8)

    def order(i, day, loaded):
        return {"id": i, "user_id": 1, "order_date": dt.date(2024, 1, day), "state": "placed", "_etl_loaded_at": loaded}

    def payment(i, order_id, cents):
        return {"id": i, "order_id": order_id, "payment_method": "coupon", "state": "completed", "amount": cents,
                "created": d, "_batched_at": t}

    # First delivery: order 11 alone, and a payment for order 10, which has not arrived yet.
    pq.write_table(pa.Table.from_pylist([order(11, 3, t)], schema=ORDER_SCHEMA), os.path.join(folders["shop_orders"], "a.parquet"))
    pq.write_table(pa.Table.from_pylist([payment(100, 10, 1000)], schema=PAYMENT_SCHEMA), os.path.join(folders["payments"], "a.parquet"))
    ws = Workspace.create(spark, "soa")
    shop_stream = feeds.StreamingShop(spark, root, max_files=1, locations=folders)
    first = {(r.order_id, r.payment_id): (r.amount, r.first_order_date) for r in feeds.stream_order_analytics(shop_stream, ws).collect()}
    assert first == {(11, None): (None, dt.date(2024, 1, 3))}
    # After a restart: order 10 arrives, then a payment for order 11.
    pq.write_table(pa.Table.from_pylist([order(10, 1, t)], schema=ORDER_SCHEMA), os.path.join(folders["shop_orders"], "b.parquet"))
    pq.write_table(pa.Table.from_pylist([payment(101, 11, 250)], schema=PAYMENT_SCHEMA), os.path.join(folders["payments"], "b.parquet"))
    second = {(r.order_id, r.payment_id): (r.amount, r.first_order_date) for r in feeds.stream_order_analytics(shop_stream, ws).collect()}
    assert second == {
        (10, 100): (Decimal("30.00"), dt.date(2024, 1, 1)),
        (11, 101): (Decimal("7.50"), dt.date(2024, 1, 1)),
    }


def test_project_run_counts_match_each_model(spark, sf0001):
    from martforge.jobs import shop as shop_jobs
    from martforge.plans import project

    ws = Workspace.create(spark, "proj")
    report = {r.relation: (r.materialization, r.row_count) for r in project.run_project(spark, RawTables(spark, sf0001), ws).collect()}
    expected = {
        "stg_customers": ("view", shop_jobs.stg_customers_job(spark, sf0001).count()),
        "stg_orders": ("view", shop_jobs.stg_orders_job(spark, sf0001).count()),
        "stg_payments": ("view", shop_jobs.stg_payments_job(spark, sf0001).count()),
        "dim_customers": ("view", shop_jobs.dim_customers_job(spark, sf0001).count()),
        "fct_orders": ("table", shop_jobs.fct_orders_job(spark, sf0001).count()),
        "time_spine": ("table", 9862),
        "trigger_new_orders": ("table", 2),
        "descendent": ("view", shop_jobs.descendent_job(spark, sf0001).count()),
        "downstream_orders": ("view", shop_jobs.downstream_orders_job(spark, sf0001).count()),
    }
    for name, want in expected.items():
        assert report[name] == want, name
    oa = shop_jobs.order_analytics_job(spark, sf0001)
    has_null_customer = oa.where("customer_id is null").limit(1).count() > 0
    assert report["order_analytics"] == (("failed", None) if has_null_customer else ("table", oa.count()))
    # A rerun replaces every table and gives the same report.
    again = {r.relation: (r.materialization, r.row_count) for r in project.run_project(spark, RawTables(spark, sf0001), ws).collect()}
    assert again == report


def test_stamped_orders_keep_repeats_and_carry_one_time(spark, sf0001):
    at = dt.datetime(2024, 5, 6, 7, 8, 9, 10)
    stamped = shop.stamp_new_orders_job(spark, sf0001, at=at)
    dated = RawTables(spark, sf0001).source("orders").where("order_date is not null")
    assert [tuple(r) for r in stamped.select("order_date").distinct().collect()] == [(at,)]
    assert as_bag(stamped.select("id").collect()) == as_bag(dated.select("id").collect())
    assert stamped.count() > stamped.select("id").distinct().count()
