"""Streaming queries over the raw tables read as file streams."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from martforge.operators import claims, current, quality, staging
from martforge.plans.incremental import CurrentStateRefresher
from martforge.sources import SOURCES, Workspace, publish_table
from martforge.sources.raw import read_source
from martforge.sources.state import BucketedTable, replace_keys


def read_stream(spark: SparkSession, path: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table: a folder of files, or a single file.

    A file stream refuses the path of a single file but takes a pattern, which may
    match a file or a folder; ``{name}`` matches just ``name``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if path.endswith("/"):
        return reader.parquet(path)
    folder, _, name = path.rpartition("/")
    return reader.parquet(f"{folder}/{{{name}}}" if folder else f"{{{name}}}")


def read_table(spark: SparkSession, qualified: str) -> DataFrame:
    """Read a table that a streaming query's own session may have replaced;
    the refresh drops this session's cached location for it."""
    spark.catalog.refreshTable(qualified)
    return spark.table(qualified)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_to_end(writer: DataStreamWriter) -> None:
    """Start a query that processes everything available now, then stops."""
    _finish(writer.trigger(availableNow=True).start())


def append_stream(stream: DataFrame, ws: Workspace, name: str) -> DataFrame:
    """Append what a stream has to offer by now to table ``name`` of ``ws``, each row
    once, and return the table.  A later run goes on where the last one ended."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", ws.path("streams", name, "data"))
        .option("checkpointLocation", ws.path("streams", name, "checkpoint"))
        .outputMode("append")
    )
    _finish(writer.trigger(availableNow=True).toTable(ws.table(name)))
    return read_table(ws.spark, ws.table(name))


def replace_each_batch(
    stream: DataFrame,
    ws: Workspace,
    name: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    mode: str = "complete",
) -> str:
    """Run an aggregating stream whose every batch carries the whole result
    (complete mode) and store it, replacing the table each time."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        publish_table(finish(batch), ws, name)

    run_to_end(
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", ws.path("streams", name, "checkpoint"))
        .foreachBatch(write)
    )
    return ws.table(name)


def upsert_each_batch(stream: DataFrame, ws: Workspace, name: str, key: list[str]) -> BucketedTable:
    """Run an aggregating stream in update mode and upsert each batch's rows
    into a bucketed table by ``key``; only touched buckets are rewritten."""
    table = BucketedTable(ws, name, key)

    def write(batch: DataFrame, _batch_id: int) -> None:
        table.upsert(batch, replace_keys(key))

    run_to_end(
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", ws.path("streams", name, "checkpoint"))
        .foreachBatch(write)
    )
    return table


def read_bucketed(table: BucketedTable) -> DataFrame:
    """Read a bucketed table a streaming query's session may have changed."""
    table.spark.catalog.refreshTable(table.qualified)
    return table.read()


# Files taken per micro-batch, so that a large backlog is worked off in
# bounded batches rather than one.
DEFAULT_FILES_PER_BATCH = 1000


class StreamingShop:
    """The raw tables of one folder read as file streams."""

    def __init__(
        self,
        spark: SparkSession,
        tables_dir: str,
        max_files: int | None = DEFAULT_FILES_PER_BATCH,
        locations: dict[str, str] | None = None,
    ):
        self.spark = spark
        self.root = tables_dir.rstrip("/")
        self.max_files = max_files
        self.locations = dict(locations or {})

    def path(self, table: str) -> str:
        """Where ``table`` lives: an explicit location (a folder new files
        land in) or ``<tables_dir>/<table>.parquet``."""
        return self.locations.get(table, f"{self.root}/{table}.parquet")

    def stream(self, table: str) -> DataFrame:
        schema = self.spark.read.parquet(self.path(table)).schema
        return read_stream(self.spark, self.path(table), schema, self.max_files)

    def source(self, name: str) -> DataFrame:
        spec = SOURCES[name]
        return read_source(self.stream(spec.table), spec)

    def table(self, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(table))


def stream_revenue_feed(shop: StreamingShop, ws: Workspace) -> DataFrame:
    """Every revenue row appended to a table exactly once."""
    return append_stream(shop.source("revenue"), ws, "revenue_feed")


def stream_downstream_orders(shop: StreamingShop, ws: Workspace) -> DataFrame:
    """Every load-stamped order row appended downstream exactly once."""
    return append_stream(shop.source("trigger_new_orders"), ws, "downstream_orders")


def stream_stg_payments(shop: StreamingShop, ws: Workspace) -> DataFrame:
    """Payments staged batch by batch into an appended table."""
    return append_stream(staging.stg_payments(shop.source("payment")), ws, "stg_payments")


def stream_revenue_dedup(shop: StreamingShop, ws: Workspace) -> DataFrame:
    """Each revenue event written once, however late a repeat arrives.

    Without a watermark the set of seen event ids is kept in state for good;
    that is what makes a repeat days later still a repeat."""
    deduped = shop.source("revenue").dropDuplicates(["event_id"])
    return append_stream(deduped, ws, "revenue_dedup")


def stream_daily_revenue(shop: StreamingShop, ws: Workspace) -> DataFrame:
    """Events and revenue per load date and currency, each event once."""
    events = shop.source("revenue").dropDuplicates(["event_id"])
    daily = events.groupBy(F.to_date("load_timestamp").alias("load_date"), "currency").agg(
        F.count(F.lit(1)).alias("events"), F.sum("value").alias("revenue")
    )
    return read_table(shop.spark, replace_each_batch(daily, ws, "daily_revenue"))


def stream_order_state_violations(shop: StreamingShop, ws: Workspace) -> DataFrame:
    """Running count of raw order rows per state outside the accepted list."""
    bad = quality.accepted_values(shop.source("orders"), "state", quality.ACCEPTED_ORDER_STATES)
    return read_table(shop.spark, replace_each_batch(bad, ws, "order_state_violations"))


def stream_customer_order_stats(shop: StreamingShop, ws: Workspace) -> DataFrame:
    """Running first and latest order date and order count per customer id."""
    orders = shop.source("orders").where(F.col("user_id").isNotNull())
    stats = orders.groupBy(F.col("user_id").alias("customer_id")).agg(
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("most_recent_order_date"),
        F.count("id").alias("number_of_orders"),
    )
    return read_bucketed(upsert_each_batch(stats, ws, "customer_order_stats", ["customer_id"]))


def stream_provider_claim_totals(shop: StreamingShop, ws: Workspace, precision: int = 10) -> DataFrame:
    """Provider-name claim totals kept current while claims stream in; the
    provider table is static."""
    joined = claims.claims_with_providers(shop.stream("claims"), shop.table("providers")).where(
        F.col("provider_name").isNotNull()
    )
    running = joined.groupBy("provider_name").agg(
        F.sum("claim_amount").alias("total"),
        F.count("claim_amount").alias("n_amounts"),
        F.count("claim_id").alias("claim_count"),
    )

    def finish(batch: DataFrame) -> DataFrame:
        avg = F.try_divide(F.col("total"), F.col("n_amounts").cast("decimal(20,0)"))
        return batch.select(
            "provider_name",
            claims.checked_decimal(F.col("total"), precision, what="total_claim_amount").alias("total_claim_amount"),
            claims.checked_decimal(avg, precision, what="avg_claim_amount").alias("avg_claim_amount"),
            F.col("claim_count").cast("bigint").alias("claim_count"),
        )

    return read_table(shop.spark, replace_each_batch(running, ws, "provider_claim_totals", finish))


def stream_revenue_freshness(shop: StreamingShop, ws: Workspace, as_of) -> DataFrame:
    """Latest revenue load time and its staleness verdict, kept current."""
    spec = SOURCES["revenue"]
    latest = shop.source("revenue").agg(F.max(spec.loaded_at).alias("loaded_at"))

    def finish(batch: DataFrame) -> DataFrame:
        return quality.freshness(batch, "loaded_at", spec.warn_after, as_of, "revenue")

    name = "revenue_freshness"
    # Before any batch arrives the report says nothing was loaded.
    empty = shop.spark.createDataFrame([], "loaded_at timestamp_ntz")
    publish_table(finish(empty), ws, name)
    return read_table(shop.spark, replace_each_batch(latest, ws, name, finish))


def stream_latest_orders(shop: StreamingShop, ws: Workspace) -> DataFrame:
    """Current-state orders upserted batch by batch into a bucketed table; an
    older version arriving late never replaces a newer one."""
    table = BucketedTable(ws, "latest_orders", ["id"])

    def write(batch: DataFrame, _batch_id: int) -> None:
        table.upsert(batch, lambda e, rows: current.merge_latest(e, rows, "id", "_etl_loaded_at"))

    run_to_end(
        shop.source("orders")
        .writeStream.option("checkpointLocation", ws.path("streams", "latest_orders", "checkpoint"))
        .foreachBatch(write)
    )
    return read_bucketed(table)


ORDER_FIELDS = ("id", "user_id", "order_date", "state", "_etl_loaded_at")
PAYMENT_FIELDS = ("id", "order_id", "payment_method", "state", "amount", "created", "_batched_at")


def stream_order_analytics(shop: StreamingShop, ws: Workspace) -> DataFrame:
    """The current-state reporting table kept up to date while orders and
    payments both stream in, in any order of arrival.

    Both streams are carried in one envelope so that each micro-batch holds
    whatever arrived from either; the batch is merged by the same refresher
    as the incremental batch job."""
    spark = shop.spark
    orders = shop.source("orders")
    payments = shop.source("payment")
    envelope = orders.select(
        F.lit("order").alias("kind"),
        F.struct(*ORDER_FIELDS).alias("o"),
        F.lit(None).cast(payments.select(F.struct(*PAYMENT_FIELDS)).schema[0].dataType).alias("p"),
    ).unionByName(
        payments.select(
            F.lit("payment").alias("kind"),
            F.lit(None).cast(orders.select(F.struct(*ORDER_FIELDS)).schema[0].dataType).alias("o"),
            F.struct(*PAYMENT_FIELDS).alias("p"),
        )
    )
    customers = read_source(shop.table(SOURCES["customers"].table), SOURCES["customers"])
    refresher = CurrentStateRefresher(spark, ws, customers)

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch = batch.persist()
        try:
            refresher.apply(
                batch.where(F.col("kind") == "order").select("o.*"),
                batch.where(F.col("kind") == "payment").select("p.*"),
            )
        finally:
            batch.unpersist()

    run_to_end(envelope.writeStream.option("checkpointLocation", ws.path("streams", "order_analytics", "checkpoint")).foreachBatch(write))
    return read_bucketed(refresher.report)


# DuckDB statements over the raw tables stating what the streamed copies hold
# once the whole table has been read; the tests compare the streams with them.
STREAM_REVENUE_FEED_SQL = "select * from revenue"
STREAM_DOWNSTREAM_ORDERS_SQL = "select * from trigger_new_orders"
STREAM_REVENUE_DEDUP_SQL = "select distinct * from revenue"
STREAM_DAILY_REVENUE_SQL = """
select cast(load_timestamp as date) as load_date, currency, count(*) as events, sum(value) as revenue
from (select distinct * from revenue) group by 1, 2
"""
STREAM_ORDER_STATE_VIOLATIONS_SQL = """
select state as value_field, count(*) as n_records from shop_orders
where state is not null
  and state not in ('placed', 'shipped', 'completed', 'returned', 'return_pending')
group by 1
"""
STREAM_CUSTOMER_ORDER_STATS_SQL = """
select user_id as customer_id, min(order_date) as first_order_date,
       max(order_date) as most_recent_order_date, count(id) as number_of_orders
from shop_orders where user_id is not null group by 1
"""
