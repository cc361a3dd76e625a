"""Jobs for the control-table loader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.sources import RawTables, Workspace
from martforge.sources.loader import load_plan, load_tables, qualify
from martforge.sources.publish import register_external


def prepare_load(spark: SparkSession, tables_dir: str) -> tuple[Workspace, DataFrame, dict[str, str]]:
    """Register the control table's sources (schema ``raw``) over the raw
    files and create each target (schema ``archive``) empty, with the
    columns of the first source that names it, as the loader expects."""
    raw = RawTables(spark, tables_dir)
    control = raw["metadata_table"]
    ws = Workspace.create(spark, "load")
    plan = [(r.source, r.target) for r in load_plan(control).collect()]
    mapping: dict[str, str] = {}
    for dotted in sorted({p for pair in plan for p in pair}):
        logical = dotted.split(".", 1)[0]
        if logical not in mapping:
            mapping[logical] = ws.subschema(logical)
    for source, _ in plan:
        schema, table = source.split(".", 1)
        register_external(spark, mapping[schema], table, raw.path(table))
    resolve = qualify(mapping)
    for source, target in plan:
        tgt = resolve(target)
        if not spark.catalog.tableExists(tgt):
            schema, table = target.split(".", 1)
            src_schema = spark.table(resolve(source)).schema
            spark.catalog.createTable(
                f"{mapping[schema]}.{table}", path=ws.path("targets", table), source="parquet", schema=src_schema
            )
    return ws, control, mapping


def load_plan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: the copies the control table asks for; nothing is written."""
    return load_plan(RawTables(spark, tables_dir)["metadata_table"])


def dynamic_data_loading_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append every source named in the control table to its target and
    return the executed plan."""
    _, control, mapping = prepare_load(spark, tables_dir)
    return load_tables(spark, control, qualify(mapping), dry_run=False)


def load_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the load once and compare, per target, the rows it gained with the
    rows its control entries should have copied."""
    _, control, mapping = prepare_load(spark, tables_dir)
    resolve = qualify(mapping)
    plan = [(r.source, r.target) for r in load_plan(control).collect()]
    targets = sorted({t for _, t in plan})
    source_rows = {s: spark.table(resolve(s)).count() for s in {s for s, _ in plan}}
    before = {t: spark.table(resolve(t)).count() for t in targets}
    load_tables(spark, control, resolve, dry_run=False)
    after = {t: spark.table(resolve(t)).count() for t in targets}
    rows = []
    for t in targets:
        expected = sum(source_rows[s] for s, tt in plan if tt == t)
        added = after[t] - before[t]
        rows.append((t, expected, added))
    out = spark.createDataFrame(rows, "target string, expected_rows bigint, added_rows bigint")
    return out.withColumn(
        "status", F.when(F.col("expected_rows") == F.col("added_rows"), "ok").otherwise("mismatch")
    )
