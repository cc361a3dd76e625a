"""Bulk table loading driven by a control table.

Each control row names a source table and a target table by schema and name.
The loader lists the copies in a fixed order (by target, then source), checks
every pair before the first write, and appends each source to its target by
column position, casting values to the target's types.  A dry run only
returns the plan.  Only the control table is collected; every copy is a
distributed write.  A repeated control row appends twice and a rerun appends
again: the copies are plain appends, not merges.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from martforge.sources.catalog import quote

CONTROL_COLUMNS = ("source_table", "source_schema", "target_table", "target_schema")


def load_plan(control: DataFrame) -> DataFrame:
    """``step, source, target`` per control row, names lower-cased as
    ``schema.table``; steps count from 1 in order of target, then source."""
    cols = {c.lower(): c for c in control.columns}
    missing = [c for c in CONTROL_COLUMNS if c not in cols]
    if missing:
        raise ValueError(f"control table lacks column(s): {', '.join(missing)}")

    def name(schema: str, table: str):
        return F.lower(F.concat_ws(".", F.col(cols[schema]), F.col(cols[table])))

    pairs = control.select(
        name("source_schema", "source_table").alias("source"),
        name("target_schema", "target_table").alias("target"),
    )
    # The control table is small and bounded, so a global ordering is cheap.
    w = Window.orderBy("target", "source")
    return pairs.select(F.row_number().over(w).cast(IntegerType()).alias("step"), "source", "target")


@dataclass(frozen=True)
class Step:
    step: int
    source: str
    target: str


Resolver = Callable[[str], str]


def qualify(mapping: dict[str, str]) -> Resolver:
    """A resolver from ``schema.table`` names to quoted catalog names, with
    logical schema names mapped through ``mapping``."""

    def resolve(dotted: str) -> str:
        schema, table = dotted.split(".", 1)
        return f"{quote(mapping.get(schema, schema))}.{quote(table)}"

    return resolve


def validate(spark: SparkSession, steps: list[Step], resolve: Resolver) -> None:
    """Every source and target must exist and agree in column count."""
    problems = []
    for s in steps:
        src, tgt = resolve(s.source), resolve(s.target)
        if not spark.catalog.tableExists(src):
            problems.append(f"step {s.step}: source {s.source} does not exist")
            continue
        if not spark.catalog.tableExists(tgt):
            problems.append(f"step {s.step}: target {s.target} does not exist")
            continue
        n_src, n_tgt = len(spark.table(src).columns), len(spark.table(tgt).columns)
        if n_src != n_tgt:
            problems.append(f"step {s.step}: {s.source} has {n_src} columns, {s.target} has {n_tgt}")
    if problems:
        raise ValueError("load plan is invalid:\n" + "\n".join(problems))


def append_by_position(spark: SparkSession, source: str, target: str) -> None:
    """Append all rows of ``source`` to ``target``, matching columns by
    position and casting to the target's types."""
    src = spark.table(source)
    tgt = spark.table(target).schema
    cast = src.select(*[F.col(quote(c)).cast(f.dataType).alias(f.name) for c, f in zip(src.columns, tgt.fields)])
    cast.write.insertInto(target)


def load_tables(
    spark: SparkSession, control: DataFrame, resolve: Resolver, dry_run: bool = True
) -> DataFrame:
    """Run (or, by default, only list) the control table's copies and return
    the plan.  Steps run in order with no rollback: steps already done stay
    written if a later one fails."""
    plan = load_plan(control)
    steps = [Step(r.step, r.source, r.target) for r in plan.collect()]
    result = spark.createDataFrame([(s.step, s.source, s.target) for s in steps], "step int, source string, target string")
    if dry_run:
        return result
    validate(spark, steps, resolve)
    for s in steps:
        append_by_position(spark, resolve(s.source), resolve(s.target))
    return result
