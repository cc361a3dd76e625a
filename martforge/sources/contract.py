"""Publishing a table only when it meets its output contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martforge.operators import quality
from martforge.sources.catalog import Workspace
from martforge.sources.publish import publish_table


def publish_checked(
    spark: SparkSession,
    df: DataFrame,
    ws: Workspace,
    name: str,
    contract: quality.Contract = quality.ORDER_ANALYTICS_CONTRACT,
) -> DataFrame:
    """Store ``df`` as ``name`` only if it meets ``contract``; on any
    violation nothing is written and an older table stays as it was."""
    problems = quality.schema_violations(df, contract)
    if not problems:
        problems = [tuple(r) for r in quality.null_violations(df, contract).collect()]
    violations = spark.createDataFrame(problems, quality.VIOLATION_SCHEMA)
    if not problems:
        publish_table(quality.conform(df, contract), ws, name)
    return violations
