"""Publishing results as views or stored tables.

``publish_view`` stores no rows: readers see the defining query evaluated over
the current sources.  ``publish_table`` writes every row to a new versioned
folder first and only then points the catalog table at it, so a job that
fails while writing leaves the earlier table readable and unchanged.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from martforge.sources.catalog import Workspace, quote


def publish_view(ws: Workspace, name: str, query: str) -> str:
    """Publish the SQL ``query`` as view ``name`` of ``ws`` and return its qualified name.

    The view is an entry of the catalog: every session that shares the catalog can
    read it, also after this one has ended.  It stores no rows and looks its sources
    up on every read, so it shows files that any program has added.  Publishing again
    replaces the definition.
    """
    ws.spark.sql(f"CREATE OR REPLACE VIEW {ws.table(name)} AS {query}")
    return ws.table(name)


def append_rows(df: DataFrame, ws: Workspace, name: str) -> str:
    """Add the rows of ``df`` to table ``name`` of ``ws``, made on first use, and
    return its qualified name.  Columns are matched by name."""
    df.write.mode("append").saveAsTable(ws.table(name))
    return ws.table(name)


def publish_table(df: DataFrame, ws: Workspace, name: str, fmt: str = "parquet") -> str:
    """Store ``df`` as table ``name`` of ``ws``, fully replacing older rows.

    The rows go to a fresh version folder; the catalog entry is created or
    re-pointed only after the write has succeeded.  Returns the qualified
    table name.
    """
    spark = df.sparkSession
    qualified = ws.table(name)
    location = ws.path("tables", name, f"v_{uuid.uuid4().hex[:12]}")
    df.write.format(fmt).mode("errorifexists").save(location)
    if spark.catalog.tableExists(qualified):
        current = spark.table(qualified).schema
        if current == df.schema or _same_columns(current, df.schema):
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
            spark.sql(f"REFRESH TABLE {qualified}")
            return qualified
        spark.sql(f"DROP TABLE {qualified}")
    spark.catalog.createTable(
        f"{ws.schema}.{name}", path=location, source=fmt, schema=df.schema
    )
    return qualified


def _same_columns(a, b) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def register_external(
    spark: SparkSession, schema: str, name: str, path: str, fmt: str = "parquet"
) -> str:
    """Register existing files as a catalog table (the stored rows are not
    copied) and return its qualified name."""
    qualified = f"{quote(schema)}.{quote(name)}"
    if not spark.catalog.tableExists(qualified):
        spark.catalog.createTable(f"{schema}.{name}", path=path, source=fmt)
    return qualified
