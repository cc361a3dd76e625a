"""Catalog schemas with a storage folder of their own.

Jobs with side effects (stored tables, views, stream checkpoints) work inside a
schema whose files live under the session's shared state folder.  A named one is
continued by every later run that opens it; a fresh one keeps repeated or
concurrent runs from seeing each other's rows.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

from martforge.session import state_root


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class Workspace:
    spark: SparkSession
    schema: str
    root: str

    @classmethod
    def create(cls, spark: SparkSession, prefix: str = "run") -> Workspace:
        """A fresh schema, named after ``prefix``."""
        return cls.open(spark, f"{prefix}_{uuid.uuid4().hex[:12]}")

    @classmethod
    def open(cls, spark: SparkSession, name: str) -> Workspace:
        """The schema ``name`` as earlier runs left it, or a new one.  Its folder is the
        one that the catalog knows, whatever the session's state folder is by now."""
        if not spark.catalog.databaseExists(name):
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{state_root(spark)}/martforge/{name}/catalog'")
        location = spark.catalog.getDatabase(name).locationUri.rstrip("/")
        return cls(spark, name, location.removesuffix("/catalog"))

    def table(self, name: str) -> str:
        """Fully qualified, quoted name of a relation in this schema."""
        return f"{quote(self.schema)}.{quote(name)}"

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def subschema(self, logical: str) -> str:
        """A physical schema standing for a logical one (``raw``, ``archive``),
        created on first use."""
        name = f"{self.schema}_{logical.lower()}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote(name)} LOCATION '{self.root}/schemas/{logical.lower()}'"
        )
        return name
