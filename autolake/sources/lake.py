"""A folder of named, described Parquet tables with atomic replacement.

Each replacement writes a complete new version folder and only then points
the catalog name at it (``ALTER TABLE ... SET LOCATION``), so a reader sees
either the old or the new content, never a mix.  Tables published together
appear in a small append-only version log in one append; ``read_together``
resolves several tables from it at once, so they always belong to the same
publication.  The log also recovers the current versions in a new session.  Old
versions are kept; removing them is a retention decision for the operator.
"""

from __future__ import annotations

import re
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

LOG_SCHEMA = "table_name string, version string, path string, description string, published_at timestamp"


def _sql_text(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Lake:
    """Named tables under ``root``, registered in catalog database ``database``."""

    def __init__(self, spark: SparkSession, root: str, database: str = "autolake"):
        if not _NAME.match(database):
            raise ValueError(f"bad database name {database!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_text(self.root + '/_catalog')}")

    # ----------------------------------------------------------------- names
    def qualified(self, name: str) -> str:
        if not _NAME.match(name):
            raise ValueError(f"bad table name {name!r}")
        return f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        """Folder holding every stored version (or the stream output) of a table."""
        return f"{self.root}/{name}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_versions"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    # --------------------------------------------------------------- publish
    def write_version(self, df: DataFrame, name: str) -> str:
        """Write ``df`` completely as a new, not yet visible version of ``name``; return its path."""
        version = f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.folder(name)}/{version}"
        df.write.parquet(path)
        return path

    def publish(self, name: str, path: str, description: str) -> None:
        """Point ``name`` at an already complete folder of Parquet files."""
        self.publish_versions([(name, path, description)])

    def publish_versions(self, versions: Sequence[tuple[str, str, str]]) -> None:
        """Log all new versions in one append, which is the switch for ``read_together``, then point every name at its own."""
        rows = [(name, path.rsplit("/", 1)[-1], path, description, None) for name, path, description in versions]
        (self.spark.createDataFrame(rows, LOG_SCHEMA)
         .withColumn("published_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(self.log_path))
        for name, path, description in versions:
            self._register(name, path, description)

    def replace(self, df: DataFrame, name: str, description: str) -> str:
        """Replace a table's content with ``df`` and publish it atomically; return the new version's path."""
        path = self.write_version(df, name)
        self.publish(name, path, description)
        return path

    def publish_many(self, tables: Sequence[tuple[str, DataFrame, str]],
                     ready: Sequence[tuple[str, str, str]] = ()) -> dict[str, str]:
        """Write several tables completely first, then publish them in one step.

        ``ready`` lists versions (name, path, description) written before,
        which are published in the same step.
        """
        # The writes are independent Spark jobs; submitting them from several
        # threads lets the scheduler run them side by side.
        with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
            paths = list(pool.map(lambda t: self.write_version(t[1], t[0]), tables))
        staged = [*ready, *[(name, path, description) for (name, _, description), path in zip(tables, paths)]]
        self.publish_versions(staged)
        return {name: path for name, path, _ in staged}

    def _register(self, name: str, path: str, description: str) -> None:
        q = self.qualified(name)
        if self.exists(name):
            self.spark.sql(f"ALTER TABLE {q} SET LOCATION {_sql_text(path)}")
            self.spark.sql(f"COMMENT ON TABLE {q} IS {_sql_text(description)}")
            self.spark.sql(f"REFRESH TABLE {q}")
        else:
            self.spark.catalog.createTable(q, path=path, source="parquet", description=description)

    def register_folder(self, name: str, path: str, description: str, schema=None) -> None:
        """Register a folder written elsewhere (a stream sink) under ``name``.

        With ``schema`` (DDL text or a ``StructType``) the catalog entry is
        recreated so a widened schema becomes visible; dropping an external
        table's entry keeps its files.
        """
        q = self.qualified(name)
        if schema is None:
            self._register(name, path, description)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {q}")
        struct = self.spark.createDataFrame([], schema).schema if isinstance(schema, str) else schema
        self.spark.catalog.createTable(q, path=path, source="parquet", description=description, schema=struct)

    # ------------------------------------------------------------------ read
    def read(self, name: str) -> DataFrame:
        """Read the current version of a table by name."""
        return self.spark.read.table(self.qualified(name))

    def read_together(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Read several tables as one publication left them, never one table newer than another."""
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path).where(F.col("table_name").isin(list(names)))
        current = log.groupBy("table_name").agg(F.max_by("path", F.struct("published_at", "version")).alias("path")).collect()
        paths = {r["table_name"]: r["path"] for r in current}
        return {name: self.spark.read.parquet(paths[name]) for name in names}

    def path_of(self, name: str) -> str:
        """Storage path of the current version of a table."""
        rows = (self.spark.read.parquet(self.log_path).where(F.col("table_name") == name)
                .orderBy(F.col("published_at").desc(), F.col("version").desc()).limit(1).collect())
        if not rows:
            raise KeyError(name)
        return rows[0]["path"]

    def read_path(self, name: str) -> DataFrame:
        """Read the current version of a table by its storage path."""
        return self.spark.read.parquet(self.path_of(name))

    def versions(self, name: str) -> DataFrame:
        """Every published version of a table, newest first, to decide which old ones to retain."""
        return (self.spark.read.parquet(self.log_path).where(F.col("table_name") == name)
                .select("version", "path", "published_at")
                .orderBy(F.col("published_at").desc(), F.col("version").desc()))

    def description(self, name: str) -> str:
        return self.spark.catalog.getTable(self.qualified(name)).description

    def reopen(self) -> None:
        """Register every table of the version log in this session."""
        try:
            log = self.spark.read.parquet(self.log_path)
        except AnalysisException:
            return
        latest = (log.groupBy("table_name")
                  .agg(F.max_by(F.struct("path", "description"), F.struct("published_at", "version")).alias("v"))
                  .collect())
        for row in latest:
            self._register(row["table_name"], row["v"]["path"], row["v"]["description"])
