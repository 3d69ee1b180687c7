"""An exactly-once micro-batch stage: gated rows, rule metrics and gold partials.

A streaming query hands each micro-batch to :meth:`MicroBatchStage.process`
(``foreachBatch``).  The batch is checked (enriched and derived), counted
by rule with one observed pass, gated, stamped and written.  Every output
of attempt A of batch N lands in its own ``batch_id=N/attempt=A`` folder;
a one-row commit record written last makes the attempt visible.  Readers
keep only committed attempts, so

* a replayed batch whose commit record exists is skipped (no duplicates),
* an attempt that died before its commit record is never read,
* nothing is ever deleted or overwritten.

With ``summaries`` the stage also appends mergeable partial aggregates of
each batch and republishes the finished gold tables after every batch.
Every ``compact_every`` batches the partials so far are summed into one
part, so a refresh reads one compacted part plus at most ``compact_every``
batch parts: its cost grows with the number of groups, not with silver or
with the age of the stream.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from autolake.operators.quality import METRICS_SCHEMA, Rule, count_columns, keep_valid, metrics_rows
from autolake.operators.summary import Summary, finish_partials, partial_sums
from autolake.sources.lake import Lake

COMMIT_SCHEMA = "attempt string, committed_at timestamp, n_checked bigint, n_passed bigint"
COMPACTION_SCHEMA = "upto int, path string, committed_at timestamp"


class MicroBatchStage:
    def __init__(self, spark: SparkSession, root: str, check: Callable[[DataFrame], DataFrame],
                 rules: Sequence[Rule], stamp_col: str | None = "ingested_at",
                 summaries: Mapping[str, Summary] | None = None, lake: Lake | None = None,
                 descriptions: Mapping[str, str] | None = None,
                 table_name: str | None = None, compact_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.check = check
        self.rules = list(rules)
        self.stamp_col = stamp_col
        self.summaries = dict(summaries or {})
        self.lake = lake
        self.descriptions = dict(descriptions or {})
        self.table_name = table_name
        self.compact_every = compact_every
        self._compactions: dict[str, object] = {}

    # ------------------------------------------------------------ locations
    def _dir(self, kind: str, batch_id: int, attempt: str | None = None) -> str:
        base = f"{self.root}/{kind}/batch_id={batch_id}"
        return base if attempt is None else f"{base}/attempt={attempt}"

    def is_committed(self, batch_id: int) -> bool:
        try:
            marker = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._dir("commits", batch_id))
        except AnalysisException:
            return False
        return marker.limit(1).count() > 0

    # ------------------------------------------------------------- one batch
    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.is_committed(batch_id):
            # Written before a failure: only the catalog and gold may lag behind.
            if self.lake is not None and self.table_name:
                attempt = (self.spark.read.schema(COMMIT_SCHEMA).parquet(self._dir("commits", batch_id))
                           .orderBy("committed_at").first()["attempt"])
                self._register(self.spark.read.parquet(self._dir("rows", batch_id, attempt)).schema)
            self._publish_gold()
            return
        attempt = "a" + uuid.uuid4().hex
        observation = Observation(f"gate_{batch_id}_{attempt}")
        checked = self.check(batch).observe(observation, *count_columns(self.rules))
        passed = keep_valid(checked, self.rules)
        if self.stamp_col:
            passed = passed.withColumn(self.stamp_col, F.current_timestamp())
        rows_dir = self._dir("rows", batch_id, attempt)
        passed.write.parquet(rows_dir)
        totals = observation.get
        if self.summaries:
            written = self.spark.read.parquet(rows_dir)

            def write_partial(item):
                name, spec = item
                partial_sums(written, spec).write.parquet(self._dir(f"partials/{name}", batch_id, attempt))

            # Independent small jobs, submitted side by side.
            with ThreadPoolExecutor(max_workers=len(self.summaries)) as pool:
                list(pool.map(write_partial, self.summaries.items()))
        (metrics_rows(self.spark, self.rules, totals).coalesce(1)
         .write.parquet(self._dir("metrics", batch_id, attempt)))
        self._commit(batch_id, attempt, totals)
        self._register(passed.schema)
        if self.summaries and (batch_id + 1) % self.compact_every == 0:
            for name in self.summaries:
                self._compact(name, batch_id)
        self._publish_gold()

    def _commit(self, batch_id: int, attempt: str, totals: dict) -> None:
        """Make a completely written attempt visible."""
        commit = [(attempt, None, int(totals["n_checked"]), int(totals["n_passed"]))]
        (self.spark.createDataFrame(commit, COMMIT_SCHEMA).withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(self._dir("commits", batch_id)))

    # ------------------------------------------------------------- readers
    def commits(self) -> DataFrame:
        """The first committed attempt of every batch."""
        try:
            log = self.spark.read.parquet(f"{self.root}/commits")
        except AnalysisException:
            return self.spark.createDataFrame([], "batch_id int, attempt string")
        return log.groupBy("batch_id").agg(F.min_by("attempt", "committed_at").alias("attempt"))

    def _committed(self, kind: str, merge_schema: bool = False) -> DataFrame:
        reader = self.spark.read.option("mergeSchema", "true") if merge_schema else self.spark.read
        data = reader.parquet(f"{self.root}/{kind}")
        keep = [c for c in data.columns if c not in ("batch_id", "attempt")]
        return data.join(self.commits(), ["batch_id", "attempt"], "left_semi").select(*keep)

    def rows(self) -> DataFrame:
        """Every committed output row of the stage.

        Read through the described catalog view when there is one (its
        tables carry an explicit schema); otherwise the parts' schemas are
        merged, since a later batch may bring new columns.
        """
        if self.lake is not None and self.table_name and self.lake.exists(self.table_name):
            return self.lake.read(self.table_name)
        return self._committed("rows", merge_schema=True)

    def metrics(self, per_batch: bool = False) -> DataFrame:
        """Rule metrics summed over committed batches (or one row per batch and rule)."""
        try:
            data = self.spark.read.parquet(f"{self.root}/metrics")
        except AnalysisException:
            return self.spark.createDataFrame([], METRICS_SCHEMA)
        data = data.join(self.commits(), ["batch_id", "attempt"], "left_semi")
        if per_batch:
            return data
        return (data.groupBy("rule_name")
                .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("n_checked", "n_failed", "n_passed", "n_dropped")]))

    def _latest_compaction(self, name: str):
        """The newest compaction marker; read once, then kept current by :meth:`_compact`."""
        if name not in self._compactions:
            try:
                marks = self.spark.read.schema(COMPACTION_SCHEMA).parquet(f"{self.root}/compactions/{name}")
                self._compactions[name] = marks.orderBy(F.col("upto").desc(), "committed_at").first()
            except AnalysisException:
                self._compactions[name] = None
        return self._compactions[name]

    def _partials(self, name: str) -> DataFrame:
        """Partial sums covering every committed batch: the newest compaction plus later batches."""
        mark = self._latest_compaction(name)
        upto = -1 if mark is None else mark["upto"]
        # Compaction keeps these batches few.  Naming their attempts reads only their folders and needs no join,
        # for which every gold table would broadcast the commit records again after every batch.
        attempts = [r["attempt"] for r in self.commits().where(F.col("batch_id") > upto).collect()]
        data = self.spark.read.parquet(f"{self.root}/partials/{name}").where(F.col("attempt").isin(attempts)).drop("batch_id", "attempt")
        return data if mark is None else self.spark.read.parquet(mark["path"]).unionByName(data)

    def _compact(self, name: str, batch_id: int) -> None:
        """Sum the partials of batches up to ``batch_id`` into one part; a marker written last publishes it."""
        spec = self.summaries[name]
        parts = self._partials(name)
        sums = [F.sum(c).alias(c) for c in parts.columns if c not in spec.by]
        path = f"{self.root}/partials_compacted/{name}/upto={batch_id}/attempt=a{uuid.uuid4().hex}"
        parts.groupBy(*spec.by).agg(*sums).write.parquet(path)
        (self.spark.createDataFrame([(batch_id, path, None)], COMPACTION_SCHEMA)
         .withColumn("committed_at", F.current_timestamp())
         .coalesce(1).write.mode("append").parquet(f"{self.root}/compactions/{name}"))
        self._compactions.pop(name, None)

    def gold(self, name: str) -> DataFrame:
        return finish_partials(self._partials(name), self.summaries[name])

    def _register(self, batch_schema) -> None:
        """Keep a described catalog view of the committed rows (and per-batch metrics) current.

        Two tables with explicit schemas sit over the row and commit folders
        (their batch and attempt folders become columns); the view keeps the
        first committed attempt of each batch.  A batch bringing new columns
        widens the row table's schema.
        """
        if self.lake is None or not self.table_name:
            return
        from pyspark.sql.types import IntegerType, StringType, StructField, StructType
        lake, name = self.lake, self.table_name
        parts, commits = f"{name}_parts", f"{name}_commits"
        cols = list(batch_schema.fields)
        if lake.exists(parts):
            known = lake.read(parts).schema
            names = set(known.fieldNames())
            new = [f for f in cols if f.name not in names]
            if not new:
                self.spark.sql(f"REFRESH TABLE {lake.qualified(parts)}")
                self.spark.sql(f"REFRESH TABLE {lake.qualified(commits)}")
                return
            cols = [f for f in known.fields if f.name not in ("batch_id", "attempt")] + new
        part_cols = [StructField("batch_id", IntegerType()), StructField("attempt", StringType())]
        lake.register_folder(parts, f"{self.root}/rows", f"Row parts of {name} by batch and attempt",
                             schema=StructType(cols + part_cols))
        if not lake.exists(commits):
            lake.register_folder(commits, f"{self.root}/commits", f"Commit records of {name}",
                                 schema=COMMIT_SCHEMA + ", batch_id int")
        self.spark.sql(f"REFRESH TABLE {lake.qualified(commits)}")
        self._create_view()

    def _committed_sql(self, columns: str) -> str:
        """SQL for the committed rows that no merged file holds yet."""
        lake, name = self.lake, self.table_name
        merged = f"{name}_merged"
        newer = f" WHERE p.batch_id > (SELECT coalesce(max(batch_id), -1) FROM {lake.qualified(merged)})" if lake.exists(merged) else ""
        committed = f"SELECT batch_id, min_by(attempt, committed_at) AS attempt FROM {lake.qualified(f'{name}_commits')} GROUP BY batch_id"
        return (f"SELECT {columns} FROM {lake.qualified(f'{name}_parts')} p LEFT SEMI JOIN ({committed}) c "
                f"ON p.batch_id = c.batch_id AND p.attempt = c.attempt{newer}")

    def _all_rows_sql(self, with_batch: bool = False) -> str:
        lake, name = self.lake, self.table_name
        fields = [f for f in lake.read(f"{name}_parts").schema.fields if f.name != "attempt" and (with_batch or f.name != "batch_id")]
        sql = self._committed_sql(", ".join(f"p.`{f.name}`" for f in fields))
        if lake.exists(f"{name}_merged"):
            held = set(lake.read(f"{name}_merged").columns)
            columns = ", ".join(f"`{f.name}`" if f.name in held else f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields)
            sql = f"SELECT {columns} FROM {lake.qualified(f'{name}_merged')} UNION ALL {sql}"
        return sql

    def _create_view(self) -> None:
        description = self.descriptions.get(self.table_name, self.table_name).replace("'", "\\'")
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.lake.qualified(self.table_name)} COMMENT '{description}' AS {self._all_rows_sql()}")

    def compact_rows(self) -> None:
        """Merge the small files of all batches so far into files of the session's advisory partition size.

        The merged table keeps each row's batch number, and readers take only later
        batches from the small files.  So the switch to a new merged table is
        at once a switch away from the files it replaces: no reader misses a row or
        sees one twice, and the stream can append at any time.  Replaced files stay
        for readers already at work.
        """
        for part in ("parts", "commits"):
            self.spark.sql(f"REFRESH TABLE {self.lake.qualified(f'{self.table_name}_{part}')}")
        rows = self.spark.sql(self._all_rows_sql(with_batch=True)).hint("rebalance")
        merged = f"{self.table_name}_merged"
        if self.lake.exists(merged):
            # Columns that came since the last merge must be known before the switch, or readers would miss them.
            held = set(self.lake.read(merged).columns)
            new = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name not in held)
            if new:
                self.spark.sql(f"ALTER TABLE {self.lake.qualified(merged)} ADD COLUMNS ({new})")
                self._create_view()
        self.lake.replace(rows, merged, f"Rows of {self.table_name} merged into larger files")
        self._create_view()

    def _publish_gold(self) -> None:
        if not self.summaries or self.lake is None:
            return
        self.lake.publish_many([(name, self.gold(name), self.descriptions.get(name, name))
                                for name in self.summaries])

    # ------------------------------------------------------------- running
    def run(self, stream: DataFrame, checkpoint: str, processing_time: str | None = None) -> StreamingQuery:
        """Start the stage on a stream; drain-and-stop unless a periodic trigger is given."""
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
        return writer.start()

    def drain(self, stream: DataFrame, checkpoint: str) -> None:
        """Run until every available row is processed; raises if a batch fails."""
        self.run(stream, checkpoint).awaitTermination()
