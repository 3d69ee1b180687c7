"""Landing files of any size: one file is read by several tasks, and its lines keep their numbers.

Spark cuts a large text file into parts, and a task sees only its own.  Each line
is stored with its part and its place there.  Once a run has read its files, the lines of the earlier
parts of each large file are counted, which gives the number of a part's first line.
Micro-batches are limited by bytes, so that many small files make a batch like one large file.

Lines go through Spark's Parquet file sink, so a restart rereads no finished batch
and a batch that failed halfway leaves no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from autolake.sources.landing import ANY_AGE, PACKED, SourceName, split_lines
from autolake.streaming.ingest import RUN, last_run, new_run_id

LINES = f"source_file string, landed_at timestamp, part bigint, place bigint, line string, {RUN} string"
PARTS = f"source_file string, part bigint, lines_before bigint, {RUN} string"


def places(runs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """Number the rows of each part of a file from 1, as a task reads them one after the other."""
    last, count = None, 0
    for file, part in runs:
        if not len(file):
            yield pd.Series([], dtype="int64")
            continue
        keys = np.stack([file.to_numpy(), part.to_numpy()], axis=1)
        starts = np.append(True, (keys[1:] != keys[:-1]).any(axis=1))
        rows = np.arange(len(keys))
        place = rows - np.maximum.accumulate(np.where(starts, rows, 0)) + 1
        if last is not None and (keys[0] == last).all():
            place[:starts[1:].argmax() + 1 if starts[1:].any() else None] += count
        last, count = keys[-1], place[-1]
        yield pd.Series(place)


def land_lines(spark: SparkSession, landing: str, folder: str, checkpoint: str, max_bytes_per_trigger: int = 10 << 30,
               source_name: SourceName | None = None, packs: str | None = None) -> str:
    """Store the lines of all landing files not read before under ``folder``; returns the run's id.

    ``packs`` names a folder that holds small files in packs, read together with the files of ``landing``.
    """
    run = new_run_id()
    files = (spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
             .option("maxBytesPerTrigger", str(max_bytes_per_trigger)).option("maxFileAge", ANY_AGE).load(landing))
    path, part = F.col("_metadata.file_path"), F.col("_metadata.file_block_start")
    # Not deterministic: no filter may move below the numbering.
    place = F.pandas_udf(places, "bigint").asNondeterministic()
    lines = files.select((source_name(path) if source_name else path).alias("source_file"), F.col("_metadata.file_modification_time").alias("landed_at"),
                         part.alias("part"), place(F.xxhash64(path), part).alias("place"), F.regexp_replace("value", "\r$", "").alias("line"), F.lit(run).alias(RUN))
    if packs:
        small = (spark.readStream.schema(PACKED).option("maxBytesPerTrigger", str(max_bytes_per_trigger)).option("maxFileAge", ANY_AGE).parquet(packs))
        lines = lines.unionByName(split_lines(small, keep_blank=True).select(
            "source_file", "landed_at", F.lit(0).cast("bigint").alias("part"), F.col("line_no").cast("bigint").alias("place"), "line", F.lit(run).alias(RUN)))
    (lines.writeStream.format("parquet").partitionBy(RUN).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(folder).awaitTermination())
    _count_parts(spark, folder, run)
    return run


def _count_parts(spark: SparkSession, folder: str, run: str) -> None:
    """Store how many lines precede each later part of the files read since the last count."""
    counted = f"{folder}_parts"
    if last_run(spark, folder) is None:
        return
    lines = spark.read.schema(LINES).parquet(folder).where(F.col(RUN) > F.lit(last_run(spark, counted) or ""))
    earlier = Window.partitionBy("source_file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = lines.groupBy("source_file", "part").agg(F.max("place").alias("n"))
    later = sizes.withColumn("lines_before", F.sum("n").over(earlier)).where("part > 0").select("source_file", "part", "lines_before")
    mark = spark.range(1).select(F.lit(None).cast("string"), F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))
    later.union(mark).withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(RUN).parquet(counted)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The landed lines as a stream: ``source_file``, ``line_no`` (from 1, blank lines counted), ``landed_at``, ``line``.

    Only later parts of large files have a row in the table of parts, so it stays small.
    """
    lines = spark.readStream.schema(LINES).option("maxFileAge", ANY_AGE).parquet(folder)
    parts = spark.read.schema(PARTS).parquet(f"{folder}_parts").where("part > 0").select("source_file", "part", "lines_before").distinct()
    return lines.join(parts, ["source_file", "part"], "left").select(
        "source_file", (F.col("place") + F.coalesce("lines_before", F.lit(0))).cast("int").alias("line_no"), "landed_at", "line")
