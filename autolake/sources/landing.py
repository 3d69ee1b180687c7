"""The landing folder: JSON Lines files written by an outside producer.

Files are read whole (one row per file) so each line keeps its 1-based
line number; lines are then split out, blank ones dropped, and each line is
parsed as one JSON object with lenient number typing.  The same functions
serve a batch scan and a file stream.  A file read whole must stay below
Spark's 2 GB row limit; folders that may hold larger files go through
``autolake.streaming.large_files``, which reads one file in several tasks.

Opening and listing files one by one takes longer than parsing them once there are
hundreds of thousands.  A folder may therefore hold packs instead: Parquet files
with one row per landing file (``PACKED``), as :func:`pack_files` writes them.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.functions.columns import is_blank, json_object, typed_field, variant_kind

# Maps a file's path column to the name recorded as source_file.
SourceName = Callable[[Column], Column]


#: File streams skip files much older than the newest one unless this says otherwise.  Late
#: files must land too, so no age is too old; the stream remembers the name of every file.
ANY_AGE = "36500d"

PACKED = "source_file string, landed_at timestamp, value string"
#: Most landing files in one pack.  A pack is read by one task, so a micro-batch of 1,000 files keeps four busy.
PACK_FILES = 250


def _file_columns(files: DataFrame, source_name: SourceName | None) -> DataFrame:
    path = F.col("_metadata.file_path")
    name = source_name(path) if source_name else path
    return files.select(name.alias("source_file"),
                        F.col("_metadata.file_modification_time").alias("landed_at"),
                        F.col("value"))


def pack_files(files: DataFrame, folder: str) -> None:
    """Append whole landing files (``source_file``, ``landed_at``, ``value``) to a folder of packs."""
    files.select("source_file", "landed_at", "value").write.option("maxRecordsPerFile", PACK_FILES).mode("append").parquet(folder)


def read_landing(spark: SparkSession, landing: str, modified_after: str | None = None,
                 source_name: SourceName | None = None, packed: bool = False) -> DataFrame:
    """Batch scan of the landing folder: one row per file (source_file, landed_at, value).

    ``modified_after`` (``yyyy-MM-ddTHH:mm:ss``, session time zone) limits the
    scan to files that landed later.  ``packed`` tells that the folder holds packs.
    """
    if packed:
        files = spark.read.schema(PACKED).parquet(landing)
        return files.where(F.col("landed_at") > F.lit(modified_after).cast("timestamp")) if modified_after else files
    reader = spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
    if modified_after:
        reader = reader.option("modifiedAfter", modified_after)
    return _file_columns(reader.load(landing), source_name)


def stream_landing(spark: SparkSession, landing: str, max_files_per_trigger: int | None = 1000,
                   source_name: SourceName | None = None, packed: bool = False) -> DataFrame:
    """File stream over the landing folder: files not read before, oldest first.

    On its first run the stream also reads every file already present.
    ``packed`` tells that the folder holds packs; a micro-batch takes one pack at least.
    Without ``max_files_per_trigger`` a micro-batch takes every file that has landed.
    """
    reader = spark.readStream.option("maxFileAge", ANY_AGE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max(1, max_files_per_trigger // PACK_FILES) if packed else max_files_per_trigger))
    if packed:
        return reader.schema(PACKED).parquet(landing)
    files = reader.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(landing)
    return _file_columns(files, source_name)


def record_keys(lines: DataFrame) -> DataFrame:
    """Every top-level key of each line that is one JSON object: ``source_file``, ``landed_at``, ``field``."""
    objs = lines.select("source_file", "landed_at", json_object("line").alias("_obj"))
    return lines.sparkSession.sql("SELECT o.source_file, o.landed_at, e.key AS field FROM {objs} o, LATERAL variant_explode(o._obj) e", objs=objs)


def split_lines(files: DataFrame, keep_blank: bool = False) -> DataFrame:
    """One row per line: source_file, line_no (1-based), landed_at, line.

    A trailing carriage return is removed, as a line reader would, and the
    newline that ends a file does not start another line.  Blank and
    whitespace-only lines are dropped unless ``keep_blank``.
    """
    parts = files.select("source_file", "landed_at", F.split(F.col("value"), "\n").alias("_parts"))
    lines = parts.select("source_file", "landed_at", F.size("_parts").alias("_n"),
                         F.posexplode("_parts").alias("_pos", "_raw"))
    lines = lines.where(~((F.col("_pos") == F.col("_n") - 1) & (F.col("_raw") == "")))
    lines = lines.select("source_file", (F.col("_pos") + 1).cast("int").alias("line_no"), "landed_at",
                         F.regexp_replace("_raw", "\r$", "").alias("line"))
    if not keep_blank:
        lines = lines.where(~is_blank("line"))
    return lines


def parse_records(lines: DataFrame, fields: Mapping[str, str], keep_line: bool = True,
                  columns: Mapping[str, str] | None = None) -> DataFrame:
    """Parse each line as one JSON object into typed top-level fields.

    ``fields`` maps exact JSON keys to ``bigint``, ``double`` or ``string``.
    Numbers may come as JSON numbers or decimal strings; ``bigint`` takes
    only integral values.  ``columns`` renames fields.  A line that is not exactly one JSON object gives
    null in every field.  Unknown keys are ignored.  With ``keep_line`` the
    text is kept as ``raw_line`` so fields discovered later can be recovered.
    """
    parsed = lines.withColumn("_obj", json_object("line"))
    cols = [F.col(c) for c in ("source_file", "line_no", "landed_at")]
    cols += [typed_field("_obj", name, kind).alias((columns or {}).get(name, name)) for name, kind in fields.items()]
    if keep_line:
        cols.append(F.col("line").alias("raw_line"))
    return parsed.select(*cols)


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Lines holding text that is not exactly one JSON object (truncated, a bare value, an array)."""
    return lines.where(~is_blank("line") & json_object("line").isNull())


def field_profile(lines: DataFrame) -> DataFrame:
    """Every top-level key of the lines holding one JSON object, with value kinds.

    One row per key: n_lines (lines holding it), n_number, n_string and
    n_null; other kinds (objects, arrays, booleans) count only in n_lines.
    Keys are exploded per object and counted with a partial aggregation.
    """
    # No filter on the parsed object: pushed below the projection it would
    # parse every line twice.  A null object simply explodes to no rows.
    objs = lines.select(json_object("line").alias("_obj"))
    kinds = objs.sparkSession.sql(
        "SELECT e.key AS field, schema_of_variant(e.value) AS kind "
        "FROM {objs} o, LATERAL variant_explode(o._obj) e", objs=objs)
    number = F.col("kind").isin("BIGINT", "DOUBLE", "FLOAT") | F.col("kind").startswith("DECIMAL")
    return (kinds.groupBy("field")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(number).alias("n_number"),
                 F.count_if(F.col("kind") == "STRING").alias("n_string"),
                 F.count_if(F.col("kind") == "VOID").alias("n_null")))


def number_kinds(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """How each numeric field was sent: JSON numbers, numeric strings, other strings.

    One row per field of ``fields`` (name -> ``bigint`` or ``double``), zeros
    included.  A string is numeric exactly when lenient typing turns it into
    a number.  JSON null and absent keys are not counted.  Each line is
    parsed once and each field's kind computed once, then all fields are
    counted in one aggregation.
    """
    # Lines that are not one object give a null object, whose fields are
    # absent and so counted nowhere; filtering them first would parse twice.
    objs = lines.select(json_object("line").alias("_obj"))
    per_field = []
    for i, (name, kind) in enumerate(fields.items()):
        per_field += [variant_kind("_obj", name).alias(f"_k{i}"),
                      typed_field("_obj", name, kind).isNotNull().alias(f"_t{i}")]
    kinds = objs.select(*per_field)
    aggs, rows = [], []
    for i, name in enumerate(fields):
        k, t = F.col(f"_k{i}"), F.col(f"_t{i}")
        aggs += [F.count_if(k == "number").alias(f"_num_{i}"),
                 F.count_if((k == "string") & t).alias(f"_numstr_{i}"),
                 F.count_if((k == "string") & ~t).alias(f"_other_{i}")]
        rows.append(F.struct(F.lit(name).alias("field"), F.col(f"_num_{i}").alias("n_number"),
                             F.col(f"_numstr_{i}").alias("n_numeric_string"),
                             F.col(f"_other_{i}").alias("n_other")))
    return kinds.agg(*aggs).select(F.inline(F.array(*rows)))


def folder_date(path: Column) -> Column:
    """The date in a landing file's year/month/day folder, or null."""
    parts = F.split(path, "/")
    n = F.size(parts)
    return F.when(n >= 4, F.try_to_date(F.concat_ws("-", *[F.element_at(parts, n - i) for i in (3, 2, 1)]), "yyyy-M-d"))


_SCANNER = json.JSONDecoder(parse_int=str, parse_float=str)  # numbers of any length
_BLANKS = " \t\n\r"


def member_text(line: str, field: str) -> str | None:
    """A member of the JSON object in ``line``: a string's text, or any other value as it stands in the line."""
    def skip(at: int, marks: str) -> int:
        while line[at] in marks:
            at += 1
        return at

    at = skip(0, _BLANKS + "{")
    while line[at] != "}":
        name, at = _SCANNER.raw_decode(line, at)
        start = skip(at, _BLANKS + ":")
        value, at = _SCANNER.raw_decode(line, start)
        if name == field:
            return value if line[start] == '"' else line[start:at]
        at = skip(at, _BLANKS + ",")
    return None


def rescued_values(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Every value of the landing records that typed columns for ``fields`` cannot hold.

    These are values other than null under an unknown key, and those that lenient typing
    turns into null under a ``bigint`` or ``double`` key.  One row per line and key:
    ``source_file``, ``line_no``, ``field`` and ``value``, a string's text or any other value's
    JSON text as it stands in the line.  Lines that are not one JSON object give none.
    Lines are searched with built-in functions; only lost values reach Python.
    """
    rows = lines.select("source_file", "line_no", "line", json_object("line").alias("_obj"))
    members = lines.sparkSession.sql(
        "SELECT r.source_file, r.line_no, r.line, r._obj, e.key AS field, schema_of_variant(e.value) AS kind FROM {rows} r, LATERAL variant_explode(r._obj) e", rows=rows)
    held = F.lit(False)
    for name, kind in fields.items():
        kept = F.lit(True) if kind == "string" else typed_field("_obj", name, kind).isNotNull()
        held = F.when(F.col("field") == name, kept).otherwise(held)
    lost = members.where((F.col("kind") != "VOID") & ~held)

    @F.pandas_udf("string")
    def text(line: pd.Series, field: pd.Series) -> pd.Series:
        return pd.Series([member_text(x, y) for x, y in zip(line, field)], dtype=object)

    return lost.select("source_file", "line_no", "field", text("line", "field").alias("value"))
