"""The specification sheet: one CSV file (or a folder of CSV parts) with a header line."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.functions.columns import DECIMAL_TEXT

# CSV dialect of the sheet: RFC 4180 quoting (a quote inside a quoted field
# is doubled), empty unquoted field = null, quoted empty field = empty text.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}


def read_sheet(spark: SparkSession, path: str, types: Mapping[str, str] | None = None) -> DataFrame:
    """Read a CSV sheet by its header.

    Without ``types`` every column's type is inferred from the data, as a
    spreadsheet export is usually read.  With ``types`` columns are read as
    text and converted by name (``try_cast``), so text columns stay exactly
    as written (inference would turn a model named ``007`` into the number 7)
    and an unparsable number becomes null instead of failing the load.
    """
    reader = spark.read.options(**CSV_OPTIONS)
    if types is None:
        return reader.option("inferSchema", "true").csv(path)
    raw = reader.option("inferSchema", "false").csv(path)
    return conform(raw, types)


#: Types from the narrowest to the widest, with the pattern of their text; text takes everything.
SHEET_TYPES = {
    "BIGINT": r"^[+-]?[0-9]+$",
    "DOUBLE": DECIMAL_TEXT,
    "TIMESTAMP": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$",
}


def _reads_as(text: Column, data_type: str) -> Column:
    return text.rlike(SHEET_TYPES[data_type]) & text.try_cast(data_type).isNotNull()


def infer_types(spark: SparkSession, path: str) -> DataFrame:
    """Infer the type of every column of a CSV sheet from all of its lines, in one pass.

    A column has the first type of ``SHEET_TYPES`` that each of its fields reads wholly as,
    and is text if there is none, so one word among numbers makes it text.  Empty fields
    do not count; a column of nothing else is text.  Returns ``position`` (from 1),
    ``column_name``, ``inferred_type`` and ``n_values`` (fields that are not empty).
    """
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path)
    fields = [F.when(F.col(f"`{c.replace('`', '``')}`") != "", F.col(f"`{c.replace('`', '``')}`")) for c in raw.columns]
    # Each field is counted for the types it reads as; a type fits the column if it fits every field.
    counts = raw.select(*[f.alias(f"f{i}") for i, f in enumerate(fields)]).agg(
        *[F.count(f"f{i}").alias(f"n{i}") for i in range(len(fields))],
        *[F.count_if(_reads_as(F.col(f"f{i}"), t)).alias(f"{t}{i}") for i in range(len(fields)) for t in SHEET_TYPES])
    rows = []
    for i, name in enumerate(raw.columns):
        found = F.lit("STRING")
        for t in reversed(SHEET_TYPES):
            found = F.when((F.col(f"n{i}") > 0) & (F.col(f"{t}{i}") == F.col(f"n{i}")), F.lit(t)).otherwise(found)
        rows.append(F.struct(F.lit(i + 1).alias("position"), F.lit(name).alias("column_name"), found.alias("inferred_type"), F.col(f"n{i}").alias("n_values")))
    return counts.select(F.inline(F.array(*rows)))


def load_inferred(spark: SparkSession, path: str, types: DataFrame) -> DataFrame:
    """Read a CSV sheet under the names and types that :func:`infer_types` found."""
    found = types.orderBy("position").collect()  # one row for each column of the sheet
    raw = spark.read.options(**CSV_OPTIONS).option("inferSchema", "false").csv(path).toDF(*[str(r.position) for r in found])
    return raw.select(*[F.col(f"`{r.position}`").try_cast(r.inferred_type).alias(r.column_name) for r in found])


def conform(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast named columns to the given types leniently; add missing ones as typed nulls.

    NaN becomes null so it cannot poison means or compare above every bound.
    """
    cols = []
    for name, data_type in types.items():
        if name in df.columns:
            c = F.col(name).try_cast(data_type) if data_type != "string" else F.col(name).cast("string")
            if data_type in ("double", "float"):
                c = F.when(~F.isnan(c), c)
        else:
            c = F.lit(None).cast(data_type)
        cols.append(c.alias(name))
    extra = [c for c in df.columns if c not in types]
    return df.select(*cols, *extra)


def write_sheet(df: DataFrame, path: str) -> None:
    """Write a sheet as CSV parts with a header line each, in the dialect :func:`read_sheet` reads."""
    df.write.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "multiLine"}).csv(path)
