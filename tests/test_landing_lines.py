"""Landing-line analyses against a brute-force Python reading of every line."""

import json
import re
from collections import Counter

import duckdb
import pytest

from autolake.plans import jobs as J
from autolake.plans import vehicles as V

NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def _lines(tables):
    return duckdb.sql(f"SELECT file_name, line_no, line FROM '{tables}/landing_lines.parquet'").fetchall()


def _object(line):
    try:
        value = json.loads(line)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_malformed_lines(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    want = sorted((f, n, line) for f, n, line in _lines(tables)
                  if line.strip(" \t\r\n\f\v") and _object(line) is None)
    got = sorted(map(tuple, J.malformed_line_audit(spark, tables).collect()))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_field_profile(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    counts = Counter()
    for _, _, line in _lines(tables):
        obj = _object(line)
        for key, value in (obj or {}).items():
            kind = ("null" if value is None else "string" if isinstance(value, str)
                    else "number" if isinstance(value, (int, float)) and not isinstance(value, bool) else "other")
            counts[(key, "lines")] += 1
            counts[(key, kind)] += 1
    want = sorted((k, counts[(k, "lines")], counts[(k, "number")], counts[(k, "string")], counts[(k, "null")])
                  for k in {k for k, _ in counts})
    got = sorted(map(tuple, J.landing_schema_discovery(spark, tables).collect()))
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_number_kinds(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    counts = Counter()
    for _, _, line in _lines(tables):
        obj = _object(line) or {}
        for field, kind in V.NUMERIC_FIELDS.items():
            value = obj.get(field)
            if isinstance(value, bool) or value is None:
                continue
            if isinstance(value, (int, float)):
                counts[(field, "number")] += 1
            elif isinstance(value, str):
                numeric = NUMBER.match(value) and (kind != "bigint" or float(value).is_integer())
                counts[(field, "numeric" if numeric else "other")] += 1
    want = sorted((f, counts[(f, "number")], counts[(f, "numeric")], counts[(f, "other")]) for f in V.NUMERIC_FIELDS)
    got = sorted(map(tuple, J.conform_numbers(spark, tables).collect()))
    assert got == want
