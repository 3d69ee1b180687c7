"""Command line: run one full refresh of the vehicle pipeline.

    python -m autolake --root ROOT --landing LANDING --sheet SHEET [--database NAME]

Prints one line per table with its row count.  Scratch space comes from
the session's ``spark.checkpoint.dir`` as everywhere else.
"""

from __future__ import annotations

import argparse

from autolake.plans.pipeline import Pipeline
from autolake.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="autolake", description="Refresh bronze, silver and gold tables.")
    parser.add_argument("--root", required=True, help="folder holding the tables, checkpoints and stored schema")
    parser.add_argument("--landing", required=True, help="landing folder of JSON Lines files")
    parser.add_argument("--sheet", required=True, help="specification sheet: a CSV file or a folder of CSV parts")
    parser.add_argument("--database", default="autolake", help="catalog database for the tables")
    args = parser.parse_args(argv)
    spark = build_session("autolake-refresh")
    # First runs probe folders that do not exist yet; Spark logs each probe as a warning.
    spark.sparkContext.setLogLevel("ERROR")
    counts = Pipeline(spark, args.root, args.landing, args.sheet, database=args.database).refresh()
    for row in counts.collect():
        print(f"{row['table_name']}\t{row['n_rows']}")


if __name__ == "__main__":
    main()
