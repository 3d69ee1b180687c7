"""autolake: a Spark-native bronze / silver / gold pipeline for vehicle test records.

The package turns a growing landing folder of JSON Lines files and a CSV
specification sheet into clean tables and reports:

* ``sources``   -- landing-folder parsing, the CSV sheet, and the table store
                   (versioned, atomically published Parquet tables).
* ``functions`` -- column builders: ordered rule classification, banding,
                   lenient number parsing, strict JSON-object detection.
* ``operators`` -- generic DataFrame operators: dimension lookup with a
                   size-checked broadcast, as-of lookup, sheet upsert,
                   quality gate with per-rule counts, grouped summaries.
* ``streaming`` -- incremental ingest of the landing folder and the
                   exactly-once micro-batch stage that maintains silver,
                   its quality metrics and the gold reports.
* ``plans``     -- the vehicle (and event) pipelines and reports built from
                   the pieces above, plus job entry points over table folders.
"""

__version__ = "0.1.0"
