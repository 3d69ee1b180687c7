"""A second stream through the same operators: events enriched with customers.

Shows the lookup, quality gate, micro-batch stage and summaries are generic:
only the keys, rules and columns differ from the vehicle pipeline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autolake.functions.columns import rounded_mean
from autolake.operators.enrich import MATCHED, lookup_on
from autolake.operators.quality import Rule, keep_valid, rule_metrics
from autolake.plans.jobs import table, table_stream
from autolake.session import new_run_folder
from autolake.sources.lake import Lake
from autolake.streaming.stage import MicroBatchStage

EVENT_COLUMNS = ["event_id", "ts", "user_id", "event_type", "value", "props"]
CUSTOMER_COLUMNS = ["c_mktsegment", "c_nationkey"]
# Drop rules of the event silver stage (name, predicate).
EVENT_RULES = [Rule("user_valido", "user_id IS NOT NULL"), Rule("tipo valido", "event_type IS NOT NULL")]
SILVER_EVENTS = "silver_eventi"
DESCRIPTIONS = {SILVER_EVENTS: "Events with a known user and type, enriched with the customer's segment and nation"}


def check_events(events: DataFrame, customers: DataFrame, matched_flag: bool = False) -> DataFrame:
    """Events left-joined to customers on user_id = c_custkey (null matches nothing)."""
    return lookup_on(events.select(*EVENT_COLUMNS), customers, [("user_id", "c_custkey")], CUSTOMER_COLUMNS,
                     matched_flag=matched_flag)


def silver_events(events: DataFrame, customers: DataFrame, matched_flag: bool = False) -> DataFrame:
    return keep_valid(check_events(events, customers, matched_flag), EVENT_RULES)


def event_stage(spark: SparkSession, customer_path: str, root: str) -> tuple[MicroBatchStage, Lake]:
    """The event enrichment stage; the customer table is reopened for every micro-batch."""
    def check(batch: DataFrame) -> DataFrame:
        return check_events(batch, spark.read.parquet(customer_path).hint("merge"))  # never collected for a micro-batch

    lake = Lake(spark, f"{root}/lake", database=root.rsplit("/", 1)[-1].replace("-", "_"))
    stage = MicroBatchStage(spark, f"{root}/silver_events", check, EVENT_RULES, "ingested_at", lake=lake,
                            descriptions=DESCRIPTIONS, table_name=SILVER_EVENTS)
    return stage, lake


def event_customer_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drain the events stream through the enrichment stage; return the silver events."""
    root = new_run_folder(spark, "events")
    stage, lake = event_stage(spark, f"{tables_dir.rstrip('/')}/customer.parquet", root)
    stage.drain(table_stream(spark, tables_dir, "events"), f"{root}/checkpoint")
    return lake.read(SILVER_EVENTS)


def event_type_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = silver_events(table(spark, tables_dir, "events"), table(spark, tables_dir, "customer"), matched_flag=True)
    return (rows.groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("n_events"), rounded_mean("value", 2).alias("media_value"),
                 F.count_if(~F.col(MATCHED)).alias("n_unmatched"))
            .orderBy(F.col("media_value").asc_nulls_first(), F.col("event_type").asc_nulls_first()))


def event_quality_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = check_events(table(spark, tables_dir, "events"), table(spark, tables_dir, "customer"))
    return rule_metrics(checked, EVENT_RULES)
