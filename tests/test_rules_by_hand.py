"""Rules checked against values worked out by hand."""

import os
import time

from pyspark.sql import functions as F

from autolake.functions.columns import json_object, rounded_mean
from autolake.plans.audits import plausibility
from autolake.sources.landing import stream_landing


def test_only_one_json_object_counts(spark):
    good = ['{"id":1}', ' {"a":[{"b":1}]} ', '{"a":[{"b":1} ]}', '{"a":"}]"}', '{}']
    bad = ['{"id":1}]', '{"id":1}] junk', '{"id":1}]}', '{"id":1}}', '{"id":1}}]', '{"id":1} {"id":2}', '{"id":1},{"id":2}', "[1]", "7", '{"id":']
    rows = spark.createDataFrame([(x,) for x in good + bad], "line string").select("line", json_object("line").isNotNull().alias("ok")).collect()
    assert [r.line for r in rows if r.ok] == good


def test_means_round_once(spark):
    def mean(*values):
        return spark.createDataFrame([(v,) for v in values], "v double").agg(rounded_mean("v", 1)).first()[0]
    assert mean(9.3499996) == 9.3 and mean(9.3, 9.4) == 9.4 and mean(7.3, 8.0) == 7.7 and mean(None) is None


def test_missing_values_are_plausible(spark):
    # Made-up readings: top speed, electricity, electric range, fuel, engine, CO2.
    rows = [(999.0, None, None, 5.0, "1.0 Petrol", 120.0), (180.0, 15.0, 400.0, None, "Electric", 0.0), (180.0, 15.0, 400.0, 0.0, "Electric", 0.0),
            (200.0, 17.0, None, 1.5, "Plug-in Hybrid", 30.0), (None, None, None, None, None, None), (170.0, None, None, 6.0, None, 0.0)]
    readings = spark.createDataFrame(rows, "velocita_max_kmh double, consumo_elettrico_kwh100km double, autonomia_elettrica_km double, "
                                           "consumo_misto_wltp_l100km double, motorizzazione string, emissioni_co2_gkm double")
    assert {r.rule_name: (r.n_checked, r.n_flagged) for r in plausibility(readings).collect()} == {
        "velocita_plausibile": (6, 1), "elettrico_senza_carburante": (6, 1), "plugin_con_autonomia": (6, 1), "co2_zero_solo_elettrico": (6, 1)}


def test_a_file_dated_weeks_earlier_still_lands(spark, scratch):
    landing = f"{scratch}/landing"
    os.makedirs(landing)

    def land(name, days_old):
        with open(f"{landing}/{name}", "w") as file:
            file.write("{}\n")
        os.utime(f"{landing}/{name}", (time.time() - days_old * 86_400,) * 2)
        query = (stream_landing(spark, landing).select(F.col("value")).writeStream.format("parquet")
                 .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start(f"{scratch}/out"))
        query.awaitTermination()
        return spark.read.parquet(f"{scratch}/out").count()
    assert land("new.json", 0) == 1 and land("late.json", 40) == 2
