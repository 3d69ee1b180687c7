"""Versioned table store: replace, read by name and by path, descriptions."""

from autolake.sources.lake import Lake


def test_replace_twice_keeps_one_copy(spark, scratch):
    lake = Lake(spark, scratch, database="lake_test_a")
    df = spark.range(5)
    first = lake.replace(df, "t", "first description")
    second = lake.replace(df, "t", "second description")
    assert first != second
    assert lake.read("t").count() == 5
    assert sorted(r[0] for r in lake.read_path("t").collect()) == list(range(5))
    assert lake.path_of("t") == second
    assert lake.description("t") == "second description"
    assert [r["path"] for r in lake.versions("t").collect()] == [second, first]


def test_reader_of_old_version_sees_old_content(spark, scratch):
    lake = Lake(spark, scratch, database="lake_test_b")
    old = lake.replace(spark.range(3), "t", "d")
    lake.replace(spark.range(7), "t", "d")
    assert spark.read.parquet(old).count() == 3
    assert lake.read("t").count() == 7


def test_reopen_registers_current_versions(spark, scratch):
    Lake(spark, scratch, database="lake_test_c").replace(spark.range(4), "t", "d")
    again = Lake(spark, scratch, database="lake_test_d")
    again.reopen()
    assert again.read("t").count() == 4
