"""Stored tables, reused stages, exports and the price stream across stops and new input."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from factorlab.sources.store import (MovedOn, code_version, current_version, read_stored, reuse_or_compute, stage_key,
                                     write_atomically)
from factorlab.streaming.price_upsert import COLUMNS, read_prices, run_price_upsert, upsert_batch


def test_a_stop_between_the_steps_of_a_write_keeps_the_last_version(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    write_atomically(spark, spark.range(3), path)
    spark.range(9).write.parquet(f"{path}/.writing-stopped")  # as a writer leaves it that never renamed
    assert read_stored(spark, path).count() == 3
    write_atomically(spark, spark.range(5), path)
    assert read_stored(spark, path).count() == 5
    assert current_version(spark, path).endswith("v00000001")


def test_a_write_fails_if_the_version_it_follows_is_not_the_newest(spark, scratch_dir):
    path = f"{scratch_dir}/t"
    first = write_atomically(spark, spark.range(3), path, follows=None)
    write_atomically(spark, spark.range(4), path, follows=first)
    with pytest.raises(MovedOn):
        write_atomically(spark, spark.range(9), path, follows=first)
    assert read_stored(spark, path).count() == 4


def test_missing_table_is_an_error(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        read_stored(spark, f"{scratch_dir}/none")


def test_a_stage_follows_its_input(spark, scratch_dir):
    data = f"{scratch_dir}/data"
    spark.range(3).write.parquet(f"{data}/a.parquet")
    stage = lambda: reuse_or_compute(spark, "rows", {"data_dir": data}, ["a"], lambda: spark.read.parquet(f"{data}/a.parquet")).count()
    assert stage() == 3
    spark.range(4).write.mode("append").parquet(f"{data}/a.parquet")
    assert stage() == 7
    key = stage_key(spark, {"data_dir": data}, "factorlab.plans.models", ["a"])
    spark.range(4).write.parquet(f"{data}/other.parquet")  # a table that the stage does not read
    assert stage_key(spark, {"data_dir": data}, "factorlab.plans.models", ["a"]) == key


def test_a_key_follows_the_modules_that_a_stage_uses():
    own, corpus = code_version("factorlab.plans.models"), code_version("factorlab.functions.expr")
    assert own != corpus and own == code_version("factorlab.plans.models")


def test_a_delivery_for_one_day_rewrites_one_month(spark, sf001, scratch_dir):
    prices = spark.read.parquet(f"{sf001}/prices.parquet")
    months = upsert_batch(f"{scratch_dir}/p", prices)
    day = prices.agg(F.max("Dates")).first()[0]
    late = prices.where(F.col("Dates") == day).withColumn("loaded_at", F.col("loaded_at") + F.expr("interval 9 days")).withColumn("close", F.lit(1.0))
    before = read_prices(spark, f"{scratch_dir}/p")
    files = set(before.inputFiles())
    assert len(months) > 5 and upsert_batch(f"{scratch_dir}/p", late) == [f"month={day:%Y-%m}"]
    after = read_prices(spark, f"{scratch_dir}/p")
    assert {f for f in files - set(after.inputFiles())} == {f for f in files if f"month={day:%Y-%m}" in f}
    assert after.count() == before.count() and before.where("close = 1").isEmpty()
    assert after.where("close = 1").count() == after.where(F.col("Dates") == day).count() > 0


def test_a_restarted_stream_neither_loses_nor_doubles_rows(spark, sf0001, scratch_dir):
    prices = spark.read.parquet(f"{sf0001}/prices.parquet").select(*spark.read.parquet(f"{sf0001}/prices.parquet").columns)
    incoming, target, progress = (f"{scratch_dir}/{n}" for n in ("in", "table", "progress"))
    half = F.pmod(F.hash("Symbol", "loaded_at"), F.lit(2))
    prices.where(half == 0).write.parquet(incoming)
    run_price_upsert(spark, incoming, target, progress)
    prices.where(half == 1).write.mode("append").parquet(incoming)
    run_price_upsert(spark, incoming, target, progress)
    # The stream's progress is lost, so every row is merged once more.
    run_price_upsert(spark, incoming, target, f"{progress}-2")
    latest = prices.groupBy("Dates", "Symbol").agg(F.max("loaded_at").alias("loaded_at"))
    found = read_prices(spark, target)
    assert found.columns == COLUMNS
    assert found.count() == latest.count()
    assert latest.exceptAll(found.select("Dates", "Symbol", "loaded_at")).isEmpty()
