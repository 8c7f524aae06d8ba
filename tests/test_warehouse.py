"""The restartable load: failure on repeated keys, restarts and reruns."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from epistar.operators.quality import RepeatedKeysError
from epistar.plans.warehouse import Stopped, WarehouseLoad
from epistar.sources.tables import STAGING, Store

from conftest import data_root


def root():
    return tempfile.mkdtemp(prefix="epistar-wh-")


def counts(df):
    return {r.table_name: r.rows for r in df.collect()}


@pytest.fixture(scope="module")
def delivery():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="module")
def clean_run(spark, delivery):
    return counts(WarehouseLoad(spark, delivery, root(), allow_repeated_keys=True).run())


def test_fails_on_repeated_keys_unless_told(spark):
    load = WarehouseLoad(spark, os.path.join(data_root(), "odd"), root())
    load.load_raw()
    load.load_dimensions()
    with pytest.raises(RepeatedKeysError):
        load.load_fact()


@pytest.mark.parametrize("stop_after", ["dimensions", "marts"])
def test_restart_after_a_stop_matches_a_clean_run(spark, delivery, clean_run, stop_after):
    r = root()
    with pytest.raises(Stopped):
        WarehouseLoad(spark, delivery, r, allow_repeated_keys=True).run(stop_after=stop_after)
    assert counts(WarehouseLoad(spark, delivery, r, allow_repeated_keys=True).run()) == clean_run


def test_rerun_keeps_ids_and_replaces(spark, delivery, clean_run):
    r = root()
    first = WarehouseLoad(spark, delivery, r, allow_repeated_keys=True)
    first.run()
    ids = {x.area_code: x.area_id for x in first.store.read(STAGING, "dim_area").collect()}
    again = WarehouseLoad(spark, delivery, r, allow_repeated_keys=True)
    assert counts(again.run(resume=False)) == clean_run
    assert {x.area_code: x.area_id for x in again.store.read(STAGING, "dim_area").collect()} == ids
    fact = again.fact()
    assert fact.groupBy("area_code", "year", "sex", "age_group").count() \
        .where(F.col("count") > 1).count() == 0


def test_stored_tables_are_small(spark):
    store = Store(spark, root())
    rows = spark.range(20)
    for write in (store.replace, store.append):
        assert all(".zstd" in f for f in write(rows, STAGING, "ids").inputFiles())
    assert all(".zstd" in f for f in store.replace_partitions(rows.withColumn("year", F.lit(1)), STAGING, "years", ["year"]).inputFiles())
