"""Later deliveries into a stored warehouse, and feeds whose files name columns differently."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root, make_feeds
from epistar.operators import cleaning, facts, marts
from epistar.plans import jobs
from epistar.plans.warehouse import WarehouseLoad
from epistar.sources.feeds import ALL_FEEDS, CASES, load_feeds, read_feed
from epistar.sources.tables import STAGING
from epistar.streaming.ingest import feed_stream


def folder():
    return tempfile.mkdtemp(prefix="epistar-delivery-")


def deliver(feeds, condition, fmt="parquet"):
    out = folder()
    for spec in ALL_FEEDS:
        writer = feeds[spec.table].where(condition).coalesce(1).write
        getattr(writer.option("header", True) if fmt == "csv" else writer, fmt)(f"{out}/{spec.table}.{fmt}")
    return out


def test_second_delivery_keeps_ids(spark, monkeypatch):
    feeds = load_feeds(spark, os.path.join(data_root(), "sf0.001"))
    root = folder()
    load = lambda path: WarehouseLoad(spark, path, root, allow_repeated_keys=True)
    first = load(deliver(feeds, "year <= 2021 AND area_code % 2 = 0"))
    for step in (first.load_raw, first.load_dimensions, first.load_fact):
        step()
    areas = {r.area_code: r.area_id for r in first.dims()["dim_area"].collect()}

    second = load(deliver(feeds, "year >= 2022"))
    second.load_raw()
    with monkeypatch.context() as m:
        m.setattr(second.store, "append", lambda *a, **k: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            second.load_dimensions()
    assert {r.area_code: r.area_id for r in second.dims()["dim_area"].collect()} == areas
    second.load_dimensions()
    now = {r.area_code: r.area_id for r in second.dims()["dim_area"].collect()}
    assert len(now) > len(areas) and areas.items() <= now.items() and len(set(now.values())) == len(now)
    second.load_fact()
    rows, ids = second.fact().agg(F.count("*"), F.count_distinct("fact_id")).first()
    assert rows == ids > 0


def test_numbering_continues_after_stored_ids(spark):
    row = "area_code string, year int, age_group string, sex string"
    stored = facts.with_fact_ids(spark.createDataFrame([("1", 2020, "A", "x"), ("2", 2020, "A", "x")], row))
    later = spark.createDataFrame([("0", 2021, "A", "x"), ("2", 2020, "A", "x")], row)
    got = {(r.area_code, r.year): r.fact_id for r in facts.continue_fact_ids(stored, later).collect()}
    assert got == {("1", 2020): 1, ("2", 2020): 2, ("0", 2021): 3}


def test_stream_and_batch_bind_columns_by_position(spark):
    cases = make_feeds(spark, {"tb_cases": [("1", "A", 2020, "LAKI-LAKI", 5)]})[CASES.table]
    path = folder() + "/landing"
    renamed = cases.toDF(*(f"column_{i}" for i in range(len(cases.columns))))
    renamed.write.parquet(path)
    for df in (feed_stream(spark, path, CASES), read_feed(spark, path, CASES)):
        assert df.columns == CASES.columns
    assert read_feed(spark, path, CASES).collect() == cases.collect()
    cases.write.mode("append").parquet(path)
    with pytest.raises(ValueError):
        feed_stream(spark, path, CASES)
    with pytest.raises(ValueError):
        read_feed(spark, path, CASES)


def test_csv_delivery_is_found(spark):
    feeds = make_feeds(spark, {"tb_cases": [("1", "A", 2020, "LAKI-LAKI", 5)]})
    assert load_feeds(spark, deliver(feeds, "true", "csv"))["tb_cases"].collect() == feeds["tb_cases"].collect()


def test_reports_are_equal_from_csv_and_parquet(spark):
    name = 'KOTA "X",\nline'  # made-up name with quotes and a line break
    feeds = make_feeds(spark, {"tb_cases": [("1", name, 2019, "LAKI-LAKI", 800), ("2", "", 2019, "LAKI-LAKI", 900)],
                               "tb_cured": [("1", name, 2019, "LAKI-LAKI", 700)]})
    out = folder()
    for table, df in feeds.items():
        df.write.parquet(f"{out}/parquet/{table}.parquet")
        df.write.option("header", True).option("escape", '"').csv(f"{out}/csv/{table}.csv")
    for job in (jobs.flagship_top_areas, jobs.overview, jobs.area_summary, jobs.check_completeness):
        got = [sorted(map(tuple, job(spark, f"{out}/{fmt}").collect()), key=repr) for fmt in ("csv", "parquet")]
        assert got[0] == got[1] != []
    rows = feed_stream(spark, f"{out}/csv/tb_cases.csv", CASES, fmt="csv")
    rows.writeStream.format("parquet").option("checkpointLocation", f"{out}/progress").trigger(
        availableNow=True).start(f"{out}/streamed").awaitTermination()
    assert {r.area_name for r in spark.read.parquet(f"{out}/streamed").collect()} == {name, ""}


def test_clean_case_feed_is_a_feed(spark):
    feeds = make_feeds(spark, {"tb_cases": [("1", "A", 2020, "LAKI-LAKI", 5), ("1", "A", 2020, "L", 7),
                                            ("1", "A", 2020, "LAKI-LAKI", 9)]})
    judged = cleaning.quarantine_cases(feeds["tb_cases"])
    path = folder() + "/clean"
    judged.where("reason IS NULL").drop("reason").write.parquet(path)
    assert [r.cases for r in read_feed(spark, path, CASES).collect()] == [9]
    assert sorted(r.reason for r in cleaning.quarantined(judged).collect()) == ["bad_sex", "superseded"]


def test_stored_high_burden_areas_are_read_in_order(spark):
    mart = spark.createDataFrame([(f"{i:03}", "A", 2019, 3001 + i * 37 % 4000) for i in range(50)],
                                 "area_code string, area_name string, year int, cases long")
    path = folder() + "/mart"
    marts.high_burden(mart).repartition(7).write.parquet(path)
    cases = {r.area_code: r.cases for r in mart.collect()}
    got = [(r.priority, -cases[r.area_code]) for r in marts.ordered_burden(spark.read.parquet(path)).collect()]
    assert len(got) == 50 and got == sorted(got)
