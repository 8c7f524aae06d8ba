"""The work of one task stays the same size when the feeds grow."""

from pyspark.sql import functions as F

from epistar.operators import facts, indicators, monitoring, quality
from epistar.operators.keys import partitions_by_rows
from epistar.plans import deliveries, warehouse
from epistar.plans.model import Warehouse
from epistar.sources.feeds import CASES

from conftest import make_feeds


def test_partitions_follow_the_rows_of_all_tables(spark):
    assert partitions_by_rows([spark.range(90), spark.range(11)], rows=10) == 11
    assert partitions_by_rows([spark.range(0)], rows=10) == 1


def test_constraint_counts_move_rows_once_into_partitions_of_a_fixed_size(spark, monkeypatch):
    rows = [("0001", "KOTA A", 2019, "LAKI-LAKI", 5, 1), ("0001", "KOTA A", 2019, "LAKI-LAKI", 6, 2),
            (None, "KOTA B", 2019, "LAKI-LAKI", 7, 3), (None, "KOTA B", 2019, "LAKI-LAKI", 7, 3),
            (None, "KOTA B", 2019, "LAKI-LAKI", 8, 4), ("0002", "KOTA C", 2019, None, 9, 5)]
    feeds = make_feeds(spark, {"tb_cases": rows})
    monkeypatch.setattr(quality, "partitions_by_rows", lambda frames: partitions_by_rows(frames, rows=1))
    found = quality.constraint_violations(feeds, Warehouse(feeds, spark).areas, (CASES,))
    assert {r.rule: r.violations for r in found.collect()} == {
        "repeated_id": 1, "null_key": 3, "repeated_key": 1, "orphan_area": 0, "code_too_long": 0}
    assert ", 6), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_profile_deals_ids_over_partitions_of_a_fixed_size(spark, monkeypatch):
    feeds = make_feeds(spark, {"tb_cases": [("0001", "KOTA A", 2019, "LAKI-LAKI", 5, i) for i in range(1, 8)]})
    monkeypatch.setattr(quality, "partitions_by_rows", lambda frames: partitions_by_rows(frames, rows=1))
    found = quality.feed_profile(feeds, (CASES,))
    ids = found.where("column_name = 'id'").first()
    assert (ids.non_null, ids.distinct_values, ids.min_value, ids.max_value) == (7, 7, "1", "7")
    assert ", 7), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()


def test_extract_joins_areas_by_the_code_that_rows_are_dealt_by(spark):
    feeds = make_feeds(spark, {"tb_cases": [("0001", "KOTA A", 2019, "LAKI-LAKI", 5), ("0002", "KOTA B", 2019, "PEREMPUAN", 6)]})
    wh = Warehouse(feeds, spark)
    fact = wh.fact(ids=True).drop("area_id", "area_name", "province_code").repartition(3, "area_code")
    got = monitoring.dashboard_extract(fact, wh.dim_area, wh.dim_period, wh.dim_demographic).collect()
    assert {(r.area_code, r.area_name, r.sex, r.cases) for r in got} == {
        ("0001", "KOTA A", "LAKI-LAKI", 5), ("0002", "KOTA B", "PEREMPUAN", 6)}


def test_indicators_move_rows_once(spark, monkeypatch):
    rows = [("0001", "KOTA A", 2019, "LAKI-LAKI", 5, 1), ("0001", "KOTA B", 2019, "laki-laki", 6, 3),
            ("0001", "KOTA B", 2019, "laki-laki", 6, 3), ("0001", "KOTA A", 2008, "LAKI-LAKI", 7, 2)]
    monkeypatch.setattr(indicators, "partitions_by_rows", lambda frames: partitions_by_rows(frames, rows=1))
    found = indicators.indicator_table(make_feeds(spark, {"tb_cases": rows}), specs=(CASES,))
    assert [tuple(r) for r in found.collect()] == [("tb_cases", "0001", "KOTA A", 2019, "LAKI-LAKI", 6)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert ", 4), REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_fact_is_written_in_tasks_of_a_fixed_size(spark, tmp_path, monkeypatch):
    rows = [(f"{i:04}", "KOTA A", 2019, "LAKI-LAKI", 5) for i in range(40)]
    for table, feed in make_feeds(spark, {"tb_cases": rows}).items():
        feed.write.parquet(f"{tmp_path}/feeds/{table}.parquet")
    monkeypatch.setattr(warehouse, "partitions_by_rows", lambda frames, rows: partitions_by_rows(frames, rows=10))
    load = warehouse.WarehouseLoad(spark, f"{tmp_path}/feeds", f"{tmp_path}/warehouse", allow_repeated_keys=True)
    load.load_raw()
    load.load_dimensions()
    load.load_fact()
    assert load.fact().count() == 40 and len(load.fact().inputFiles()) == 4


def test_area_years_move_once_when_dealt_by_area(spark):
    feeds = make_feeds(spark, {"tb_cases": [("0001", "KOTA A", 2019, "LAKI-LAKI", 5, 1), ("0001", "KOTA A", 2019, "LAKI-LAKI", 6, 2)],
                               "tb_deaths": [("0001", "KOTA A", 2019, 3)]})
    wh = Warehouse(feeds, spark)
    counts = facts.area_year_counts(feeds, partitions=3)
    assert [(r.area_code, r.year, r.cases_m, r.deaths) for r in counts.collect()] == [("0001", 2019, 6, 3)]
    plan = counts.join(wh.areas.repartition(3, "area_code").hint("merge"), "area_code")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(area_code" in plan and ", year" not in "".join(x for x in plan.split("\n") if "Exchange" in x)


def test_delivered_rows_are_counted_in_tasks_of_a_fixed_size(spark, tmp_path, monkeypatch):
    rows = [("0001", "KOTA A", 2019, "LAKI-LAKI", 5, 1)] * 2 + [(None, "KOTA B", 2019, None, 7, 3)]
    for table, feed in make_feeds(spark, {"tb_cases": rows}).items():
        feed.write.parquet(f"{tmp_path}/{table}.parquet")
    monkeypatch.setattr(deliveries, "partitions_by_rows", lambda frames: partitions_by_rows(frames, rows=1))
    found = deliveries.delivered_rows(spark, str(tmp_path))
    assert sorted((r.id, r.copies) for r in found.collect()) == [(1, 2), (3, 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert ", 3), REPARTITION_BY_NUM" in plan and "ENSURE_REQUIREMENTS" not in plan


def test_well_spaced_labels_skip_the_pattern(spark):
    texts = [" kab.  a\tb ", "KAB. A", "Kota\r\nB", "KOTA KAB. C", "", None, "  "]
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(indicators.uniform_area(F.col("t")).alias("t"))
    assert [r.t for r in found.collect()] == ["KABUPATEN A B", "KABUPATEN A", "KOTA B", "KOTA KAB. C", "", None, ""]
    assert "Contains(" in found._jdf.queryExecution().executedPlan().toString()
