"""Planning jobs, uniform indicators and later deliveries on small invented feeds."""

import datetime as dt
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from epistar.operators import indicators, planning, quality
from epistar.plans import deliveries
from epistar.plans.model import Warehouse
from epistar.sources.feeds import CASES, CSV_OPTIONS, read_feed
from epistar.sources.tables import Store

from conftest import make_feeds

M, W = "LAKI-LAKI", "PEREMPUAN"


def test_forecast_follows_the_least_squares_line(spark):
    rows = [("1", "A", 2018, 10), ("1", "A", 2019, 20), ("1", "A", 2021, 30),
            ("2", "B", 2017, 7), ("2", "B", 2018, 7), ("2", "B", 2020, 7),
            ("3", "C", 2018, 90), ("3", "C", 2019, 40), ("3", "C", 2020, 1),
            ("4", "D", 2020, 5), ("4", "D", 2021, 5), ("4", "D", 2019, 0), (None, "E", 2024, 5)]
    feeds = make_feeds(spark, {"tb_case_totals": rows})
    got = {r.area_code: r for r in planning.case_forecast(feeds["tb_case_totals"]).collect()}
    assert set(got) == {"1", "2", "3"}  # the fourth area has two years with cases
    # Years -4/3, -1/3 and 5/3 about their mean, cases -10, 0 and 10: slope 30 / (42/9) = 45/7.
    a = got["1"]
    assert (a.years, a.last_year, a.last_cases, a.forecast_year) == (3, 2021, 30, 2022)
    assert (a.yearly_change, a.forecast, a.largest_miss) == (D("6.43"), D("37.14"), D("2.14"))
    assert (got["2"].yearly_change, got["2"].forecast, got["2"].largest_miss) == (D("0.00"), D("7.00"), D("0.00"))
    assert got["3"].forecast == 0


def test_filter_totals_add_up(spark):
    feeds = make_feeds(spark, {
        "tb_cases": [("1", "A", 2019, M, 30), ("1", "A", 2019, W, 10), ("2", "B", 2020, M, 8)],
        "tb_cured": [("1", "A", 2019, M, 15)], "tb_children": [("1", "A", 2019, 5)]})
    got = {(r.location, r.province_code, r.area_code, r.year): r
           for r in planning.filter_totals(Warehouse(feeds, spark).fact()).collect()}
    assert len(got) == 3 + 3 + 4
    first = got["area", "99", "1", 2019]
    assert (first.cases, first.child_share, first.male_share, first.cure_rate) == (50, D("20.00"), D("75.00"), D("30.00"))
    assert got["all", None, None, None].cases == got["province", "99", None, None].cases == 58
    empty = Warehouse(make_feeds(spark, {}), spark).fact()
    assert planning.filter_totals(empty).count() == 0


def test_indicators_recover_odd_spellings(spark):
    feeds = make_feeds(spark, {
        "tb_cases": [("1", "Kab. Alfa", 2019, " l ", 30), ("1", "KABUPATEN  ALFA", 2019, M, 31),
                     ("1", "ZETA", 2019, "perempuan", 4), ("1", "ZETA", 2019, "X", 9), ("1", None, 2030, M, 9)],
        "tb_deaths": [("1", "ZETA", 2019, 0), ("2", None, 2019, 3)],
        "disease_cases": [("1", "KAB. ALFA", 2019, "dengue\t fever", 2)]})
    got = {tuple(r) for r in indicators.indicator_table(feeds).collect()}
    name = "KABUPATEN ALFA"  # three rows each: the smaller name wins
    assert got == {("tb_cases", "1", name, 2019, M, 31), ("tb_cases", "1", name, 2019, W, 4),
                   ("tb_deaths", "2", None, 2019, None, 3), ("disease_cases", "1", name, 2019, "DENGUE FEVER", 2)}


def test_risk_groups_are_tight(spark):
    rng = np.random.default_rng(5)
    centres = np.array([(100, 80, 1), (5000, 80, 2), (100, 20, 12), (5000, 40, 6)])
    points = np.repeat(centres, 40, axis=0) * rng.uniform(0.95, 1.05, (160, 3))
    rows = [(str(i), *map(float, p)) for i, p in enumerate(points)]
    schema = "area_code string, yearly_cases double, cure_rate double, death_rate double"
    got = {int(r.area_code): r.risk_group for r in
           planning.risk_groups(spark.createDataFrame(rows, schema), starts=4).collect()}
    assert [got[i] for i in range(160)] == [4] * 40 + [3] * 40 + [1] * 40 + [2] * 40
    few = spark.createDataFrame([("1", 50.0, 10.0, 1.0), ("2", 50.0, 10.0, 1.0), ("3", 50.0, 10.0, 3.0)], schema)
    assert {r.area_code: r.risk_group for r in planning.risk_groups(few).collect()} == {"1": 2, "2": 2, "3": 1}
    assert planning.risk_groups(few.limit(0)).count() == 0


def test_csv_keeps_every_value_and_fails_on_malformed_lines(spark, tmp_path):
    texts = ["007", " outer ", 'a "quoted", text', "two\nlines", "two\r\nlines", "\r", "é漢", "", None, "\\", "#x"]
    rows = [(i, t, t, t, t, t, 5, t, 2019) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, CASES.schema)
    (df.toDF(*"abcdefghi").write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/good"))
    assert sorted(map(tuple, read_feed(spark, f"{tmp_path}/good", CASES, "csv").collect())) == rows
    header = ",".join(CASES.columns)
    for name, line in {"short": "1,a,a,a,a,L,5,u", "long": "1,a,a,a,a,L,5,u,2019,x", "text": "1,a,a,a,a,L,five,u,2019"}.items():
        (tmp_path / f"{name}.csv").write_text(f"{header}\n{line}\n")
        with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
            read_feed(spark, f"{tmp_path}/{name}.csv", CASES, "csv").collect()


def save(feeds, folder):
    for table, df in feeds.items():
        df.write.parquet(f"{folder}/{table}.parquet")
    return str(folder)


def test_next_delivery_revises_adds_and_removes(spark, tmp_path):
    first = {"tb_cases": [("2", "B", 2019, M, 20, 1), ("3", "C", 2019, M, 30, 2), ("3", "C", 2018, M, 30, 3)]}
    second = {"tb_cases": [("1", "A", 2019, M, 11, 4), ("2", "B", 2019, M, 20, 1), ("3", "C", 2019, M, 33, 5)]}
    folders = [save(make_feeds(spark, rows), tmp_path / str(i)) for i, rows in enumerate((first, second))]
    got = {r.area_code: r for r in deliveries.load_next_delivery(spark, *folders).collect()}
    assert {a: (r.year, r.cases, r.change, r.previous_cases) for a, r in got.items()} == {
        "1": (2019, 11, "added", None), "2": (2019, 20, "kept", 20), "3": (2019, 33, "revised", 30)}
    assert (got["2"].area_id, got["3"].area_id, got["1"].area_id) == (1, 2, 3)
    assert len({r.fact_id for r in got.values()}) == 3


def test_area_mart_rewrites_only_changed_rows(spark, tmp_path):
    mart = lambda rows: spark.createDataFrame(
        rows, "area_code string, year int, cases long, cured long, deaths long, rank_by_cases int")
    at = [dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc) for d in (1, 2, 3)]
    store = Store(spark, str(tmp_path))
    one = mart([("1", 2019, 20, 1, None, 1), ("2", 2019, 15, 1, 0, 2), ("3", 2019, 12, 1, 0, 3)])
    two = mart([("1", 2019, 20, 1, None, 1), ("3", 2019, 12, 1, 0, 2), ("4", 2019, 11, 1, 0, 3)])
    assert {r.change for r in deliveries.refresh_area_mart(store, one, at[0]).collect()} == {"added"}
    changes = deliveries.refresh_area_mart(store, two, at[1])
    day = F.dayofmonth("loaded_at").alias("day")
    assert {tuple(r) for r in changes.select("area_code", "change", day).collect()} == {
        ("1", "kept", 1), ("2", "removed", None), ("3", "revised", 2), ("4", "added", 2)}
    again = deliveries.refresh_area_mart(store, two, at[2])
    assert {tuple(r) for r in again.select("area_code", "change", day).collect()} == {
        ("1", "kept", 1), ("3", "kept", 2), ("4", "kept", 2)}


def test_dropped_counts_and_profile(spark):
    feeds = make_feeds(spark, {
        "tb_cases": [("1", "A", 2019, M, 30), ("1", "A", 2020, W, 0), ("2", None, 2019, M, 5)],
        "tb_cured": [("1", "A", 2019, M, 3), ("1", "A", 2019, W, 4), ("2", "B", 2019, M, 5), (None, "C", 2019, M, 6)],
        "tb_deaths": [("1", "A", 2019, 2), ("1", "A", 2020, 7), ("1", "A", 2021, 0)],
        "tb_children": [("1", "A", 2020, 8), ("1", "A", 2021, 9), ("2", "B", 2019, 1)]})
    wh = Warehouse(feeds, spark)
    assert {tuple(r) for r in quality.dropped_feed_counts(feeds, wh.areas, wh.years).collect()} == {
        ("tb_cured", 4, 3, 15), ("tb_deaths", 2, 1, 7), ("tb_children", 3, 2, 10)}
    got = {r.column_name: r for r in quality.feed_profile(feeds).where("table_name = 'tb_cured'").collect()}
    assert tuple(got["area_code"])[2:] == (3, 1, 2, "1", "2")
    assert tuple(got["cured"])[2:] == (4, 0, 4, "3", "6")


def test_constraint_counts_need_no_expand(spark):
    feeds = make_feeds(spark, {"tb_cases": [("1", "A", 2019, M, 3)]})
    counts = quality.constraint_violations(feeds, Warehouse(feeds, spark).areas)
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()
