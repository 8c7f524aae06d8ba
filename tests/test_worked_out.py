"""Analyses, checks and defaults against rows worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from epistar.operators import monitoring, quality
from epistar.sources.tables import apply_defaults


def test_trend_over_a_gap_in_the_years(spark):
    mart = spark.createDataFrame([("1", 2019, 1200, 600), ("1", 2020, 2400, 0), ("1", 2022, 1200, 0)],
                                 "area_code string, year int, cases long, cured long")
    got = {(r.year, r.month): (r.cases, r.cured, r.mom_growth, r.yoy_growth) for r in monitoring.trend_table(mart).collect()}
    assert len(got) == 36
    # A month has a twelfth of the year, up to a tenth more in March and less in September.
    assert [got[2019, m][0] for m in range(1, 13)] == [105, 109, 110, 109, 105, 100, 95, 91, 90, 91, 95, 100]
    assert got[2019, 1] == (105, 52, None, None) and got[2019, 2][2:] == (D("3.81"), None)
    assert got[2020, 1] == (210, 0, D("110.00"), D("100.00")) and got[2020, 2] == (217, 0, D("3.33"), D("99.08"))
    assert got[2022, 1][2:] == (None, None) and got[2022, 12][2:] == (D("5.26"), None)


def test_overview_with_a_tie_a_null_province_and_no_cases(spark):
    fact = spark.createDataFrame(
        [("9", 2019, "2", 5, 1, 0), ("9", 2019, "2", 5, 0, 1), ("9", 2019, "1", 10, 4, 0), (None, 2019, "3", 7, 7, 0),
         ("8", 2019, "4", 0, 0, 0)], "province_code string, year int, area_code string, cases long, cured long, deaths long")
    got = {r.province_code: tuple(r)[2:] for r in monitoring.overview(fact).collect()}
    assert got == {"9": (2, 20, 5, 1, D("25.00"), D("5.00"), "1", 10), None: (1, 7, 7, 0, D("100.00"), D("0.00"), "3", 7),
                   "8": (1, 0, 0, 0, None, None, "4", 0)}


def test_priorities_with_ties_at_the_medians(spark):
    adult = spark.createDataFrame([("a", 2019, 10, 10, 5), ("b", 2019, 20, 0, 0), ("c", 2019, 20, 4, 4), ("d", 2019, 30, 3, 1),
                                   ("d", 2020, 900, 9, 9)], "area_code string, year int, cases long, treated long, succeeded long")
    rows = monitoring.priority_matrix(adult).collect()
    assert {(r.median_cases, r.median_success) for r in rows} == {(20, 50)}
    assert {r.area_code: (r.success_rate, r.adherence_gap, r.high_burden, r.high_success) for r in rows} == {
        "a": (D("50.00"), 5, False, False), "b": (None, 0, False, False), "c": (D("100.00"), 0, False, True),
        "d": (D("33.33"), 2, True, False)}


def test_cities_and_regencies_with_odd_names_and_no_cases(spark):
    mart = spark.createDataFrame([("KOTA A", 2019, 30), ("KOTA B", 2019, 31), (None, 2019, 39), ("KABUPATEN C", 2020, 0)],
                                 "area_name string, year int, cases long")
    assert {tuple(r) for r in monitoring.urban_rural(mart).collect()} == {
        (2019, "city", 2, 61, D("61.00"), D("30.50")), (2019, "other", 1, 39, D("39.00"), D("39.00")),
        (2020, "regency", 1, 0, None, D("0.00"))}


def test_keys_that_repeat_or_are_null(spark):
    check = lambda codes: tuple(quality.check_dimension_key(spark.createDataFrame([(c,) for c in codes], "area_code string")).first())[2:]
    assert check(["1", "2"]) == (2, 2, "UNIQUE CONSTRAINT OK")
    assert check(["1", "1", "2"]) == (3, 2, "DUPLICATE REGIONS FOUND") and check(["1", None]) == (2, 1, "DUPLICATE REGIONS FOUND")


def test_rates_on_and_beyond_their_bounds(spark):
    rates = [("100.00", "0.00"), ("100.01", "100.00"), ("0.00", "100.01"), ("-0.01", "250.00"), (None, "-3.00")]
    mart = spark.createDataFrame([tuple(r and D(r) for r in pair) for pair in rates], "cure_rate decimal(9,2), death_rate decimal(9,2)")
    assert tuple(quality.check_rate_bounds(mart).first())[1:] == (5, 1, 2, 1, 1)


def test_defaults_fill_omitted_columns_only(spark):
    at = dt.datetime(2024, 5, 6, 7, 8)
    rows = spark.createDataFrame([(1, None), (2, 5)], "id long, cases long")
    got = apply_defaults(rows, {"cases": 0, "deaths": 0}, at)
    assert [tuple(r) for r in got.orderBy("id").collect()] == [(1, None, 0, at), (2, 5, 0, at)]
    assert apply_defaults(rows, {"deaths": 0}).columns == ["id", "cases", "deaths"]
