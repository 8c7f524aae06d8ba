"""Checks fire on planted defects (invented rows) and stay quiet otherwise."""

import pytest

from epistar.operators import cleaning, quality
from epistar.plans.model import Warehouse

from conftest import make_feeds

M, W = "LAKI-LAKI", "PEREMPUAN"


def stats(spark, values):
    return spark.createDataFrame([(f"{i:04d}", f"KOTA {i}", 2019, v) for i, v in enumerate(values)],
                                 "area_code string, area_name string, year int, cases long")


def statuses(df):
    return {r.cases: r.outlier_status for r in df.collect()}


def test_outliers_iqr_sigma_and_low_side(spark):
    s = statuses(quality.check_outliers(stats(spark, [10, 11, 12, 13, 14, 100])))
    assert s == {100: "HIGH OUTLIER (IQR Method)"}
    sigma = [100] * 5 + [200] * 5 + [340]
    assert statuses(quality.check_outliers(stats(spark, sigma))) == \
        {340: "HIGH OUTLIER (2-Sigma Method)"}
    low = statuses(quality.check_outliers(stats(spark, [1000 - v for v in sigma])))
    assert low == {660: "LOW OUTLIER (2-Sigma Method)"}
    low_iqr = statuses(quality.check_outliers(stats(spark, [1000 - v for v in
                                                              [10, 11, 12, 13, 14, 100]])))
    assert low_iqr == {900: "LOW OUTLIER (IQR Method)"}


@pytest.fixture(scope="module")
def dirty(spark):
    # Made-up delivery with planted defects: one code with two names, a
    # re-sent row, a repeated business key, an orphan code, a long code,
    # null keys and counts, out-of-range years and an unknown sex label.
    rows = {
        "tb_cases": [("0001", "KOTA SATU", 2019, M, 40, 1), ("0001", "KOTA SATU", 2019, M, 40, 1),
                     ("0001", "KOTA SATU ", 2019, W, 30, 2), ("0001", "KOTA SATU", 2019, W, 35, 3),
                     (None, "KOTA NOL", 2019, M, 5, 4), ("0002", "KOTA DUA", 2009, M, 5, 5),
                     ("0002", "KOTA DUA", 2026, M, 5, 6), ("0002", "KOTA DUA", 2020, "L", 7, 7),
                     ("0002", "KOTA DUA", 2020, W, None, 8), ("0002", "KOTA DUA", 2020, M, 9, 9)],
        "tb_treated": [("0009", "KOTA SEMBILAN", 2019, M, 3, 20),
                       ("00000000001", "KOTA PANJANG", 2019, M, 3, 21)],
    }
    return Warehouse(make_feeds(spark, rows), spark)


def test_constraint_violations(dirty):
    v = {(r.table_name, r.rule): r.violations
         for r in quality.constraint_violations(dirty.feeds, dirty.areas).collect()}
    assert len(v) == 45
    assert v[("tb_cases", "repeated_id")] == 1
    assert v[("tb_cases", "repeated_key")] == 1
    assert v[("tb_cases", "null_key")] == 1
    assert v[("tb_treated", "orphan_area")] == 2
    assert v[("tb_treated", "code_too_long")] == 1
    assert v[("tb_suspects", "repeated_id")] == 0
    with pytest.raises(quality.RepeatedKeysError):
        quality.enforce_unique_keys(quality.constraint_violations(dirty.feeds, dirty.areas))
    quality.enforce_unique_keys(quality.constraint_violations(dirty.feeds, dirty.areas), allow=True)


def test_dimension_keeps_one_row_per_code(dirty):
    areas = {r.area_code: r.area_name for r in dirty.dim_area.collect()}
    assert areas == {"0001": "KOTA SATU", "0002": "KOTA DUA"}
    years = [r.year for r in dirty.dim_period.orderBy("year").collect()]
    assert years == [2019, 2020, 2026]


def test_nothing_bad_reaches_the_fact(dirty):
    fact = {(r.area_code, r.year, r.sex): r.cases for r in dirty.fact().collect()}
    assert fact == {("0001", 2019, M): 40, ("0001", 2019, W): 35, ("0002", 2020, M): 9}


def test_completeness_counts_nulls(dirty):
    c = {r.table_name: (r.total_records, r.null_cases, r.null_regions)
         for r in quality.check_completeness(dirty.feeds).collect()}
    assert c["tb_cases"] == (10, 1, 1)


def test_quarantine_reasons(dirty):
    q = {r.id: r.reason for r in cleaning.quarantine_bad_rows(dirty.cases).collect()}
    assert q == {2: "superseded", 4: "null_area", 5: "year_out_of_range",
                 6: "year_out_of_range", 7: "bad_sex", 8: "null_count"}
    assert set(q.values()) <= set(cleaning.QUARANTINE_REASONS)


def test_name_conflicts(dirty):
    c = quality.check_area_name_conflicts(dirty.feeds, dirty.areas).collect()
    assert [(r.area_code, r.names, r.chosen_name, r.rows) for r in c] == \
        [("0001", ["KOTA SATU", "KOTA SATU "], "KOTA SATU", 4)]


def test_dedup_counts(dirty):
    d = {r.feed: (r.rows_in, r.resent, r.superseded, r.rows_out)
         for r in cleaning.feed_dedup(dirty.feeds).collect()}
    assert d["tb_cases"] == (10, 1, 1, 8)
    assert d["tb_suspects"] == (0, 0, 0, 0)
