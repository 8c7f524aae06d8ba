"""Approximate checks stay within their stated error; CSV feeds bind by position."""

import os
import tempfile

import pytest

from epistar.plans import jobs
from epistar.sources.feeds import CASES, SUSPECTS, read_feed

from conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_approx_layer_counts_within_five_percent(spark, folder):
    exact = jobs.check_layer_counts(spark, folder).first()
    approx = jobs.approx_layer_counts(spark, folder).first()
    assert approx.staging_regions == exact.staging_regions
    for c in ("raw_regions", "analytics_regions"):
        assert abs(approx[c] - exact[c]) <= 0.05 * exact[c]


def test_approx_outliers_agree_outside_the_tolerance_band(spark, folder):
    exact = {r.area_code: r.outlier_status for r in jobs.check_outliers(spark, folder).collect()}
    approx = {r.area_code: r.outlier_status for r in jobs.approx_outliers(spark, folder).collect()}
    # Statuses decided by the two-sigma rule do not depend on the quartiles.
    sigma = {k for k, v in exact.items() if "Sigma" in v}
    assert {k for k, v in approx.items() if "Sigma" in v} >= sigma - set(
        k for k, v in approx.items() if "IQR" in v)
    assert len(set(exact) ^ set(approx)) <= max(2, 0.05 * len(exact))


def test_approx_priority_matrix_matches_away_from_the_median(spark, folder):
    exact = jobs.priority_matrix(spark, folder)
    approx = {r.area_code: r for r in jobs.approx_priority_matrix(spark, folder).collect()}
    rows = exact.collect()
    n = len(rows)
    ranks = {r.area_code: i for i, r in enumerate(sorted(rows, key=lambda r: r.cases))}
    for r in rows:
        a = approx[r.area_code]
        assert (a.cases, a.success_rate, a.adherence_gap) == (r.cases, r.success_rate,
                                                              r.adherence_gap)
        if abs(ranks[r.area_code] - n / 2) > 0.01 * n + 1:
            assert a.high_burden == r.high_burden


def test_csv_feed_binds_by_position_and_fails_fast(spark):
    d = tempfile.mkdtemp(prefix="epistar-csv-")
    good = os.path.join(d, "suspects.csv")
    with open(good, "w") as fh:
        # Made-up rows; the header names the count differently from the table.
        fh.write("id,kode_provinsi,nama_provinsi,kode_wilayah,nama_wilayah,jumlah_kasus,satuan,tahun\n")
        fh.write("1,99,PROVINSI UJI,9901,KABUPATEN ALFA,3500,ORANG,2019\n")
        fh.write("2,99,PROVINSI UJI,9971,KOTA BETA,2500,ORANG,2019\n")
    df = read_feed(spark, good, SUSPECTS, fmt="csv")
    assert df.columns == SUSPECTS.columns
    assert [r.suspects for r in df.orderBy("id").collect()] == [3500, 2500]
    bad = os.path.join(d, "cases.csv")
    with open(bad, "w") as fh:
        fh.write("id,a,b,c,d,e,f,g,h\n1,99,P,9901,K,LAKI-LAKI,not-a-number,ORANG,2019\n")
    with pytest.raises(Exception):
        read_feed(spark, bad, CASES, fmt="csv").collect()


def test_parquet_feed_with_other_names_binds_by_position(spark):
    d = tempfile.mkdtemp(prefix="epistar-pq-")
    path = os.path.join(d, "tb_suspects.parquet")
    spark.createDataFrame([(1, "99", "P", "9901", "K", 7, "ORANG", 2019)],
                          "a long, b string, c string, d string, e string, jumlah long, "
                          "f string, tahun int").write.parquet(path)
    df = read_feed(spark, path, SUSPECTS)
    assert df.columns == SUSPECTS.columns and df.first().suspects == 7
