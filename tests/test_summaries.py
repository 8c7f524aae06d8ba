"""Merged summaries against exact figures, on made-up areas."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from epistar.operators import summaries
from epistar.plans import jobs
from epistar.plans.model import Warehouse

MART = "province_code string, area_code string, year int, cases long, cured long, deaths long, cure_rate decimal(9,2), death_rate decimal(9,2)"


def rank(values, q):
    """The smallest value that has at least the share ``q`` of all values up to it."""
    return next(v for i, v in enumerate(sorted(values), 1) if i >= q * len(values))


def test_few_areas_have_exact_figures(spark):
    from decimal import Decimal
    rows = [(p, f"{p}{i}", y, 10 + i * i, i, 1, Decimal(i), None if i == 3 else Decimal("0.25") * i)
            for p, n in (("11", 7), ("12", 40), (None, 2)) for i in range(n) for y in (2019, 2020)]
    stored = summaries.area_summaries(spark.createDataFrame(rows, MART))
    assert stored.count() == 6
    got = {(r.location, r.province_code, r.year): r for r in summaries.figures_by_filter(stored).collect()}
    assert len(got) == len({(r[0], r[2]) for r in rows}) + 3 + 2 + 1
    for (location, province, year), r in got.items():
        kept = [x for x in rows if (location == "all" or x[0] == province) and year in (None, x[2])]
        assert (r.areas, r.area_years) == (len({x[1] for x in kept}), len(kept))
        assert (r.cases, r.cured, r.deaths) == tuple(sum(x[k] for x in kept) for k in (3, 4, 5))
        for q in summaries.QUANTILES:
            name = f"p{round(100 * q)}"
            assert r[f"cases_{name}"] == rank([x[3] for x in kept], q)
            assert r[f"death_rate_{name}"] == rank([x[7] for x in kept if x[7] is not None], q)
    one = summaries.chosen_figures(stored, F.col("province_code").isin("11", "12") & (F.col("year") == 2019)).first()
    assert one.areas == 47 and one.cases_p50 == rank([x[3] for x in rows if x[0] and x[2] == 2019], 0.5)
    assert summaries.chosen_figures(stored, F.lit(False)).count() == 0


def test_many_areas_stay_within_the_stated_error(spark):
    # Every rank is known: areas have the case counts 0, 1, 2 and so on, dealt over 30 provinces.
    n = 200_000
    mart = spark.range(n).select(
        (F.col("id") % 30).cast("string").alias("province_code"), F.col("id").cast("string").alias("area_code"),
        F.lit(2019).alias("year"), F.col("id").alias("cases"), F.lit(0).alias("cured"), F.lit(0).alias("deaths"),
        F.lit(None).cast("decimal(9,2)").alias("cure_rate"), F.lit(0).cast("decimal(9,2)").alias("death_rate"))
    path = tempfile.mkdtemp(prefix="epistar-summaries-") + "/stored"
    summaries.area_summaries(mart).write.parquet(path)
    got = summaries.chosen_figures(spark.read.parquet(path)).first()
    assert got.areas == pytest.approx(n, rel=0.03) and got.area_years == n and got.cure_rate_p50 is None
    for q in summaries.QUANTILES:
        assert abs(got[f"cases_p{round(100 * q)}"] / n - q) < 0.008
    assert sum(os.path.getsize(f"{path}/{f}") for f in os.listdir(path)) < 30 * 60_000


def test_job_answers_filters_from_summaries_alone(spark):
    folder = os.path.join(data_root(), "odd")
    got = jobs.area_figure_summaries(spark, folder)
    assert all("/area_figures/" in f for f in got.inputFiles())
    mart = {(r.area_code, r.year): r for r in Warehouse.from_folder(spark, folder).area_summary("allocate").collect()}
    top = {r.year: r for r in got.where("location = 'all'").collect()}
    for year, r in top.items():
        cases = [x.cases for x in mart.values() if year in (None, x.year)]
        assert r.cases == sum(cases) and r.area_years == len(cases)
        if len(cases) < 800:
            assert r.cases_p50 == rank(cases, 0.5)
