"""Plan shape: no Python in the plans, filters reach the scans, one shuffle
builds the area-year counts, and the yearly rank needs no per-year sort of areas."""

import os
import re

import pytest

from epistar.operators import facts
from epistar.plans import jobs
from epistar.plans.model import Warehouse

from conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def wh(spark):
    return Warehouse.from_folder(spark, os.path.join(data_root(), "sf0.001"))


def test_no_python_udfs(spark, wh):
    for df in (wh.area_summary(), wh.fact(), jobs.monthly_estimate(spark, os.path.join(
            data_root(), "sf0.001"))):
        p = plan(df)
        assert "EvalPython" not in p and "PythonUDF" not in p


def test_fact_counts_one_exchange_with_partial_aggregate(wh):
    counts = facts.area_year_counts(wh.feeds)
    p = plan(counts)
    assert p.count("Exchange hashpartitioning") == 1
    assert "partial_max_by" in p


def test_filters_pushed_to_scan(wh):
    counts = facts.area_year_counts(wh.feeds)
    p = counts._jdf.queryExecution().executedPlan().toString()
    pushed = re.findall(r"PushedFilters: \[([^\]]*)", p)
    assert len(pushed) == 7
    for f in pushed:
        assert "IsNotNull(area_code)" in f and "GreaterThanOrEqual(year,2010)" in f


def test_rank_uses_histogram_not_global_sort(wh):
    p = plan(wh.area_summary())
    assert "SinglePartition" not in p
