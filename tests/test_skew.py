"""Hot keys: one re-sent row and one heavily corrected key hold most rows.

The delivery is made up for the test. Results are checked against a
brute-force computation in Python over the same rows.
"""

import random

import pytest
from pyspark.sql import functions as F

from epistar.operators import cleaning, quality
from epistar.plans.model import Warehouse
from epistar.sources.feeds import CASES, TREATED

from conftest import make_feeds

M, W = "LAKI-LAKI", "PEREMPUAN"
HOT = 3000


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(7)
    cases, treated = [], []
    next_id = 1
    for a in range(40):
        code, name = f"{a:04d}", f"KOTA {a}"
        for year in (2019, 2020):
            for sex in (M, W):
                cases.append((code, name, year, sex, rnd.randint(1, 900), next_id))
                treated.append((code, name, year, sex, rnd.randint(1, 900), next_id + 100000))
                next_id += 1
    # One row re-sent HOT times (same id, same content).
    cases += [("0001", "KOTA 1", 2019, M, 555, 999999)] * HOT
    # One key corrected HOT times (new id each time, different counts).
    for i in range(HOT):
        treated.append(("0002", "KOTA 2", 2020, W, 1000 + i, 200000 + i))
    rnd.shuffle(cases)
    rnd.shuffle(treated)
    return {"tb_cases": cases, "tb_treated": treated}


@pytest.fixture(scope="module")
def wh(spark, rows):
    feeds = make_feeds(spark, rows)
    return Warehouse({k: v.repartition(7) for k, v in feeds.items()}, spark)


def latest(rows):
    best = {}
    for code, name, year, sex, count, rid in rows:
        key = (code, year, sex)
        if key not in best or rid > best[key][1]:
            best[key] = (count, rid)
    return {k: v[0] for k, v in best.items()}


def test_fact_uses_the_latest_row_of_hot_keys(wh, rows):
    c, t = latest(rows["tb_cases"]), latest(rows["tb_treated"])
    got = {(r.area_code, r.year, r.sex): (r.cases, r.treated) for r in wh.fact_adult().collect()}
    want = {k: (v, t.get(k, 0)) for k, v in c.items() if v > 0}
    assert got == want
    assert got[("0001", 2019, M)][0] == 555
    assert got[("0002", 2020, W)][1] == 1000 + HOT - 1


def test_cleaning_counts_with_hot_keys(wh, rows):
    stats = {r.feed: (r.rows_in, r.resent, r.superseded, r.rows_out)
             for r in cleaning.feed_dedup(wh.feeds, (CASES, TREATED)).collect()}
    # The re-sent row shares its key with a regular row, which it supersedes.
    assert stats["tb_cases"] == (160 + HOT, HOT - 1, 1, 160)
    assert stats["tb_treated"] == (160 + HOT, 0, HOT, 160)


def test_constraint_counts_with_hot_keys(wh):
    v = {(r.table_name, r.rule): r.violations
         for r in quality.constraint_violations(wh.feeds, wh.areas, (CASES, TREATED)).collect()}
    assert v[("tb_cases", "repeated_id")] == HOT - 1
    assert v[("tb_treated", "repeated_key")] == HOT


def test_hot_keys_are_combined_before_the_shuffle(wh):
    from epistar.operators.facts import area_year_counts
    counts = area_year_counts(wh.feeds)
    counts.write.format("noop").mode("overwrite").save()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan
    assert counts.where(F.col("area_code") == "0002").count() == 2
