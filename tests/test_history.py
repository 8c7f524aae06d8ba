"""The fact's stored history over made-up deliveries."""

import pytest
from pyspark.sql import DataFrameWriter

from epistar.operators.facts import COUNTS, FACT_KEY
from epistar.plans.history import FactHistory, fact_history

from conftest import make_feeds

M, W = "LAKI-LAKI", "PEREMPUAN"


def fact(spark, cases):
    rows = [(code, 2019, M, "DEWASA", n, 0, 0, 0, 0, 0) for code, n in cases.items()]
    return spark.createDataFrame(rows, "area_code string, year int, sex string, age_group string, "
                                 + ", ".join(f"{c} long" for c in COUNTS))


def test_any_delivery_can_be_read_back(spark, tmp_path, monkeypatch):
    loads = {1: {"a": 5, "b": 6, "c": 7}, 2: {"a": 5, "b": 9}, 4: {"a": 5, "b": 6, "c": 7, "d": 1}}
    history = FactHistory(spark, str(tmp_path))
    for number, cases in loads.items():
        history.load(number, fact(spark, cases))
    known = lambda d: {r.area_code: r.cases for r in history.as_of(d).collect()}
    versions = lambda: {(r.area_code, r.cases, r.valid_from, r.valid_to) for r in history.versions().collect()}
    want = {("a", 5, 1, None), ("b", 6, 1, 2), ("b", 9, 2, 4), ("b", 6, 4, None), ("c", 7, 1, 2), ("c", 7, 4, None), ("d", 1, 4, None)}
    assert versions() == want and all(known(n) == cases for n, cases in loads.items()) and known(3) == loads[2]
    history.load(4, fact(spark, loads[4]))  # the same delivery again
    assert versions() == want
    with pytest.raises(ValueError):
        history.load(2, fact(spark, {}))
    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", lambda *a, **k: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            history.load(5, fact(spark, {"a": 1}))
    assert versions() == want
    history.load(5, fact(spark, {}))
    assert known(5) == {} and known(4) == loads[4]


def test_history_of_feeds(spark, tmp_path):
    one = make_feeds(spark, {"tb_cases": [("1", "A", 2019, M, 5, 1)]})
    two = make_feeds(spark, {"tb_cases": [("1", "A", 2019, M, 5, 1), ("1", "A", 2019, W, 8, 2)],
                             "tb_deaths": [("1", "A", 2019, 3, 3)]})
    got = {tuple(r) for r in fact_history(spark, str(tmp_path), {7: one, 8: two}).select(
        "sex", "cases", "deaths", "valid_from", "valid_to").collect()}
    assert got == {(M, 5, 0, 7, 8), (M, 5, 3, 8, None), (W, 8, 3, 8, None)}
    assert FACT_KEY == ["area_code", "year", "sex", "age_group"]


def test_a_fact_dealt_by_area_stays_where_it_is(spark, tmp_path):
    history = FactHistory(spark, str(tmp_path))
    history.load(1, fact(spark, {"a": 5, "b": 6, "c": 7}))
    found = history.changed_rows(2, fact(spark, {"a": 5, "b": 9, "d": 1}).repartition(3, "area_code"), 3)
    assert {(r.area_code, r.cases, r.gone) for r in found.collect()} == {("b", 9, False), ("c", None, True), ("d", 1, False)}
    assert "ENSURE_REQUIREMENTS" not in found._jdf.queryExecution().executedPlan().toString()
