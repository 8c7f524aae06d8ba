"""Every job with reference SQL returns exactly the rows DuckDB computes.

Run on the small delivery and on the dirty copy with nulls, repeated rows
and repeated keys.
"""

import decimal
import os

import duckdb
import pytest

from epistar.operators import reference_sql
from epistar.plans import jobs
from epistar.sources.feeds import ALL_FEEDS

from conftest import data_root

# Jobs that write a whole warehouse are slower; they run on the small delivery,
# every other job on the dirty copy, which holds every kind of defect.
HEAVY = {"build_warehouse", "rerun_warehouse_load", "refresh_marts", "fact_cases"}


def _norm(v):
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder):
    con = duckdb.connect()
    for s in ALL_FEEDS:
        con.execute(f"CREATE VIEW {s.table} AS SELECT * FROM "
                    f"read_parquet('{os.path.join(folder, s.table + '.parquet')}')")
    return con


@pytest.fixture(scope="module")
def ducks():
    return {name: _duck(os.path.join(data_root(), name)) for name in ("sf0.001", "odd")}


CASES = [(n, "sf0.001" if n in HEAVY else "odd") for n in reference_sql.names()]


@pytest.mark.parametrize("name,delivery", CASES)
def test_job_matches_reference_sql(spark, ducks, name, delivery):
    folder = os.path.join(data_root(), delivery)
    df = getattr(jobs, name)(spark, folder)
    rel = ducks[delivery].sql(reference_sql.reference_sql(name))
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    rows, expected = df.collect(), rel.fetchall()
    if name in ("fact_cases", "fact_cases_allocated"):  # any distinct ids will do
        at = df.columns.index("fact_id")
        assert len({r[at] for r in rows}) == len(rows)
        rows, expected = ([r[:at] + r[at + 1:] for r in map(tuple, x)] for x in (rows, expected))
    got, want = (sorted((tuple(_norm(x) for x in r) for r in part), key=repr) for part in (rows, expected))
    assert got == want
