"""Streaming jobs over invented arrival files, across restarts."""

import random
import tempfile

from pyspark.sql import functions as F

from epistar.sources.feeds import CASES, SUSPECTS
from epistar.streaming.burden_alerts import alerts, run_burden_alerts
from epistar.streaming.area_totals import area_totals, current_totals, run_area_totals
from epistar.streaming.ingest import ingest_feeds, ingest_summary

M, W = "LAKI-LAKI", "PEREMPUAN"


def case_rows(spark, rows):
    data = [(rid, "99", "P", code, "KOTA X", sex, cases, "ORANG", year)
            for rid, code, year, sex, cases in rows]
    return spark.createDataFrame(data, CASES.schema)


# Made-up arrivals: the second file re-sends id 1, corrects key (0001, 2019, W)
# with a larger id, and brings a row that turns 0002's only count to zero.
FIRST = [(1, "0001", 2019, M, 10), (2, "0001", 2019, W, 20), (3, "0002", 2019, M, 5),
         (4, "0003", 2020, "L", 7)]
SECOND = [(1, "0001", 2019, M, 10), (7, "0001", 2019, W, 25), (8, "0002", 2019, M, 0),
          (9, "0003", 2020, W, 4)]


def test_running_totals_match_batch_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="epistar-stream-")
    landing, log, ckpt = f"{root}/landing", f"{root}/log", f"{root}/ckpt"
    case_rows(spark, FIRST).coalesce(1).write.mode("append").parquet(landing)
    run_area_totals(spark, landing, log, ckpt)
    case_rows(spark, SECOND).coalesce(1).write.mode("append").parquet(landing)
    run_area_totals(spark, landing, log, ckpt)
    run_area_totals(spark, landing, log, ckpt)  # a restart with nothing new
    got = {(r.area_code, r.year): (r.cases, r.sexes) for r in current_totals(spark, log).collect()}
    batch = area_totals(case_rows(spark, FIRST + SECOND)).where(F.col("sexes") > 0)
    want = {(r.area_code, r.year): (r.cases, r.sexes) for r in batch.collect()}
    assert got == want == {("0001", 2019): (35, 2), ("0003", 2020): (4, 1)}


def test_ingest_is_exactly_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="epistar-ingest-")
    rows = lambda ids: spark.createDataFrame(
        [(i, "99", "P", f"{i:04d}", "KOTA X", 10 * i, "ORANG", 2019) for i in ids], SUSPECTS.schema)
    rows([1, 2, 3]).write.mode("append").parquet(f"{root}/landing/tb_suspects")
    ingest_feeds(spark, f"{root}/landing", f"{root}/raw", f"{root}/ckpt", (SUSPECTS,))
    rows([3, 4]).write.mode("append").parquet(f"{root}/landing/tb_suspects")  # id 3 re-sent
    ingest_feeds(spark, f"{root}/landing", f"{root}/raw", f"{root}/ckpt", (SUSPECTS,))
    ingest_feeds(spark, f"{root}/landing", f"{root}/raw", f"{root}/ckpt", (SUSPECTS,))
    raw = spark.read.parquet(f"{root}/raw/tb_suspects")
    assert sorted(r.id for r in raw.collect()) == [1, 2, 3, 4]
    s = ingest_summary(spark, f"{root}/raw", (SUSPECTS,)).first()
    assert (s.table_name, s.rows, s.count_total) == ("tb_suspects", 4, 100)


def expected_alerts(rows):
    """Alerts by hand: rows in order of id, each id once."""
    now, standing, out = {}, {}, {}
    for rid, code, year, sex, cases in sorted(set(rows), key=lambda r: r[0]):
        if code is None or sex not in (M, W):
            continue
        now[code, year, sex] = max(cases or 0, 0)
        total = sum(now.get((code, year, s), 0) for s in (M, W))
        if total > 3000 and (code, year) not in standing:
            standing[code, year] = code, year, rid
            out[standing[code, year]] = [total, None]
        elif total <= 3000 and (code, year) in standing:
            out[standing.pop((code, year))][1] = rid
    return {(*k, *v) for k, v in out.items()}


def test_alerts_are_raised_once_and_withdrawn(spark):
    # Made-up corrections that carry areas over the limit and back.
    r = random.Random(12)
    rows = [(i, r.choice(["1", "2", None]), 2019, r.choice([M, W, "L"]), r.choice([None, 0, -5, 1500, 1501, 3000, 4000]))
            for i in range(120)]
    for cuts in ([120], [30, 31, 90, 120]):
        root = tempfile.mkdtemp(prefix="epistar-alerts-")
        start = 0
        for cut in cuts:
            case_rows(spark, rows[start:cut] + rows[max(0, start - 5):start]).repartition(2).write.mode("append").parquet(f"{root}/in")
            run_burden_alerts(spark, f"{root}/in", f"{root}/events", f"{root}/progress", partitions=3)
            start = cut
        got = [tuple(x) for x in alerts(spark, f"{root}/events").collect()]
        assert set(got) == expected_alerts(rows) and len(got) == len(set(got)) > 3


def test_alerts_outlast_many_batches(spark):
    # Made-up arrivals, one file a batch: area 1 is raised in the first and withdrawn after many without it.
    root = tempfile.mkdtemp(prefix="epistar-alerts-")
    files = [[(1, "1", 2019, M, 3001)], *[[(i, "2", 2019, M, i)] for i in range(2, 13)], [(13, "1", 2019, M, 0), (14, "2", 2019, W, 3000)]]
    for rows in files:
        case_rows(spark, rows).coalesce(1).write.mode("append").parquet(f"{root}/in")
    run_burden_alerts(spark, f"{root}/in", f"{root}/events", f"{root}/progress", max_files_per_trigger=1, partitions=2)
    found = alerts(spark, f"{root}/events")
    assert {tuple(r) for r in found.collect()} == {("1", 2019, 1, 3001, 13), ("2", 2019, 14, 3012, None)}
    states = spark.read.parquet(f"{root}/events").where("area_code = '1'")
    assert states.count() == 3  # when raised, in the one batch that writes all states, and when withdrawn
