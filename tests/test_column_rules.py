"""Column rules and the filtered overview, against brute force on made-up feeds."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from epistar.operators import monitoring
from epistar.plans.model import Warehouse

from conftest import make_feeds

M, W = "LAKI-LAKI", "PEREMPUAN"


def by_hand(rows, columns, count):
    out = {}
    for told in columns:
        for size in range(4):
            for known in combinations(sorted(set(columns) - {told, count}), size):
                if any(t == told and set(k) < set(known) for k, t in out):
                    continue
                groups = defaultdict(Counter)
                for r in rows:
                    if all(r[c] is not None for c in (*known, told)):
                        groups[tuple(r[c] for c in known)][r[told]] += 1
                n = sum(sum(g.values()) for g in groups.values())
                wrong = n - sum(max(g.values()) for g in groups.values())
                if n and wrong * 100 <= n:
                    out[known, told] = n, wrong
    return {(",".join(k), t, *v) for (k, t), v in out.items()}


def test_filters_choose_rows_and_change_nothing(spark):
    feeds = make_feeds(spark, {
        "tb_cases": [("1", "A", 2019, M, 100), ("1", "A", 2020, M, 150), ("2", "B", 2020, M, 450)],
        "tb_treated": [("1", "A", 2020, M, 100)], "tb_succeeded": [("1", "A", 2020, M, 75)],
        "tb_suspects": [("2", "B", 2020, 500)], "tb_cured": [("2", "B", 2020, M, 400)]})
    wh = Warehouse(feeds, spark)
    view = lambda *f: {tuple(r) for r in monitoring.filtered_overview(
        wh.area_summary(), wh.fact(), wh.fact_adult(), wh.areas, *f).collect()}
    rows = view()
    assert len(rows) == 3 and view(2020) == {r for r in rows if r[3] == 2020} and view(None, "98") == set()
    assert view(2020, "99") == view(2020)
    one, = (r for r in rows if r[1] == "1" and r[3] == 2020)
    assert [str(v) for v in one] == ["99", "1", "A", "2020", "150", "25.000000", "2", "0.00", "0.00", "50.00", "-1", "25",
                                     "25.00", "low_recovery", "None"]
    two, = (r for r in rows if r[1] == "2")
    assert two[9:14] == (None, None, None, None, None) and two[14] is not None
