"""Breaks in made-up case trends, against an exhaustive search."""

from itertools import combinations

import numpy as np
import pytest

from epistar.operators import trend_breaks

from conftest import make_feeds


def test_best_cut_equals_an_exhaustive_search():
    r = np.random.default_rng(14)
    for n in (1, 2, 5, 6, 9, 12):
        for _ in range(15):
            years = np.sort(r.choice(np.arange(2010, 2026), n, replace=False))
            size = np.cumsum(r.normal(0, 0.4, n))
            cost = lambda cuts: sum(trend_breaks._line(years[a:b], size[a:b])[0] for a, b in zip(cuts, cuts[1:])) + \
                trend_breaks.BREAK * (len(cuts) - 2)
            ways = [(0, *inner, n) for k in range(n // 3 + 1) for inner in combinations(range(1, n), k)]
            ways = [w for w in ways if len(w) == 2 or min(np.diff(w)) >= trend_breaks.SHORTEST]
            found = trend_breaks.best_cut(years, size)
            assert cost((0, *[b for _, b, _ in found])) == pytest.approx(min(map(cost, ways)))


def test_growth_before_and_after_a_break(spark):
    totals = [100, 200, 400, 800, 100, 50, 25]
    feeds = make_feeds(spark, {"tb_case_totals": [("1", "A", 2015 + i, n) for i, n in enumerate(totals)]
                               + [("2", "B", 2019, 7), ("3", "C", 2019, 0), (None, "D", 2019, 5), ("1", "A", 2030, 9)]})
    got = sorted((r.area_code, r.first_year, r.last_year, round(r.yearly_growth)) for r in
                 trend_breaks.trend_breaks(feeds["tb_case_totals"]).collect())
    assert got == [("1", 2015, 2018, 100), ("1", 2019, 2021, -50), ("2", 2019, 2019, 0)]
