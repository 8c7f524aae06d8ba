"""Estimated counts and steadied rates against direct numerical solutions, on made-up areas."""

import math

import numpy as np
import pytest

from epistar.operators import estimates, stable_rates
from epistar.sources.feeds import CASE_TOTALS, DEATHS

from conftest import make_feeds

M, W = "LAKI-LAKI", "PEREMPUAN"
TABLE = "indicator string, area_code string, area_name string, year int, category string, value long"


def table(spark, rows):
    return spark.createDataFrame([(f, a, "A", y, c, v) for f, a, y, c, v in rows], TABLE)


def test_estimates_add_up_in_every_area_and_year(spark):
    r = np.random.default_rng(8)
    cells = {(f"a{i}", y): int(r.integers(1, 900)) for i in range(12) for y in range(2019, 2025) if r.random() < 0.6}
    got = {(x.area_code, x.year): x.estimate for x in
           estimates.missing_counts(table(spark, [("tb_treated", a, y, W, v) for (a, y), v in cells.items()])).collect()}
    names, years = sorted({a for a, _ in cells}), sorted({y for _, y in cells})
    assert set(got) == {(a, y) for a in names for y in years} - set(cells)
    # Proportional fitting by hand: scale rows and columns in turn.
    seen = np.array([[(a, y) in cells for y in years] for a in names])
    counts = np.array([[cells.get((a, y), 0) for y in years] for a in names], float)
    area, year = np.ones(len(names)), np.ones(len(years))
    for _ in range(3000):
        area = counts.sum(1) / (seen @ year)
        year = counts.sum(0) / (area @ seen)
    for (a, y), value in got.items():
        assert value == pytest.approx(area[names.index(a)] * year[years.index(y)], rel=1e-9)


def test_only_linked_years_are_estimated(spark):
    rows = [("tb_deaths", "1", 2019, None, 10), ("tb_deaths", "1", 2020, None, 20), ("tb_deaths", "2", 2019, None, 30),
            ("tb_deaths", "3", 2022, None, 5), ("tb_deaths", "4", 2030, None, 5), ("tb_case_totals", "1", 2016, None, 4),
            ("tb_case_totals", "2", 2016, None, 8), ("tb_case_totals", "1", 2017, None, 1), ("disease_cases", "1", 2019, "X", 1)]
    got = {(x.indicator, x.area_code, x.year): round(x.estimate, 9) for x in estimates.missing_counts(table(spark, rows)).collect()}
    assert got == {("tb_deaths", "2", 2020): 60, ("tb_case_totals", "2", 2017): 2}
    assert estimates.missing_counts(table(spark, rows).limit(0)).count() == 0


def test_sexes_and_ages_agree_with_both_feeds(spark):
    rows = [("tb_cases", "1", 2019, M, 30), ("tb_cases", "1", 2019, W, 10), ("tb_children", "1", 2019, None, 8),
            ("tb_cases", "2", 2019, M, 4), ("tb_children", "2", 2019, None, 9), ("tb_children", "3", 2019, None, 9)]
    data = table(spark, rows)
    got = {(x.area_code, x.sex, x.age_group): (x.cases, x.estimated) for x in
           estimates.cases_by_sex_and_age(data, estimates.missing_counts(data)).collect()}
    assert got == {("1", M, "ANAK"): (6, False), ("1", M, "DEWASA"): (24, False), ("1", W, "ANAK"): (2, False),
                   ("1", W, "DEWASA"): (8, False), ("2", M, "ANAK"): (4, False), ("2", M, "DEWASA"): (0, False),
                   ("2", W, "ANAK"): (0, False), ("2", W, "DEWASA"): (0, False)}


def likelihood(a, b, areas):
    return sum(math.lgamma(d + a) - math.lgamma(a) + a * math.log(b) - (a + d) * math.log(n + b) for d, n in areas)


def test_rates_have_the_greatest_likelihood(spark):
    r = np.random.default_rng(9)
    cases = r.integers(5, 3000, 150)
    areas = [(int(r.poisson(n * r.gamma(4, 0.01))), int(n)) for n in cases]
    even = [(5, 100)] * 20  # less spread than chance gives
    rows = lambda k: [(str(i), "A", y, a[k]) for y, group in ((2019, areas), (2020, even), (2021, [(0, 50)])) for i, a in enumerate(group)]
    feeds = make_feeds(spark, {"tb_deaths": rows(0), "tb_case_totals": rows(1) + [("x", "A", 2019, 0)]})
    known = stable_rates.deaths_and_cases(feeds[DEATHS.table], feeds[CASE_TOTALS.table])
    fitted = stable_rates.fit_rates(known)
    assert set(fitted) == {2019}
    a, b = fitted[2019]
    top = likelihood(a, b, areas)
    for da, db in ((1, 1.001), (1, 0.999), (1.001, 1), (0.999, 1), (1.001, 1.001), (0.999, 0.999)):
        assert likelihood(a * da, b * db, areas) < top
    got = stable_rates.stable_death_rates(feeds[DEATHS.table], feeds[CASE_TOTALS.table]).collect()
    assert len(got) == 171
    for x in got:
        own = 100 * x.deaths / x.cases
        want = {2019: 100 * (x.deaths + a) / (x.cases + b), 2020: 5, 2021: 0}[x.year]
        assert x.stable_rate == pytest.approx(want) and abs(float(x.death_rate) - own) <= 0.00501
        assert x.year != 2019 or min(own, 100 * a / b) - 1e-9 <= x.stable_rate <= max(own, 100 * a / b) + 1e-9
