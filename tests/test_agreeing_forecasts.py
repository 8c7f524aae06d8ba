"""Reconciled forecasts against a direct least-squares solution, on made-up totals."""

import numpy as np

from epistar.operators.agreeing_forecasts import agreeing_forecasts

SCHEMA = "province_code string, area_code string, year int, cases double"


def test_forecasts_add_up_with_the_least_change(spark):
    r = np.random.default_rng(13)
    places = [(p, f"{p}{i}") for p, n in (("a", 1), ("b", 4), (None, 3)) for i in range(n)]
    rows = [(p, a, y, float(r.integers(0, 900))) for p, a in places for y in range(2019, 2023) if r.random() < 0.8 or y == 2019]
    got = {(x.level, x.province_code, x.area_code): x for x in agreeing_forecasts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == 8 + 3 + 1 and {x.forecast_year for x in got.values()} == {2023}

    def line(chosen):
        sums = {y: sum(c for *_, at, c in chosen if at == y) for *_, y, _ in chosen}
        sums = {y: np.log(n) for y, n in sums.items() if n}
        return np.exp(np.polyval(np.polyfit([y - 2023 for y in sums], list(sums.values()), min(1, len(sums) - 1)), 0)) if sums else 0

    alone = [line([x for x in rows if x[1] == a]) for _, a in places]
    alone += [line([x for x in rows if x[0] == p]) for p in ("a", "b", None)] + [line(rows)]
    # All levels as sums of the areas; the nearest point of that plane to the single forecasts.
    sums = np.vstack([np.eye(8), [[p == q for q, _ in places] for p in ("a", "b", None)], np.ones(8)])
    want = sums @ np.linalg.lstsq(sums, np.array(alone), rcond=None)[0]
    keys = [("area", *place) for place in places] + [("province", p, None) for p in ("a", "b", None)] + [("country", None, None)]
    assert np.allclose([got[k].alone for k in keys], alone) and np.allclose([got[k].forecast for k in keys], want)


def test_no_totals_give_no_forecasts(spark):
    assert agreeing_forecasts(spark.createDataFrame([], SCHEMA)).count() == 0
