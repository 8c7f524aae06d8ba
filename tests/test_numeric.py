from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings, strategies as st

from epistar.functions.numeric import pct, round_half_away


def test_pct_exact_cases(spark):
    df = spark.createDataFrame([(23, 160), (201, 20000), (-23, 160), (5, 0), (None, 3), (0, 7)],
                               "n long, d long")
    got = [r.p for r in df.select(pct("n", "d").alias("p")).collect()]
    assert got == [Decimal("14.38"), Decimal("1.01"), Decimal("-14.38"), None, None,
                   Decimal("0.00")]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**6, 10**6).filter(bool)),
                min_size=1, max_size=20),
       st.integers(0, 3))
def test_round_half_away_matches_decimal(spark, pairs, scale):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.v for r in df.select(round_half_away("n", "d", scale=scale, factor=100,
                                                  precision=30).alias("v")).collect()]
    q = Decimal(1).scaleb(-scale)
    want = []
    for n, d in pairs:
        x = Decimal(100 * n) / Decimal(d)
        want.append((abs(x).quantize(q, rounding=ROUND_HALF_UP)) * (1 if x >= 0 else -1))
    assert [Decimal(g) for g in got] == want
