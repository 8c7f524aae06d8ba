"""Golden tests on a small invented delivery with hand-derived results.

Pairs are male / female. The rows are made up for the test; they exercise
thresholds, rank ties, join misses, zero denominators and both grains.
"""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from epistar.operators import insights, marts, monitoring, quality
from epistar.plans.model import Warehouse

from conftest import make_feeds

M, W = "LAKI-LAKI", "PEREMPUAN"
ALFA, BETA, GAMMA, DELTA = ("9901", "KABUPATEN ALFA"), ("9971", "KOTA BETA"), \
    ("9902", "KABUPATEN GAMMA"), ("9903", "KABUPATEN DELTA")


def by_sex(area, year, male, female):
    return [(area[0], area[1], year, M, male), (area[0], area[1], year, W, female)]


@pytest.fixture(scope="module")
def wh(spark):
    rows = {
        "tb_cases": by_sex(ALFA, 2019, 3000, 2000) + by_sex(BETA, 2019, 1800, 1200)
        + by_sex(GAMMA, 2019, 3000, 0) + by_sex(DELTA, 2019, 6, 4) + by_sex(ALFA, 2020, 600, 414),
        "tb_treated": by_sex(ALFA, 2019, 2850, 1900) + by_sex(BETA, 2019, 1440, 960)
        + by_sex(DELTA, 2019, 6, 4),
        "tb_cured": by_sex(ALFA, 2019, 2550, 1700) + by_sex(BETA, 2019, 720, 480)
        + by_sex(DELTA, 2019, 8, 4),
        "tb_succeeded": by_sex(ALFA, 2019, 2700, 1800) + by_sex(BETA, 2019, 1000, 800),
        "tb_suspects": [(*ALFA, 2019, 3500), (*BETA, 2019, 2500), (*GAMMA, 2019, 9000),
                        (*DELTA, 2019, 20)],
        "tb_deaths": [(*ALFA, 2019, 50), (*BETA, 2019, 90), (*GAMMA, 2019, 0)],
        "tb_children": [(*ALFA, 2019, 500)],
    }
    return Warehouse(make_feeds(spark, rows), spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_dimensions(wh):
    assert wh.dim_area.count() == 4
    assert rows(wh.dim_period, "year", "quarter", "semester") == [(2019, 3, 1), (2020, 4, 2)]
    assert wh.dim_demographic.count() == 4
    ids = rows(wh.dim_area, "area_id")
    assert ids == [(1,), (2,), (3,), (4,)]


def test_fact_rows(wh):
    fact = wh.fact(ids=True)
    assert fact.count() == 11
    assert fact.where(F.col("age_group") == "DEWASA").count() == 9
    assert fact.where(F.col("age_group") == "ANAK").count() == 2
    alfa = fact.where((F.col("area_code") == "9901") & (F.col("year") == 2019)
                      & (F.col("age_group") == "DEWASA")).collect()
    assert {r.suspects for r in alfa} == {3500} and {r.deaths for r in alfa} == {50}


def test_area_summary(wh):
    got = rows(wh.area_summary(), "area_code", "year", "cases", "cured", "deaths", "cure_rate",
               "death_rate", "rank_by_cases")
    assert got == [
        ("9901", 2019, 6000, 4250, 100, D("70.83"), D("1.67"), 1),
        ("9901", 2020, 1014, 0, 0, D("0.00"), D("0.00"), 1),
        ("9902", 2019, 3000, 0, 0, D("0.00"), D("0.00"), 2),
        ("9971", 2019, 3000, 1200, 180, D("40.00"), D("6.00"), 2),
    ]


def test_sex_and_age_summaries(wh):
    sex = rows(wh.sex_summary().where("year = 2019"), "sex", "cases", "cured", "case_share",
               "cure_rate")
    assert sex == [(M, 7806, 3278, D("70.90"), D("41.99")), (W, 3204, 2184, D("29.10"), D("68.16"))]
    age = rows(wh.age_summary().where("year = 2019"), "age_group", "cases", "case_share")
    assert age == [("ANAK", 1000, D("8.33")), ("DEWASA", 11010, D("91.67"))]


def test_kpis(wh):
    got = rows(wh.kpi_dashboard(), "kpi_id", "value", "achievement", "status")
    assert got == [(1, D("13024.00"), D("0.00"), "ACTUAL"), (2, D("36.94"), D("43.46"), "MONITORING"),
                   (3, D("2.56"), D("48.80"), "MONITORING"), (4, D("1.00"), D("100.00"), "ALERT")]


def test_high_burden(wh):
    got = rows(wh.high_burden_areas(), "area_code", "incidence", "category", "priority")
    assert got == [("9901", D("6.00"), "VERY HIGH", 1)]


def test_consistency_and_layers(wh):
    c = rows(quality.check_consistency(wh.fact(), wh.areas), "area_name", "validation_result")
    assert c == [("KABUPATEN DELTA", "INCONSISTENT: Outcomes > Cases"),
                 ("KABUPATEN GAMMA", "WARNING: No outcomes recorded")]
    layers = quality.check_layer_counts(wh.cases, wh.areas, wh.area_summary()).first()
    assert (layers.raw_regions, layers.staging_regions, layers.analytics_regions,
            layers.pipeline_status) == (4, 4, 3, "PIPELINE CONSISTENT")


def test_top_areas_tie_broken_by_code(wh):
    got = [(r.area_code, r.performance) for r in insights.top_areas(wh.area_summary()).collect()]
    assert got == [("9901", "Good"), ("9902", "Needs Improvement"), ("9971", "Needs Improvement")]
    lowered = insights.top_areas(wh.area_summary(), bands=(("Excellent", 70), ("Good", 40)))
    assert [r.performance for r in lowered.collect()] == ["Excellent", "Needs Improvement", "Good"]


def test_sex_targets(wh):
    got = [(r.sex, r.cases_thousands, r.status) for r in insights.sex_targets(wh.sex_summary()).collect()]
    assert got == [(M, D("7.8"), "Below Target"), (W, D("3.2"), "Below Target")]


def test_care_cascade(wh):
    got = rows(insights.care_cascade_report(wh.fact()), "area_code", "detection_rate",
               "treatment_rate", "success_rate", "status")
    assert got == [("9901", D("71.4"), D("95.0"), D("89.5"), "Optimal"),
                   ("9902", D("33.3"), D("0.0"), None, "Critical"),
                   ("9971", D("60.0"), D("80.0"), D("50.0"), "Moderate")]


def test_monthly_estimate(wh):
    m = insights.monthly_estimate(wh.area_summary(), first_month=1).where("area_code = '9901'")
    assert [r.cases for r in m.orderBy("month").collect()] == \
        [525, 543, 550, 543, 525, 500, 475, 457, 450, 457, 475, 500]
    march = insights.monthly_estimate(wh.area_summary()).where("area_code = '9901' AND month = 3").first()
    assert (march.cases, march.previous, march.moving_avg_3, march.growth) == \
        (550, 543, D("539.3"), D("1.3"))
    ties = insights.monthly_estimate(wh.area_summary(), year=2020).where("month IN (6, 12)")
    assert [r.cases for r in ties.collect()] == [84, 84]


def test_growth_and_alerts(wh):
    g = monitoring.growth_hotspots(wh.area_summary()).where("area_code = '9901'").first()
    assert (g.year, g.growth, g.rank_change) == (2020, D("-83.10"), 0)
    danger = [r.area_code for r in monitoring.risk_alerts(wh.area_summary()).collect()
              if r.alert == "danger"]
    assert danger == ["9971"]


def test_allocate_grain(wh):
    alfa = (wh.fact("allocate").where("area_code = '9901' AND year = 2019")
            .agg(F.sum("cases"), F.sum("deaths"), F.sum("suspects")).first())
    assert tuple(alfa) == (5500, 50, 3500)


def test_incidence_from_a_population_table(spark, wh):
    # Made-up populations for two of the areas.
    pop = spark.createDataFrame([("9901", 250000), ("9971", 80000)],
                                "area_code string, population long")
    got = rows(marts.high_burden(wh.area_summary(), year=2019, keep_priorities=(1, 2, 3, 4),
                                 population=pop), "area_code", "incidence", "population")
    assert got == [("9901", D("2.40"), 250000), ("9902", None, None), ("9971", D("3.75"), 80000)]
