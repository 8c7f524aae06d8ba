"""Surrogate keys, upserts and whole-delivery laws."""

import os

from pyspark.sql import functions as F

from epistar.operators import keys
from epistar.plans.model import Warehouse

from conftest import data_root


def test_assign_keys_gap_free_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k")).repartition(13)
    got = keys.assign_keys(df, ["k"], "kid", start=10, partitions=7)
    rows = got.collect()
    assert sorted(r.kid for r in rows) == list(range(10, 5010))
    assert all(r.kid == r.k + 10 for r in rows)


def test_insert_if_absent_keeps_stored_ids(spark):
    stored = spark.createDataFrame([(5, "b"), (9, "d")], "id long, k string")
    incoming = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "k string")
    out = {r.k: (r.id, r.is_new) for r in keys.insert_if_absent(stored, incoming, ["k"], "id").collect()}
    assert out == {"b": (5, False), "d": (9, False), "a": (10, True), "c": (11, True)}


def _wh(spark, name="odd"):
    return Warehouse.from_folder(spark, os.path.join(data_root(), name))


def test_allocate_preserves_feed_totals(spark):
    wh = _wh(spark)
    rep = wh.fact("repeat").where(F.col("age_group") == "DEWASA").groupBy("area_code", "year").agg(
        F.max("suspects").alias("s"), F.max("deaths").alias("d"))
    alloc = (wh.fact("allocate").where(F.col("age_group") == "DEWASA")
             .groupBy("area_code", "year").agg(F.sum("suspects").alias("s"),
                                               F.sum("deaths").alias("d")))
    assert rep.exceptAll(alloc).count() == 0
    kids_rep = wh.fact("repeat").where("age_group = 'ANAK' AND sex = 'LAKI-LAKI'") \
        .agg(F.sum("cases")).first()[0]
    kids_alloc = wh.fact("allocate").where("age_group = 'ANAK'").agg(F.sum("cases")).first()[0]
    assert kids_rep == kids_alloc
    assert wh.fact("allocate").where("cases < 0 OR suspects < 0 OR deaths < 0").count() == 0


def test_shares_sum_to_100(spark):
    wh = _wh(spark)
    for mart in (wh.sex_summary(), wh.age_summary()):
        sums = mart.groupBy("year").agg(F.sum("case_share").alias("s")).collect()
        assert all(abs(float(r.s) - 100) <= 0.01 for r in sums)


def test_repartitioned_feeds_give_the_same_mart(spark):
    wh = _wh(spark, "sf0.001")
    shuffled = Warehouse({k: v.repartition(5) for k, v in wh.feeds.items()}, spark)
    a, b = wh.area_summary(), shuffled.area_summary()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_ids_resolve_in_dimensions(spark):
    wh = _wh(spark)
    fact = wh.fact(ids=True)
    assert fact.join(wh.dim_area, "area_id", "left_anti").count() == 0
    assert fact.join(wh.dim_period.select("period_id"), "period_id", "left_anti").count() == 0


def test_append_rows_by_position_and_by_columns(spark):
    import tempfile
    from epistar.sources.tables import RAW, Store, append_rows
    store = Store(spark, tempfile.mkdtemp(prefix="epistar-append-"))
    store.create_layers()
    first = spark.createDataFrame([(1, "a")], "id long, k string")
    append_rows(store, first, RAW, "t")
    append_rows(store, spark.createDataFrame([(2, "b")], "x long, y string"), RAW, "t")
    out = append_rows(store, spark.createDataFrame([("c", 3)], "k string, id long"), RAW, "t",
                      columns=["id", "k"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_assign_keys_with_adaptive_partitions(spark):
    df = spark.range(0, 20000).select((F.col("id") * 104729 % 20000).alias("k")).repartition(9)
    rows = keys.assign_keys(df, ["k"], "kid").collect()
    assert sorted(r.kid for r in rows) == list(range(1, 20001))
    assert all(r.kid == r.k + 1 for r in rows)
