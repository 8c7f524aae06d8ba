"""The case fact: adult rows from the by-sex case feed, child rows from the
children feed, with suspects, treatment and outcome counts attached.

Plan shape. All seven fact feeds are unioned and cleaned *and* pivoted by a
single ``groupBy(area_code, year)``: each output column is a ``max_by(count,
id)`` restricted to one feed (and one sex for the by-sex feeds), which is
exactly "the row with the largest id per business key". Spark computes these
aggregates partially in every map task, so re-sent copies and heavily
corrected keys collapse before the only shuffle of the load. The area-year
rows are then joined to the period dimension (bounded by the number of
years, broadcast) and the area dimension (sized at run time by adaptive
execution), and expanded into at most four fact rows without a shuffle.

Grain. ``grain="repeat"`` (the default, which keeps figures comparable with
dashboards built that way): suspects and deaths (which have no sex) are
repeated on both sex rows, and each child count is given in full to both
child rows, so sums double-count them.
``grain="allocate"`` splits those counts over the receiving rows (integer
quotient each, remainder to the first row in sex order) so totals equal the
feeds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.feeds import (ADULT, CASES, CHILD, CHILDREN, CURED, DEATHS, FEMALE,
                             MALE, SEXES, SUCCEEDED, SUSPECTS, TREATED, FeedSpec)
from .dimensions import demographic_id
from .keys import assign_keys, insert_if_absent

BY_SEX = (CASES, TREATED, CURED, SUCCEEDED)
BY_AREA = (SUSPECTS, DEATHS, CHILDREN)
COUNTS = ["cases", "suspects", "treated", "cured", "succeeded", "deaths"]
FACT_KEY = ["area_code", "year", "sex", "age_group"]
FACT_COLUMNS = (["area_id", "period_id", "demographic_id"] + FACT_KEY[:2]
                + ["sex", "age_group"] + COUNTS)
FACT_ID_ORDER = ["area_code", "year", "age_group", "sex"]


def _slots(with_children: bool) -> list[str]:
    names = [f"{s.count}_{x}" for s in BY_SEX for x in ("m", "f")]
    names += [s.count for s in BY_AREA if with_children or s is not CHILDREN]
    return names


def area_year_counts(feeds: dict[str, DataFrame], years=(2010, 2025),
                     with_children: bool = True, partitions: int | None = None) -> DataFrame:
    """Cleaned counts of every fact feed, one row per (area_code, year).

    Columns ``cases_m, cases_f, treated_m, ..., suspects, deaths[, children]``
    hold the count of the largest-id row of that feed's key, or NULL when the
    feed has no row. Only keys the fact can use are read: a non-null area
    code, a year in range and, for by-sex feeds, an exact sex label; these
    filters are on key columns, so they drop whole keys and reach the scan.

    With ``partitions`` the rows move once, by area, and what follows within an area
    (joins to areas, comparisons with stored rows) moves nothing again. They aren't
    combined before they move, so a key with very many rows is read by one task.
    """
    slots = _slots(with_children)
    lo, hi = years
    parts = []
    for spec in BY_SEX:
        df = feeds[spec.table]
        m, f = slots.index(f"{spec.count}_m"), slots.index(f"{spec.count}_f")
        parts.append(
            df.where(F.col("area_code").isNotNull() & F.col("year").between(lo, hi)
                     & F.col("sex").isin(*SEXES))
            .select("area_code", "year",
                    F.when(F.col("sex") == MALE, F.lit(m)).otherwise(F.lit(f)).alias("slot"),
                    "id", F.col(spec.count).alias("value")))
    for spec in BY_AREA:
        if spec is CHILDREN and not with_children:
            continue
        df = feeds[spec.table]
        parts.append(
            df.where(F.col("area_code").isNotNull() & F.col("year").between(lo, hi))
            .select("area_code", "year", F.lit(slots.index(spec.count)).alias("slot"),
                    "id", F.col(spec.count).alias("value")))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    if partitions:
        rows = rows.repartition(partitions, "area_code")
    is_slot = [F.col("slot") == i for i in range(len(slots))]
    return rows.groupBy("area_code", "year").agg(
        *[F.max_by(F.when(c, F.col("value")), F.when(c, F.col("id"))).alias(name)
          for c, name in zip(is_slot, slots)])


def _positive(c: Column) -> Column:
    """A feed count that the fact uses: positive, else 0 (missing counts too)."""
    return F.when(c > 0, c).otherwise(F.lit(0)).cast("long")


def _row(sex: str, age: str, cases: Column, suspects: Column, treated: Column,
         cured: Column, succeeded: Column, deaths: Column, keep: Column) -> Column:
    return F.struct(F.lit(sex).alias("sex"), F.lit(age).alias("age_group"),
                    keep.alias("_keep"), cases.alias("cases"),
                    suspects.alias("suspects"), treated.alias("treated"),
                    cured.alias("cured"), succeeded.alias("succeeded"),
                    deaths.alias("deaths"))


def expand_fact(counts: DataFrame, dim_area: DataFrame, dim_period: DataFrame,
                grain: str = "repeat", with_children: bool = True) -> DataFrame:
    """Fact rows from area-year counts: two adult and two child rows at most.

    Keeps the dimensions' ``area_name`` and ``province_code`` so that marts
    over an unsaved fact need no second join.
    """
    if grain not in ("repeat", "allocate"):
        raise ValueError(f"grain must be 'repeat' or 'allocate', not {grain!r}")
    # Periods are bounded by the number of reporting years: broadcast. Areas
    # grow with the data: adaptive execution broadcasts them only when small.
    pid = ["period_id"] if "period_id" in dim_period.columns else []
    aid = ["area_id"] if "area_id" in dim_area.columns else []
    periods = F.broadcast(dim_period.select("year", *pid))
    areas = dim_area.select("area_code", *aid, "area_name", "province_code")
    c = counts.join(periods, "year").join(areas, "area_code")

    cm, cf = F.col("cases_m"), F.col("cases_f")
    suspects, deaths = _positive(F.col("suspects")), _positive(F.col("deaths"))
    zero = F.lit(0).cast("long")
    if grain == "repeat":
        s_m = s_f = suspects
        d_m = d_f = deaths
    else:
        n = (F.coalesce((cm > 0).cast("int"), F.lit(0))
             + F.coalesce((cf > 0).cast("int"), F.lit(0)))
        share = lambda v: F.when(n > 0, F.call_function("div", v, n)).otherwise(zero)
        rest = lambda v: F.when(n > 0, F.pmod(v, n)).otherwise(zero)
        # The remainder goes to the first receiving row in sex order (male first).
        s_m, s_f = share(suspects) + rest(suspects), share(suspects)
        d_m, d_f = share(deaths) + rest(deaths), share(deaths)
    rows = [
        _row(MALE, ADULT, _positive(cm), s_m, _positive(F.col("treated_m")),
             _positive(F.col("cured_m")), _positive(F.col("succeeded_m")), d_m,
             F.coalesce(cm > 0, F.lit(False))),
        _row(FEMALE, ADULT, _positive(cf), s_f, _positive(F.col("treated_f")),
             _positive(F.col("cured_f")), _positive(F.col("succeeded_f")), d_f,
             F.coalesce(cf > 0, F.lit(False))),
    ]
    if with_children:
        ch = _positive(F.col("children"))
        keep = F.coalesce(F.col("children") > 0, F.lit(False))
        if grain == "repeat":
            ch_m = ch_f = ch
        else:
            ch_m = F.call_function("div", ch, F.lit(2)) + F.pmod(ch, F.lit(2))
            ch_f = F.call_function("div", ch, F.lit(2))
        rows += [_row(MALE, CHILD, ch_m, zero, zero, zero, zero, zero, keep),
                 _row(FEMALE, CHILD, ch_f, zero, zero, zero, zero, zero, keep)]
    out = (c.select(*aid, *pid, "area_code", "year", "area_name",
                    "province_code", F.inline(F.array(*rows)))
           .where(F.col("_keep")).drop("_keep"))
    return out.withColumn("demographic_id", demographic_id(F.col("sex"), F.col("age_group")))


def build_fact(feeds: dict[str, DataFrame], dim_area: DataFrame, dim_period: DataFrame,
               grain: str = "repeat", years=(2010, 2025),
               with_children: bool = True) -> DataFrame:
    """Fact rows (without ``fact_id``) straight from raw feeds and dimensions."""
    counts = area_year_counts(feeds, years, with_children)
    return expand_fact(counts, dim_area, dim_period, grain, with_children)


def fact_adult(feeds, dim_area, dim_period, years=(2010, 2025)) -> DataFrame:
    """Adult fact rows: qualifying case rows with every other count attached."""
    return build_fact(feeds, dim_area, dim_period, "repeat", years, with_children=False)


def fact_child(feeds, dim_area, dim_period, years=(2010, 2025), grain="repeat") -> DataFrame:
    """Child fact rows: each qualifying child count on both child rows.

    Reads only the children feed; adult columns are never computed.
    """
    lo, hi = years
    kids = feeds[CHILDREN.table]
    counts = (kids.where(F.col("area_code").isNotNull() & F.col("year").between(lo, hi))
              .groupBy("area_code", "year")
              .agg(F.max_by("children", "id").alias("children")))
    for s in BY_SEX:
        counts = counts.withColumns({f"{s.count}_m": F.lit(None).cast("long"),
                                     f"{s.count}_f": F.lit(None).cast("long")})
    counts = counts.withColumns({"suspects": F.lit(None).cast("long"),
                                 "deaths": F.lit(None).cast("long")})
    return expand_fact(counts, dim_area, dim_period, grain).where(F.col("age_group") == CHILD)


def with_fact_ids(fact: DataFrame, start: Column | int = 1) -> DataFrame:
    """Surrogate ``fact_id`` 1..n in natural-key order (area, year, age, sex)."""
    return assign_keys(fact, FACT_ID_ORDER, "fact_id", start=start)


def with_row_ids(fact: DataFrame) -> DataFrame:
    """``fact_id`` computed in the row from area, year and demographic group.

    It is distinct as long as area ids are, and the same on every load.
    """
    return fact.withColumn("fact_id", (F.col("area_id") * 65536 + F.col("year") * 4
                                       + F.col("demographic_id") - 1).cast("long"))


def continue_fact_ids(stored: DataFrame, fact: DataFrame) -> DataFrame:
    """Stored rows with their ids, and new rows numbered after the largest stored id."""
    return insert_if_absent(stored, fact, FACT_ID_ORDER, "fact_id").drop("is_new")


def latest_counts(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Cleaned feed reduced to its key and count (largest id per key)."""
    return df.groupBy(*spec.key).agg(F.max_by(spec.count, "id").alias(spec.count))
