"""Area codes found by misspelt names, against brute force on made-up names."""

import random

from epistar.operators import name_matching
from epistar.plans.model import Warehouse
from epistar.sources.feeds import CASES

from conftest import make_feeds

M = "LAKI-LAKI"


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_near_names_equal_brute_force(spark):
    r = random.Random(7)
    spell = lambda n: "".join(r.choice("ABC") for _ in range(n))
    known = {"KABUPATEN " + spell(r.randint(0, 5)) for _ in range(40)} | {spell(n) for n in (0, 1, 2, 3, 5)} | {
        "KOTA " + spell(n) for n in (33, 34, 35, 36, 37, 38, 60, 61, 900)}
    asked = set()
    for name in sorted(known) * 3:
        for _ in range(r.randint(0, 3)):
            i = r.randint(0, len(name))
            name = name[:i] + r.choice(["", "A", "Z"]) + name[i + r.randint(0, 1):]
        asked.add(name)
    table = lambda names: spark.createDataFrame([(x,) for x in names], "name string")
    got = {tuple(x) for x in name_matching.near_names(table(asked), table(known)).collect()}
    assert got == {(a, b, edits(a, b)) for a in asked for b in known if abs(len(a) - len(b)) < 3 and edits(a, b) <= 2}


def test_one_nearest_area_gives_its_code(spark):
    feeds = make_feeds(spark, {"tb_cases": [
        ("1", "KABUPATEN ALFA", 2019, M, 5), ("2", "KOTA BETA", 2019, M, 5), ("3", "KOTA BETE", 2019, M, 5),
        ("4", "KOTA GAMMA", 2019, M, 5), ("5", "KOTA GAMMA", 2019, M, 5)]})
    place = lambda rid, name, province="99": (rid, province, "P", None, name, M, 7, "ORANG", 2020)
    lost = [place(50, "kab.  alfo "), place(50, "kab.  alfo "), place(51, "KOTA BETI"), place(52, "KOTA BETA"),
            place(53, "KOTA GAMMA"), place(54, None), place(55, "KOTA BETA", "98"), place(56, "KABUPATEN ALF", None), place(57, "KABU ALFA")]
    feeds["tb_cases"] = feeds["tb_cases"].union(spark.createDataFrame(lost, CASES.schema))
    found = name_matching.found_codes(feeds, Warehouse(feeds, spark).areas)
    # 51 is as near to two areas, 53 names two, 55 names none of its province, 57 is too far.
    assert {r.id: (r.area_code, r.edits) for r in found.collect()} == {
        50: ("1", 1), 51: (None, None), 52: ("2", 0), 53: (None, None), 54: (None, None), 55: (None, None),
        56: ("1", 1), 57: (None, None)}
    filled = name_matching.with_found_codes(feeds["tb_cases"], "tb_cases", found)
    assert filled.columns == CASES.columns and filled.count() == 14
    assert sorted(r.id for r in filled.where("area_code = '1' AND id >= 50").collect()) == [50, 50, 56]


def test_keys_of_names_are_not_broadcast(spark):
    # Two names of one table have far more keys than letters, so no side may be sent whole to every task.
    table = lambda names: spark.createDataFrame([(x,) for x in names], "name string")
    near = name_matching.near_names(table(["KOTA ALFO"]), table(["KOTA ALFA", "KOTA BETA"]))
    assert [tuple(r) for r in near.collect()] == [("KOTA ALFO", "KOTA ALFA", 1)]
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
