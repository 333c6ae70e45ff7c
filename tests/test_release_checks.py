"""Misspelt facilities and misstated units, against plain Python over all pairs and whole groups."""

import math
import re
import statistics
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ecoframe.operators.quantiles import group_medians
from ecoframe.plans import release_checks
from rows import table


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def plain(name):
    return re.sub(" +", " ", name.upper().strip(" "))


def test_facilities_against_all_pairs(spark):
    register = [("100", "Čistírna Dolní Lhota"), ("101", "Čistírna Dolní Lhota"), ("", "X"), ("200", "Papírna"), ("200", "Papirna"), ("9", "")]
    reported = [
        ("100", "Čistírna Dolní Lhota"), ("100", " čistírna  dolní lhota "), ("010", "Čistírna Dolní Lhota"), ("100", "Cistirna Dolní Lhota"), ("1", "Čistírna Dolní Lhota"),
        ("100", "Cistirna Dolni Lhota"), ("200", "Papírny"), ("20", "Papírn"), ("", "Y"), ("", ""), ("2", "XY"), ("200", "Papírna"), ("200", "Papírny"), ("20", "apírn"),
    ]
    columns = "ICP string, Nazev_provozovny string"
    got = release_checks.misspelt_facilities_df(spark.createDataFrame(reported, columns), spark.createDataFrame([*register, register[0]], columns)).collect()
    pairs = {(a, b): edits(a[0], b[0]) + edits(plain(a[1]), plain(b[1])) for a in set(reported) - set(register) for b in register}
    assert sorted(map(tuple, got)) == sorted((*a, *b, e, reported.count(a)) for (a, b), e in pairs.items() if e <= 2)
    assert len(got) > 8


def test_spellings_are_not_broadcast(spark, sample_root):
    """Each facility has hundreds of shortened spellings, too many for the memory of one process."""
    plan = release_checks.misspelt_facilities(spark, sample_root)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join [key#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def report(icp, year, amount, unit="kg/rok", substance="Toluen"):
    return {"ICP": icp, "Nazev_provozovny": "A", "Rok": str(year), "Nazev_typu_uniku": "vzduch", "Nazev_latky": substance, "Mnozstvi_celkem": amount, "Jednotka": unit}


def test_only_the_misstated_year_of_a_steady_series(spark):
    steady = [report("1", y, f"{100 + y},5") for y in range(8)] + [report("1", 8, "105"), report("1", 8, "105"), report("1", 9, "104", "t/rok")]
    wild = [report(str(k), y, str(10 ** (2 * y)), substance="Methan") for k in (3, 4) for y in range(5)]
    short = [report("5", 1, "1"), report("5", 2, "1000000"), report("5", 3, ""), report("5", 4, None), report("5", 5, "7", "m3"), report("5", 6, "0")]
    got = release_checks.misstated_units_df(table(spark, "emission_reports", steady + wild + short)).collect()
    assert [(r["ICP"], r["Rok"], r["KG"]) for r in got] == [("1", "9", 104_000.0)]
    assert got[0]["TYPICAL_KG"] == statistics.median([*(100.5 + y for y in range(8)), 105, 104_000])


def test_sample_reports(spark, odd_root):
    rows = {tuple(r) for r in release_checks.read_input(spark, odd_root, "emission_reports").collect()}
    series, substances, far = defaultdict(list), defaultdict(list), {}
    for r in rows:
        kg = float((r[5] or "0").replace(",", ".")) * {"t/rok": 1000, "kg/rok": 1}.get(r[6], 0)
        if kg > 0:
            series[r[0], r[3], r[4]].append((kg, r))
    for (_, _, substance), found in series.items():
        if len(found) >= 3:
            typical = statistics.median(kg for kg, _ in found)
            for kg, r in found:
                far[r] = abs(math.log10(kg / typical))
                substances[substance].append(far[r])
    expected = {r for r, d in far.items() if d >= 2.5 and d > 5 * statistics.median(substances[r[4]])}
    got = release_checks.misstated_release_units(spark, odd_root).collect()
    assert expected and sorted(tuple(r)[:7] for r in got) == sorted(expected)


@pytest.mark.parametrize("values", [[3.0], [1.0, 2.0], [5.0, 5.0, 5.0, 1.0], [1.0, 100.0, 1.5, 200.0], [0.0] * 7 + [9.0] * 7, [2.5, 2.6, 2.7, 2.8, None]])
def test_median_of_any_group(spark, values):
    rows = spark.createDataFrame([("a", v) for v in values] + [("b", 1.0)], "k string, v double")
    got = dict(map(tuple, group_medians(rows, ["k"], "v", F.floor("v"), "m").collect()))
    assert got == {"a": statistics.median(v for v in values if v is not None), "b": 1.0}
