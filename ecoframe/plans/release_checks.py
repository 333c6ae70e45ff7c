"""Mistakes in reported releases: misspelt facilities and amounts in the wrong unit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ecoframe.functions.numbers import decimal_comma
from ecoframe.operators.quantiles import group_medians
from ecoframe.sources.tables import read_input

FACILITY = ["ICP", "Nazev_provozovny"]
#: Edits that still count as a slip of the pen, over both columns.
MOST_EDITS = 2

KG_PER_UNIT = {"kg/rok": 1.0, "t/rok": 1000.0}
SERIES = ["ICP", "Nazev_typu_uniku", "Nazev_latky"]
SHORTEST_SERIES = 3
#: A thousand times too much is a deviation of 3.
LEAST_DEVIATION = 2.5
#: How many times the substance's usual deviation a suspicious one exceeds.
TIMES_USUAL = 5


def spelling(name: str | Column) -> Column:
    """``name`` in upper case without outer spaces, each run of inner spaces made one."""
    return F.regexp_replace(F.trim(F.upper(name)), " +", " ")


def shortened(text: Column) -> Column:
    """Hashes of ``text`` and of all texts that are left when one or two of its characters are taken out.

    Two texts that differ by up to two edits have one of these in common.
    ``text`` must not be empty.
    """

    def without(s: Column, i: Column) -> Column:
        return F.concat(s.substr(F.lit(1), i - 1), s.substr(i + 1, F.length(text)))

    one = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.struct(without(text, i).alias("s"), i.alias("i")))
    later = lambda e: F.sequence(e["i"], F.greatest(e["i"], F.length(text) - 1))
    two = F.flatten(F.transform(one, lambda e: F.transform(later(e), lambda j: without(e["s"], j))))
    left = F.concat(F.array(text), F.transform(one, lambda e: e["s"]), two)
    return F.array_distinct(F.transform(left, lambda s: F.xxhash64(s)))


def misspelt_facilities_df(reported: DataFrame, register: DataFrame) -> DataFrame:
    """Register entries within :data:`MOST_EDITS` edits of each reported facility that the register lacks.

    Facilities meet where they share a shortened spelling of number and name, which
    all pairs that are near enough do; each pair met is then measured. Facilities
    that merely share a common name or a blank number never meet.
    """
    known = register.select(*FACILITY).distinct()
    missing = reported.groupBy(*FACILITY).agg(F.count(F.lit(1)).alias("N_ROWS")).join(known, FACILITY, "left_anti")
    missing = missing.withColumn("id", F.xxhash64(*FACILITY))
    known = known.select(F.xxhash64(*FACILITY).alias("entry"), F.col("ICP").alias("REGISTER_ICP"), F.col("Nazev_provozovny").alias("REGISTER_PROVOZOVNA"))

    def keyed(rows: DataFrame, who: str, number: str, name: str) -> DataFrame:
        # Each row turns into hundreds, so even a small table is spread over all cores.
        spread = rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, who)
        spelt = spread.select(who, F.concat(number, F.lit("\n"), spelling(name)).alias("spelt"))
        return spelt.select(who, F.explode(shortened(F.col("spelt"))).alias("key"))

    # Spark takes the keys for as few as the rows they come from; unless told to merge, it would send them all to every executor.
    keys = keyed(known, "entry", "REGISTER_ICP", "REGISTER_PROVOZOVNA").hint("merge")
    met = keyed(missing, "id", *FACILITY).join(keys, "key").select("id", "entry").distinct()
    edits = F.levenshtein("ICP", "REGISTER_ICP") + F.levenshtein(spelling("Nazev_provozovny"), spelling("REGISTER_PROVOZOVNA"))
    pairs = met.join(missing, "id").join(known, "entry").withColumn("EDITS", edits)
    return pairs.where(F.col("EDITS") <= MOST_EDITS).select(*FACILITY, "REGISTER_ICP", "REGISTER_PROVOZOVNA", "EDITS", "N_ROWS")


def misstated_units_df(reports: DataFrame) -> DataFrame:
    """Distinct report rows whose amount is far from the typical one of its series.

    A series is one facility's reports of a substance and release type. ``SPREAD``
    is the usual deviation of the substance, so that substances which always vary
    a lot are not suspected.
    """
    factor = F.coalesce(*[F.when(F.col("Jednotka") == unit, kg) for unit, kg in KG_PER_UNIT.items()])
    rows = reports.distinct().withColumn("KG", decimal_comma("Mnozstvi_celkem") * factor).where("KG > 0")
    lengths = rows.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("length")).where(F.col("length") >= SHORTEST_SERIES)
    typical = group_medians(rows, SERIES, "KG", F.floor(F.log10("KG") * 1000), "TYPICAL_KG").join(lengths.drop("length"), SERIES)
    measured = rows.join(typical, SERIES).withColumn("DEVIATION", F.abs(F.log10(F.col("KG") / F.col("TYPICAL_KG"))))
    spread = group_medians(measured, ["Nazev_latky"], "DEVIATION", F.floor(F.col("DEVIATION") * 10_000), "SPREAD")
    far = measured.where(F.col("DEVIATION") >= LEAST_DEVIATION).join(spread, "Nazev_latky").where(F.col("DEVIATION") > TIMES_USUAL * F.col("SPREAD"))
    return far.select(*reports.columns, "KG", "TYPICAL_KG", "DEVIATION", "SPREAD")


# ---------------------------------------------------------------- jobs


def misspelt_facilities(spark: SparkSession, root: str) -> DataFrame:
    """Register entries that facilities missing from the register probably mean."""
    reported = [read_input(spark, root, t).select(*FACILITY) for t in ("emission_releases", "emission_reports")]
    return misspelt_facilities_df(reported[0].union(reported[1]), read_input(spark, root, "emission_facilities"))


def misstated_release_units(spark: SparkSession, root: str) -> DataFrame:
    """Reported releases that were probably stated a thousand times too high or too low."""
    return misstated_units_df(read_input(spark, root, "emission_reports"))
