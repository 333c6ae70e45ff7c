"""Each job compared with its reference SQL run by DuckDB on the same tables."""

import os

import pytest

from compare import assert_same, duck_connection
from ecoframe.plans import emissions, pressure


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_pressure_index_tables(spark, sf):
    """The index jobs create their tables once, with the sums that plain Python gives; a second create fails."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    for name in ("TLAK_EVL", "TLAK_PTACI_OBLASTI"):
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {name}")
    weights = {"VELKE": 3, "STREDNI": 2, "MALE": 1}
    rows = spark.read.parquet(f"{root}/site_overlays.parquet").collect()
    for job, dataset in ((pressure.pressure_index_habitats, "EVL"), (pressure.pressure_index_birds, "PO")):
        want = {}
        for r in rows:
            if r["dataset"] == dataset:
                sums = want.setdefault((r["SITECODE"], r["NAZEV"], r["ROZL"]), [])
                weight = next((w for size, w in weights.items() if size in (r["layer"] or "")), 1)
                if r["AREA_IMPACT"] is not None:
                    sums.append(weight * r["AREA_IMPACT"])
        got = {(r["SITECODE"], r["NAZEV"], r["ROZL"]): r["VAHA_AREA"] for r in job(spark, root).collect()}
        assert got == {k: pytest.approx(sum(v)) if v else None for k, v in want.items()}
    with pytest.raises(FileExistsError):
        pressure.pressure_index_habitats(spark, root)


def _ordered_keys(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_air_releases_by_year(spark, sf):
    root = os.path.join(os.environ["TEST_DATA_DIR"], sf)
    assert_same(emissions.air_releases_by_year(spark, root), duck_connection(root), emissions.AIR_RELEASES_BY_YEAR_SQL)
