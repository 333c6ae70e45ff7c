"""Results read from a table stay readable after the table is replaced."""
from ecoframe.sources.tables import replace_table


def test_earlier_version_stays_readable(spark):
    first = replace_table(spark.range(3), "T_VERSIONS")
    replace_table(spark.range(5), "T_VERSIONS")
    assert first.count() == 3
    assert spark.table("T_VERSIONS").count() == 5
