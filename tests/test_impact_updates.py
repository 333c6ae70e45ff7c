"""Counts along the code hierarchy, repeated rows, and refreshing the stored clean impacts."""

import pytest

from ecoframe.operators.quality import changed_rows
from ecoframe.plans import impact_updates
from rows import table


def test_refresh_of_a_stored_table(spark):
    spark.sql("DROP TABLE IF EXISTS refresh_test")
    columns = "code string, area decimal(10,2)"
    old = spark.createDataFrame([("A", None), ("A", None), ("B", None), (None, None), ("C", None)], columns)
    new = spark.createDataFrame([("A", None), (None, None), ("C", None), ("C", None), ("D", None)], columns)
    impact_updates.replace_table(old, "refresh_test")
    before = spark.table("refresh_test")
    changes = impact_updates.refresh_stored("refresh_test", new)
    assert sorted(tuple(r) for r in changes.collect()) == [("A", None, 2, 1), ("B", None, 1, 0), ("C", None, 1, 2), ("D", None, 0, 1)]
    assert changed_rows(spark.table("refresh_test"), new).isEmpty()
    assert before.count() == 5  # the version before stays readable
    assert impact_updates.refresh_stored("refresh_test", new).isEmpty()
