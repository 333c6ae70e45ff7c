"""CSV exchange files and result tables."""

import os
import tempfile

import pytest

from ecoframe.sources.csv import read_text_csv, write_csv
from ecoframe.sources.tables import create_table, replace_table, table_location


def test_csv_round_trip_keeps_text_exactly(spark):
    # Made-up records with separators, quotes, line breaks and padding.
    rows = [
        ("1", "Dub, letní", ' "quoted" ', "a\nb"),
        ("2", "", "  padded  ", None),
        ("3", "Lípa", "x;y", "ěščřžýáíé"),
    ]
    df = spark.createDataFrame(rows, "kod string, nazev string, note string, extra string")
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "export")
    write_csv(df, out, ["kod", "nazev", "note", "extra"], order_by=["kod"])
    back = read_text_csv(spark, out, df.schema).orderBy("kod").collect()
    # NULL is written as an empty field and read back as ''.
    assert [tuple(r) for r in back] == [tuple("" if v is None else v for v in r) for r in rows]
    with pytest.raises(Exception):
        write_csv(df, out, ["kod"])


def test_replace_and_create_tables(spark):
    t1 = replace_table(spark.range(3), "T_REPLACED")
    assert t1.count() == 3
    assert replace_table(spark.range(5), "T_REPLACED").count() == 5
    assert table_location(spark, "T_REPLACED").startswith(
        (spark.sparkContext.getCheckpointDir() or "").rstrip("/")
    )
    if spark.catalog.tableExists("T_CREATED"):
        spark.sql("DROP TABLE T_CREATED")
    assert create_table(spark.range(2), "T_CREATED").count() == 2
    with pytest.raises(FileExistsError):
        create_table(spark.range(2), "T_CREATED")


def test_typed_csv_infers_columns(spark):
    from ecoframe.sources.csv import read_typed_csv

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = os.path.join(folder, "points.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("Kod,LONGITUDE_KROVAK,LATITUDE_KROVAK,Nazev\n")
        f.write('101,1093518.0,494710.0,"Lípa, u kostela"\n')
        f.write("102,,,Dub\n")
    df = read_typed_csv(spark, path)
    types = dict((fld.name, fld.dataType.simpleString()) for fld in df.schema.fields)
    assert types == {"Kod": "int", "LONGITUDE_KROVAK": "double", "LATITUDE_KROVAK": "double", "Nazev": "string"}
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [(101, 1093518.0, 494710.0, "Lípa, u kostela"), (102, None, None, "Dub")]
