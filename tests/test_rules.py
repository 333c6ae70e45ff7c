"""Cleaning, parsing and weighting rules on small made-up rows."""

from decimal import Decimal

import pytest
from ecoframe.operators.reshape import zip_explode
from ecoframe.plans import emissions, pressure, sites, trees
from rows import table

CODE_LIST = [
    {"code": " a01 ", "description_use_for_reporting": "Cultivation", "level1_code": "A"},
    {"code": "J02.09.", "description_use_for_reporting": "Something  doubled", "level1_code": "J"},
    {"code": "XE", "description_use_for_reporting": "Outside", "level1_code": "XE"},
    {"code": "Q01", "description_use_for_reporting": "Odd category", "level1_code": "Q"},
]


def test_country_areas_and_sites_clean(spark):
    areas = table(spark, "country_areas", [
        {"geo": "EL:Greece", "landuse": "TOTAL:Total area", "OBS_VALUE": 131957.0, "TIME_PERIOD": "2023"},
        {"geo": "EL:Greece", "landuse": "L0008:Land area - total", "OBS_VALUE": 130647.0, "TIME_PERIOD": "2023"},
        {"geo": "CZ", "landuse": "TOTAL:Total area", "OBS_VALUE": 78871.0, "TIME_PERIOD": "2023"},
        {"geo": "CZ:Czechia", "landuse": "total:total area", "OBS_VALUE": 1.0, "TIME_PERIOD": "2023"},
    ])
    total = sites.country_areas_total_df(areas).collect()
    assert {(r["ZEME_ZKRATKA_PRAC"], r["COUNTRY_NAME"], r["COUNTRY_CODE_INC"]) for r in total} == {
        ("EL", "GREECE", "GR"), ("CZ", "", "CZ"),
    }
    site_rows = table(spark, "natura_sites", [
        {"COUNTRY_CODE": "gr", "SITECODE": "gr0000001", "MARINE_AREA_PERCENTAGE": ""},
        {"COUNTRY_CODE": "GR", "SITECODE": "GR0000002", "MARINE_AREA_PERCENTAGE": None},
        {"COUNTRY_CODE": "UK", "SITECODE": "UK0000001", "MARINE_AREA_PERCENTAGE": "12.5"},
    ])
    rows = {r["SITE_CODE"]: r for r in sites.sites_clean_df(site_rows, areas).collect()}
    assert rows["GR0000001"]["SITE_MARINE_PER_0"] == "0"
    assert rows["GR0000001"]["COUNTRY_AREA_EXC_FRESH_KM2"] == 130647.0
    assert rows["GR0000002"]["SITE_MARINE_PER_0"] is None
    uk = rows["UK0000001"]
    assert uk["COUNTRY_CODE_INC"] is None and uk["COUNTRY_AREA_INC_FRESH_KM2"] is None
    assert uk["SITE_MARINE_PER_0"] == "12.5"


def test_register_footer_and_first_point(spark):
    reg = table(spark, "tree_register", [
        {"Kod": "COUNT:", "Souradnice": "{X:1,00, Y:2,00}"},
        {"Kod": " 101 ", "Souradnice": "{X:1093518,00, Y:494710,00} {X:1093505,00, Y:494705,00}", "Datum_vyhlaseni": "  "},
        {"Kod": "102", "Souradnice": "{X:, Y:} {X:1,00, Y:2,00}", "Datum_vyhlaseni": None},
        {"Kod": "103", "Souradnice": "{X:10, Y:20}", "Datum_vyhlaseni": " 1.2.1990"},
        {"Kod": "104", "Souradnice": ""},
        {"Kod": None, "Souradnice": None},
    ])
    rows = {r["Kod"]: r for r in trees.trees_sjtsk_df(reg).collect()}
    assert set(rows) == {"101", "102", "103", "104", None}
    assert (rows["101"]["LONGITUDE_KROVAK"], rows["101"]["LATITUDE_KROVAK"]) == (1093518.0, 494710.0)
    for k in ("102", "103", "104", None):
        assert rows[k]["LONGITUDE_KROVAK"] is None and rows[k]["LATITUDE_KROVAK"] is None
    assert rows["101"]["DATUM_VYHLASENI_EDIT"] == "NEZNÁMÉ"
    assert rows["102"]["DATUM_VYHLASENI_EDIT"] is None
    assert rows["103"]["DATUM_VYHLASENI_EDIT"] == "1.2.1990"


def test_zip_explode_pairs_by_position(spark):
    df = spark.createDataFrame(
        [(1, "a; b", "x; y", "1; 2"), (2, "a; b", "x", "1; 2"), (3, None, "x", "1"), (4, "", "", "")],
        "k int, c string, l string, n string",
    )
    out = sorted(tuple(r) for r in zip_explode(df, ["c", "l", "n"], ";", ["C", "L", "N"]).select("k", "C", "L", "N").collect())
    assert out == [(1, "a", "x", "1"), (1, "b", "y", "2"), (2, "a", "x", "1"), (4, "", "", "")]


def test_pressure_index_weights_and_zero_area(spark):
    ov = table(spark, "site_overlays", [
        {"dataset": "EVL", "SITECODE": "S1", "NAZEV": "One", "ROZL": 100.0, "layer": "ZDROJE_VELKE_buffer5km", "AREA_IMPACT": 10.0},
        {"dataset": "EVL", "SITECODE": "S1", "NAZEV": "One", "ROZL": 100.0, "layer": "ZDROJE_STREDNI_buffer2km", "AREA_IMPACT": 5.0},
        {"dataset": "EVL", "SITECODE": "S1", "NAZEV": "One", "ROZL": 100.0, "layer": "ZDROJE_MALE_buffer1km", "AREA_IMPACT": 2.0},
        {"dataset": "EVL", "SITECODE": "S1", "NAZEV": "One", "ROZL": 100.0, "layer": None, "AREA_IMPACT": 1.0},
        {"dataset": "EVL", "SITECODE": "S1", "NAZEV": "One", "ROZL": 100.0, "layer": "ZDROJE_MALE_buffer1km", "AREA_IMPACT": None},
        {"dataset": "EVL", "SITECODE": "S2", "NAZEV": "Two", "ROZL": 0.0, "layer": "ZDROJE_MALE_buffer1km", "AREA_IMPACT": 3.0},
        {"dataset": "EVL", "SITECODE": "S3", "NAZEV": "Three", "ROZL": 5.0, "layer": "ZDROJE_MALE_buffer1km", "AREA_IMPACT": None},
        {"dataset": "PO", "SITECODE": "S1", "NAZEV": "One", "ROZL": 100.0, "layer": "ZDROJE_VELKE_buffer5km", "AREA_IMPACT": 99.0},
    ])
    rows = {r["SITECODE"]: r for r in pressure.pressure_index(ov, "EVL").collect()}
    assert rows["S1"]["VAHA_AREA"] == pytest.approx(43.0)
    assert rows["S1"]["TLAK_INDEX"] == pytest.approx(0.43)
    assert rows["S2"]["VAHA_AREA"] == pytest.approx(3.0) and rows["S2"]["TLAK_INDEX"] is None
    assert rows["S3"]["VAHA_AREA"] is None and rows["S3"]["TLAK_INDEX"] is None


def _air(name, amount, substance="Benzen", icp="1", kind="Úniky do ovzduší"):
    return {"ICP": icp, "Nazev_provozovny": name, "Rok": "2020", "Nazev_typu_uniku": kind,
            "Nazev_latky": substance, "Mnozstvi_celkem": amount, "Jednotka": "kg/rok"}


def test_air_emissions_sums_multiplies_and_keeps_unlisted(spark):
    rel = table(spark, "emission_releases", [
        _air("A", "1,5"), _air("A", "2,5"), _air("A", ""),
        _air("B", "1,5", icp="2"), _air("B", "2,5", icp="2"),
        _air("C", "7", substance="Unlisted thing", icp="3"),
        _air("A", "100", kind="Úniky do vody"),
    ])
    fac = table(spark, "emission_facilities", [
        {"ICP": "1", "Nazev_provozovny": "A", "jtskX": "-600000,5", "jtskY": "-1000000,0", "wgs84X": "15,1", "wgs84Y": "50,1"},
        {"ICP": "2", "Nazev_provozovny": "B", "jtskX": "-600000,0", "jtskY": "", "wgs84X": "15,0", "wgs84Y": "50,0"},
        {"ICP": "2", "Nazev_provozovny": "B", "jtskX": "-600001,0", "jtskY": "", "wgs84X": "15,2", "wgs84Y": "50,0"},
    ])
    rows = {r["ICP"]: r for r in emissions.air_emissions_df(rel, fac).collect()}
    assert rows["1"]["BENZEN"] == pytest.approx(4.0) and rows["1"]["CELKEM_MNOZSTVI"] == pytest.approx(4.0)
    assert rows["1"]["JTSK_X_PROVOZOVNA"] == pytest.approx(-600000.5)
    assert rows["2"]["BENZEN"] == pytest.approx(8.0)
    assert rows["2"]["WGS84_X_PROVOZOVNA"] == pytest.approx(15.2) and rows["2"]["JTSK_Y_PROVOZOVNA"] is None
    c = rows["3"]
    assert all(c[col] is None for col in emissions.SUBSTANCE_COLUMNS)
    assert c["CELKEM_MNOZSTVI"] == 0.0 and c["JTSK_X_PROVOZOVNA"] is None
    assert len(rows) == 3


def test_integer_and_ratio_helpers(spark):
    from ecoframe.functions.numbers import decimal_comma, parse_int, safe_ratio

    df = spark.createDataFrame([("12", "1,5", 1.0, 0.0), (" 3", "", 2.0, 4.0), ("cca 5", None, None, 1.0), ("-7", "x", 1.0, None)],
                               "i string, d string, a double, b double")
    got = df.select(parse_int("i", 0), decimal_comma("d"), safe_ratio("a", "b")).collect()
    assert [tuple(r) for r in got] == [(12, 1.5, None), (0, None, 0.5), (0, None, None), (-7, None, None)]


def test_protected_area_share_rules(spark):
    site_rows = table(spark, "natura_sites", [
        {"SITECODE": " gr0000001", "AREAHA": "1000"},
        {"SITECODE": "GR0000001", "AREAHA": "1500.5"},   # same site listed again: largest area counts
        {"SITECODE": "GR0000002", "AREAHA": "-99"},      # negative: ignored, site still counted
        {"SITECODE": "GR0000003", "AREAHA": "12,5"},     # decimal comma: not a plain number
        {"SITECODE": "   ", "AREAHA": "50"},             # blank code: ignored
        {"SITECODE": "CZ0000001", "AREAHA": "200"},
        {"SITECODE": "UK0000001", "AREAHA": "300"},
    ])
    areas = table(spark, "country_areas", [
        {"geo": "EL:Greece", "landuse": "TOTAL:Total area", "OBS_VALUE": 100.0, "TIME_PERIOD": "2022"},
        {"geo": "EL:Greece", "landuse": "TOTAL:Total area", "OBS_VALUE": 200.0, "TIME_PERIOD": "2023"},
        {"geo": "CZ:Czechia", "landuse": "TOTAL:Total area", "OBS_VALUE": 0.0, "TIME_PERIOD": "2023"},
    ])
    rows = {r["COUNTRY_CODE"]: r for r in sites.protected_area_share_df(site_rows, areas).collect()}
    assert set(rows) == {"GR", "CZ", "UK"}
    gr = rows["GR"]
    assert gr["N_SITES"] == 3 and gr["SITES_AREA_KM2"] == pytest.approx(15.005)
    assert gr["COUNTRY_AREA_KM2"] == 200.0 and gr["SHARE_PCT"] == pytest.approx(7.5025)
    assert rows["CZ"]["SHARE_PCT"] is None and rows["CZ"]["SITES_AREA_KM2"] == pytest.approx(2.0)
    assert rows["UK"]["COUNTRY_AREA_KM2"] is None and rows["UK"]["SHARE_PCT"] is None
