"""Explicit schemas of the raw inputs.

The exports deliver almost everything as text, including numbers with
decimal commas, so the schemas keep them as strings; the jobs parse what
they need. Declaring the schemas avoids inference and pins the columns a
job may rely on.
"""

from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


NATURA_SITES = StructType(
    _text(
        "COUNTRY_CODE", "SITECODE", "SITENAME", "SITETYPE", "DATE_COMPILATION",
        "DATE_UPDATE", "DATE_SPA", "SPA_LEGAL_REFERENCE", "DATE_PROP_SCI",
        "DATE_CONF_SCI", "DATE_SAC", "SAC_LEGAL_REFERENCE", "EXPLANATIONS",
        "AREAHA", "LENGTHKM", "MARINE_AREA_PERCENTAGE", "DOCUMENTATION",
        "QUALITY", "DESIGNATION", "OTHERCHARACT", "LATITUDE", "LONGITUDE",
        "INSPIRE_ID",
    )
)

COUNTRY_AREAS = StructType(
    _text("DATAFLOW", "LAST_UPDATE", "freq", "landuse", "unit", "geo", "TIME_PERIOD")
    + [StructField("OBS_VALUE", DoubleType(), True)]
    + _text("OBS_FLAG")
)

IMPACT_CODES = StructType(
    _text(
        "code", "code_EDIT", "description_use_for_reporting", "description_corrected",
        "level1_code", "level1_description_use_for_reporting",
        "level1_description_corrected",
    )
)

SITE_IMPACTS = StructType(
    _text(
        "SITECODE", "IMPACTCODE", "DESCRIPTION", "INTENSITY", "POLLUTIONCODE",
        "OCCURRENCE", "IMPACT_TYPE",
    )
)

SITE_OVERLAYS = StructType(
    _text("dataset", "SITECODE", "NAZEV")
    + [StructField("ROZL", DoubleType(), True)]
    + _text("layer")
    + [StructField("AREA_IMPACT", DoubleType(), True)]
)

TREE_REGISTER_COLUMNS = (
    "Kod", "Stary_kod", "Typ_objektu", "Nazev", "Datum_vyhlaseni",
    "Datum_zruseni_vyrazeni", "Ochranne_pasmo_Typ", "Ochranne_pasmo_Popis",
    "Pocet_vyhlaseny", "Pocet_skutecny", "Poznamka", "Souradnice",
    "Zpusob_urceni_souradnic", "Puvod_souradnic", "Kraj", "Okres",
    "Obec_s_rozsirenou_pusobnosti", "Organ_ochrany_prirody",
    "Dat_ucinnosti_nejnovejsiho_vyhl_predpisu",
    "Dat_vydani_nejnovejsiho_vyhl_predpisu", "Ostatni_informace",
)
TREE_REGISTER = StructType(_text(*TREE_REGISTER_COLUMNS))

TREE_LISTING_PAGES = StructType(
    [
        StructField("page_id", LongType(), True),
        StructField("page_offset", IntegerType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("html", StringType(), True),
    ]
)

TREE_DETAIL_PAGES = StructType(
    [
        StructField("id", StringType(), True),
        StructField("fetched_at", TimestampType(), True),
        StructField("html", StringType(), True),
    ]
)

MUNICIPALITY_TREES = StructType(
    _text("STROMY_KEY", "OBEC_S_ROZSIRENOU_PUSOBNOSTI", "OBEC", "OKRES", "KRAJ")
)

MUNICIPALITY_GPS = StructType(_text("GPS_KEY", "LAT_OBEC", "LONG_OBEC"))

EMISSION_FACILITIES = StructType(
    _text("ICP", "Nazev_provozovny", "jtskX", "jtskY", "wgs84X", "wgs84Y")
)

EMISSION_RELEASES = StructType(
    _text(
        "ICP", "Nazev_provozovny", "Rok", "Nazev_typu_uniku", "Nazev_latky",
        "Mnozstvi_celkem", "Jednotka",
    )
)

SITE_BOUNDARIES = (
    StructType()
    .add("ring_id", "long").add("dataset", "string").add("SITECODE", "string").add("NAZEV", "string")
    .add("ROZL", "double").add("part_no", "integer").add("hole", "boolean")
    .add("points", ArrayType(StructType().add("x", "double").add("y", "double")))
)

SOURCE_ZONES = (
    StructType().add("ICP", "string").add("Nazev_provozovny", "string").add("layer", "string").add("radius_m", "double")
)

SCHEMAS: dict[str, StructType] = {
    "natura_sites": NATURA_SITES,
    "country_areas": COUNTRY_AREAS,
    "impact_codes": IMPACT_CODES,
    "site_impacts": SITE_IMPACTS,
    "site_overlays": SITE_OVERLAYS,
    "tree_register": TREE_REGISTER,
    "tree_listing_pages": TREE_LISTING_PAGES,
    "tree_detail_pages": TREE_DETAIL_PAGES,
    "municipality_trees": MUNICIPALITY_TREES,
    "municipality_gps": MUNICIPALITY_GPS,
    "emission_facilities": EMISSION_FACILITIES,
    "emission_releases": EMISSION_RELEASES,
    "emission_reports": EMISSION_RELEASES,
    "site_boundaries": SITE_BOUNDARIES,
    "source_zones": SOURCE_ZONES,
}
