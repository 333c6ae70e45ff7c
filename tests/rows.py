"""Build small input tables from dicts, with the declared input schemas."""

from ecoframe.sources.schemas import SCHEMAS


def table(spark, name, rows):
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)
