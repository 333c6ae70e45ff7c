"""Input schemas, table readers and sinks."""

from ecoframe.sources.schemas import SCHEMAS
from ecoframe.sources.tables import (
    create_table,
    read_input,
    replace_table,
    table_location,
    work_dir,
)
from ecoframe.sources.csv import read_text_csv, read_typed_csv, write_csv

__all__ = [
    "SCHEMAS",
    "create_table",
    "read_input",
    "read_text_csv",
    "read_typed_csv",
    "replace_table",
    "table_location",
    "work_dir",
    "write_csv",
]
