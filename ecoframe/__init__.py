"""ecoframe: Spark DataFrame jobs for environmental open data.

Protected sites and the pressures reported on them, registers of memorial
trees, and industrial air emissions are cleaned, validated, joined and
summarised as lazy DataFrame plans that Catalyst optimises as a whole.

Subpackages:

- ``sources``   input schemas, table readers, CSV and table sinks
- ``functions`` column expressions (text normalisation, number parsing,
                code levels, coordinates, HTML table rows)
- ``operators`` reusable DataFrame -> DataFrame building blocks
- ``plans``     the analysis jobs, one module per subject
- ``streaming`` incremental extraction of crawled pages
"""

__version__ = "0.1.0"
