"""The page-parsing UDF runs on Python workers that cannot import this package."""

import os
import subprocess
import sys
import tempfile

SCRIPT = r"""
import sys, tempfile
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from ecoframe.plans.taxa import detail_taxa_df
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp")).getOrCreate())
page = ("<form name='frm_strom_druhy'><table class='table-body'><tbody>"
        "<tr><td>dub</td><td>Quercus</td><td>2</td></tr></tbody></table></form>")
df = spark.createDataFrame([("1", None, page)], "id string, fetched_at timestamp, html string")
print("ROWS", [tuple(r) for r in detail_taxa_df(df).collect()])
spark.stop()
"""


def test_parse_udf_needs_no_package_on_workers():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    cwd = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    out = subprocess.run(
        [sys.executable, "-c", SCRIPT, repo], cwd=cwd, env=env, capture_output=True, text=True, timeout=300
    )
    assert "ROWS [('1', 1, 'dub', 'Quercus', 2)]" in out.stdout, out.stderr[-2000:]
