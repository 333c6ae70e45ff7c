"""Run one job from the command line.

    spark-submit --py-files ecoframe.zip ecoframe/cli.py JOB ROOT [--out FOLDER] [--show N]
    python -m ecoframe.cli top_pressured_sites /data/natura --show 10

``ROOT`` is the folder holding the ``<table>.parquet`` inputs. With
``--out`` the result is written as Parquet into a new folder (the command
fails if it exists); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ecoframe.plans import coverage, emissions, impacts, overlay, pressure, release_checks, sites, taxa, tree_places, trees
from ecoframe.streaming import taxa_stream

MODULES = (sites, impacts, pressure, overlay, coverage, emissions, release_checks, trees, tree_places, taxa, taxa_stream)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job, by name: a function of ``(spark, root)`` that returns a DataFrame."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "root"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments, run the job and write or show its result."""
    available = jobs()
    parser = argparse.ArgumentParser(prog="ecoframe", description="Run one ecoframe job.")
    parser.add_argument("job", choices=sorted(available))
    parser.add_argument("root", help="folder holding the input tables")
    parser.add_argument("--out", help="new folder to write the result to, as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"ecoframe-{args.job}").getOrCreate()
    result = available[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
