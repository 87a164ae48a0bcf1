"""Run one job from the command line.

    python -m playlens --list
    python -m playlens JOB DATA_DIR            # print the first rows
    python -m playlens JOB DATA_DIR OUTPUT     # write the result as Parquet

or, on a cluster, `spark-submit --py-files playlens.zip playlens/__main__.py ...`
with the same arguments.  A job is any public function of the plans modules that takes
(spark, data_dir) and returns a DataFrame.  OUTPUT must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from playlens.plans import (
    catalog,
    classification,
    cleaning,
    discovery,
    evaluation,
    inventory,
    listening,
    recommendation,
    sampling,
    streaming,
)

JOB_MODULES = (cleaning, listening, catalog, inventory, sampling, evaluation, classification, recommendation, discovery, streaming)


def _is_job(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    if len(params) < 2 or [p.name for p in params[:2]] != ["spark", "data_dir"]:
        return False
    if any(p.default is inspect.Parameter.empty for p in params[2:]):
        return False
    return inspect.signature(fn).return_annotation in (DataFrame, "DataFrame")


def jobs() -> dict:
    """Every job of the plans modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and _is_job(fn):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m playlens", description="Run one playlens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--rows", type=int, default=20, help="rows to print when no OUTPUT is given")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; use --list")
    spark = SparkSession.builder.appName(f"playlens {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
