"""Run one job from the command line.

    spark-submit --py-files zonecast.zip --conf spark.checkpoint.dir=hdfs:///shared/zonecast \\
        zonecast/__main__.py zone_imbalance_cells hdfs:///trips/2025q1 --out hdfs:///reports/cells

or ``python -m zonecast JOB DATA_DIR [--out PATH] [--show N]``.  With ``--out``
the result is written as Parquet (replacing earlier output); otherwise the
first rows are printed.  ``python -m zonecast --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from zonecast.plans import cells, features, fleet, modelling, scenarios, streams, upserts, weather

_MODULES = (cells, features, weather, scenarios, modelling, upserts, streams)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job: the public functions of the plan modules that take
    (spark, data_dir) and return a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            params = list(signature.parameters)
            returns = signature.return_annotation in (DataFrame, "DataFrame")
            if params[:2] == ["spark", "data_dir"] and returns and fn.__doc__:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="zonecast", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        for name, fn in registry.items():
            print(f"{name}: {fn.__doc__.strip().splitlines()[0]}")
        return 0
    if not args.job or not args.data_dir:
        parser.error("give a job and a data folder, or --list")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    spark = SparkSession.builder.appName(f"zonecast {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
