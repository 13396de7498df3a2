"""Run one job over a delivery folder from the command line.

    python -m platewise JOB DATA_DIR [--output PATH] [--show N] [--master URL]
    python -m platewise --list

Without ``--output`` the first rows of the result are printed; with it the
result is written there as Parquet, replacing an earlier result.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from platewise.plans import clusters, jobs, reports
from platewise.session import build_session
from platewise.streaming import listings_stream


def available_jobs() -> dict:
    """Every public ``(spark, data_dir)`` job of the plan modules, by name."""
    found = {}
    for module in (reports, jobs, clusters, listings_stream):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            signature = inspect.signature(fn)
            returns = signature.return_annotation
            if list(signature.parameters)[:2] == ["spark", "data_dir"] and returns in ("DataFrame", DataFrame):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = available_jobs()
    if argv is None:
        import sys

        argv = sys.argv[1:]
    if argv[:1] == ["--list"]:
        for name in sorted(registry):
            summary = ((registry[name].__doc__ or "").strip().splitlines() or [""])[0]
            print(f"{name:34s} {summary}")
        return
    parser = argparse.ArgumentParser(prog="python -m platewise", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(registry))
    parser.add_argument("data_dir")
    parser.add_argument("--output")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=8)
    args = parser.parse_args(argv)
    existing = SparkSession.getActiveSession()
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = registry[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if existing is None:
        spark.stop()


if __name__ == "__main__":
    main()
