"""Run one job from the command line.

    python -m lakeline plans.marts.order_summary /data/tables --show 20
    python -m lakeline plans.logs.log_search /data/tables --out /data/out/search

The job is named by its module path under ``lakeline`` and takes
``(spark, root)``. Its result is shown, counted or written as Parquet to a
new folder.
"""

from __future__ import annotations

import argparse
import importlib

from lakeline.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeline", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function> under lakeline, e.g. plans.marts.order_summary")
    parser.add_argument("root", help="folder holding one <table>.parquet per table")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8] (default: from the environment)")
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--out", default=None, help="write the result as Parquet to this new folder (it must not exist)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"lakeline.{module_name}"), function_name)
    spark = build_session(args.master, app_name=f"lakeline {args.job}")
    result = job(spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()
