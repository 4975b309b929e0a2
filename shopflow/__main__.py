"""Run one job from the command line.

    python -m shopflow retail.daily_revenue /data/shop --show 20
    python -m shopflow analytics.revenue_by_category /data/shop --output /data/out/by_category

The job is named as ``<module>.<function>`` inside ``shopflow.jobs``; it reads the tables of the
folder and its result is shown or written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from shopflow.session import build_session


def resolve(job: str):
    module_name, _, function_name = job.rpartition(".")
    if not module_name:
        raise SystemExit("name the job as <module>.<function>, e.g. retail.daily_revenue")
    module = importlib.import_module(f"shopflow.jobs.{module_name}")
    function = getattr(module, function_name, None)
    if function is None or function_name.startswith("_"):
        raise SystemExit(f"no job {function_name!r} in shopflow.jobs.{module_name}")
    return function


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shopflow", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="<module>.<function> in shopflow.jobs")
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet (overwrite)")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    parser.add_argument("--shuffle-partitions", type=int)
    args = parser.parse_args(argv)
    job = resolve(args.job)
    spark = build_session(args.master, app_name=f"shopflow {args.job}",
                          shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
