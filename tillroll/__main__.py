"""Run one job from the command line.

    python -m tillroll monthly_business_report /data/retail --show 20
    python -m tillroll rfm_features /data/retail --output /data/out/rfm_features
    python -m tillroll --list

The job reads the tables in ``tables_dir`` and either prints its first rows
or writes its full result as Parquet to ``--output`` (which must not exist).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll import jobs
from tillroll.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder of <table>.parquet inputs")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the full result as Parquet to this new path")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return 0
    if args.job not in found or not args.tables_dir:
        parser.error("give a job name from --list and a tables folder")
    spark = build_session(args.master, app_name=f"tillroll {args.job}")
    result = found[args.job](spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
