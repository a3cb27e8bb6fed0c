"""Run one job over a data folder from the command line.

    python -m cardwise top_customers_by_spend /data/bank
    python -m cardwise monthly_bill_totals /data/bank --out /data/reports/bill_totals
    python -m cardwise --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from cardwise import jobs
from cardwise.session import build_session

_HELPERS = {"warehouse_for", "raw", "customers", "transactions", "branches", "files_per_partition",
            "stream_buckets", "mart_buckets"}


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_") and name not in _HELPERS)


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m cardwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--out", help="write the result as Parquet here instead of showing it")
    parser.add_argument("--master", default=None, help="Spark master (default: the session's own)")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job from --list and a data folder")
    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
