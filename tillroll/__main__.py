"""Run one job from the command line.

    python -m tillroll <job> <tables_dir> [--out PATH] [--format parquet|json|csv] [--master local[8]]

Without ``--out`` the first rows are shown.  ``python -m tillroll --list``
prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tillroll.plans import jobs


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tillroll", description="Run one sales analytics job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding invoice_lines.parquet and the other tables")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the cluster's")
    parser.add_argument("--list", action="store_true", help="list the job names and exit")
    args = parser.parse_args(argv)
    names = _job_names()
    if args.list:
        print("\n".join(names))
        return 0
    if args.job not in names or not args.tables_dir:
        parser.error(f"give a job ({', '.join(names)}) and a tables folder")
    from tillroll.session import build_session

    spark = build_session(args.master)
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").format(args.format).option("header", True).save(args.out)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
