"""Run one job over a folder of tables from the command line.

    python -m proxylog hit_ratios_by_day /data/proxy
    python -m proxylog daily_overview /data/proxy --out /data/reports/daily_overview

Without ``--out`` the first rows are printed; with it the result is written
as Parquet.  ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect

from proxylog.plans import jobs
from proxylog.session import build_session


def available_jobs() -> dict:
    """Public functions of :mod:`proxylog.plans.jobs` taking (spark, tables_dir)."""
    found = {}
    for name, value in vars(jobs).items():
        if name.startswith("__") or not callable(value) or inspect.isclass(value):
            continue
        params = list(inspect.signature(value).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            found[name] = value
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m proxylog", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, for example hit_ratios_by_day")
    parser.add_argument("tables_dir", nargs="?", help="folder holding access_log.parquet and the other tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available_jobs()
    if args.list or not args.job:
        for name in sorted(found):
            print(name)
        return
    if args.job not in found or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir; see --list")
    spark = build_session(master=args.master)
    result = found[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
