"""Command line: run one job over a table folder.

    python -m salescope list
    python -m salescope run rep_efficiency --tables /data/sales [--out /data/reports/rep_efficiency]
        [--format parquet|csv|show] [--master local[8]]

Without --out the result is shown; with it the result replaces that folder.
"""

from __future__ import annotations

import argparse
import sys

from salescope.plans import cleaning, exports, forecasting, planning, reports, star, streams, warehouse
from salescope.session import build_session
from salescope.sources.files import write_csv, write_parquet

JOB_MODULES = [warehouse, cleaning, reports, star, forecasting, streams, exports, planning]
_SKIP = {"clean_sales_of", "build_star", "default_clean_dir", "raw_lines_sql", "save_star"}


def jobs() -> dict:
    """Every public `(spark, tables_dir)` job of the plan modules, by name."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in vars(module).items():
            if (callable(fn) and not name.startswith("_") and name not in _SKIP
                    and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="salescope", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="folder to write the result to")
    run.add_argument("--format", choices=["parquet", "csv", "show"], default=None)
    run.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name, fn in registry.items():
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see `python -m salescope list`")
    spark = build_session(master=args.master)
    result = registry[args.job](spark, args.tables)
    fmt = args.format or ("parquet" if args.out else "show")
    if fmt == "show" or not args.out:
        result.show(50, truncate=False)
    elif fmt == "csv":
        write_csv(result, args.out)
    else:
        write_parquet(result, args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
