"""Run one job from the command line.

    python -m tally list
    python -m tally <job> <tables_dir> [--out PATH] [--master local[8]] [--param key=value ...]

Without ``--out`` the first rows are printed; with it the result is written as
Parquet to a new folder at PATH.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tally.plans import feed_history, graph, ledger, postings, reporting, service_levels, streams, tables

MODULES = [ledger, reporting, postings, graph, service_levels, tables, streams, feed_history]


def jobs() -> dict:
    """Every public job: a function of (spark, tables_dir, ...) defined in a plans module."""
    out = {}
    for m in MODULES:
        for name, fn in inspect.getmembers(m, inspect.isfunction):
            if fn.__module__ != m.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tally")
    parser.add_argument("job")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--param", action="append", default=[],
                        help="extra job parameter as key=value")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in available or not args.tables_dir:
        parser.error(f"unknown job or missing tables_dir; try 'list' ({len(available)} jobs)")
    from tally.session import get_session
    spark = get_session(master=args.master)
    params = dict(p.split("=", 1) for p in args.param)
    if "limit" in params:
        params["limit"] = int(params["limit"])
    result = available[args.job](spark, args.tables_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
