"""Run one question over a folder of tables from the command line.

    python -m canopy --list
    python -m canopy trees_by_species /data/trees --out /data/out/trees_by_species
    python -m canopy late_messages /data/trees --show 20

Without ``--out`` or ``--show`` the result is computed and its row count
printed.  The session comes from ``spark-submit`` settings when launched
that way, or is a local one otherwise.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from canopy import runners


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(runners, inspect.isfunction)
            if fn.__module__ == runners.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m canopy", description=__doc__.split("\n")[0])
    parser.add_argument("query", nargs="?", help="question to run")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, help="print this many rows")
    parser.add_argument("--list", action="store_true", help="list the questions")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        for name, fn in queries.items():
            print(name)
        return 0
    if args.query not in queries or not args.tables:
        parser.error(f"unknown question {args.query!r} or missing tables folder")
    from canopy.session import build_session
    spark = build_session(f"canopy {args.query}")
    result = queries[args.query](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    elif args.show:
        result.show(args.show, truncate=False)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
