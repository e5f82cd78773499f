"""Command line: run one job over a folder of tables.

    python -m trackpulse list
    python -m trackpulse run trending_leaderboard --tables /data/tables \
        --param as_of="2025-06-20 20:00:30" --output /reports/board --show 20

Jobs are the functions of ``trackpulse.plans``; ``--param`` passes keyword
parameters, converted to the type of the parameter's default: numbers,
comma-separated lists (``phrases=spotify com,new music``), durations in
seconds (``window=1800``); times stay text. With ``--output`` the result is
written as parquet; with ``--show`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys

from pyspark.sql import SparkSession

from trackpulse.config import configure_session
from trackpulse.plans import catalog, feed, leaderboards, links, posts, streams


def jobs() -> dict:
    found = {}
    for module in (leaderboards, posts, links, catalog, feed, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def convert(fn, name: str, text: str):
    """Parse a command-line value by the type of the parameter's default."""
    param = inspect.signature(fn).parameters.get(name)
    if param is None:
        raise SystemExit(f"{fn.__name__} has no parameter {name}")
    default = param.default
    if isinstance(default, bool):
        return text.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(text)
    if isinstance(default, float):
        return float(text)
    if isinstance(default, (tuple, list)):
        return tuple(x.strip() for x in text.split(",") if x.strip())
    if isinstance(default, dt.timedelta):
        return dt.timedelta(seconds=float(text))
    return text


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="trackpulse")
    sub = parser.add_subparsers(dest="cmd", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding {name}.parquet tables")
    run.add_argument("--param", action="append", default=[], help="name=value")
    run.add_argument("--output", help="write the result here as parquet")
    run.add_argument("--show", type=int, default=0, help="print the first N rows")
    args = parser.parse_args(argv)

    available = jobs()
    if args.cmd == "list":
        for name in sorted(available):
            doc = (inspect.getdoc(available[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job}; see 'list'")
    fn = available[args.job]
    params = {k: convert(fn, k, v) for k, v in (p.split("=", 1) for p in args.param)}
    spark = configure_session(SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate())
    result = fn(spark, args.tables, **params)
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
