"""Command line: run one job over a data directory.

    python -m ludex score_market /data/market --show 20
    python -m ludex tag_stats /data/market --out /data/reports/tag_stats
    python -m ludex ranking_page /data/market --set indie_only=true --set tags=RPG
    python -m ludex --list
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from dataclasses import fields, is_dataclass, replace

from pyspark.sql import SparkSession

from ludex.plans import (dashboard, history, hygiene, ingest, market, refresh, reports, scoring,
                         snapshots)
from ludex.streaming import ccu, refresh as refresh_stream, surges

_MODULES = (scoring, reports, market, snapshots, ingest, hygiene, refresh, history, dashboard, ccu,
            refresh_stream, surges)


def jobs() -> dict:
    """Public jobs taking ``(spark, data_dir, ...)``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def job_arguments(job, settings: list[str]) -> dict:
    """Keyword arguments of ``job`` from ``name=value`` texts.

    A name is a parameter of the job or a field of its filter or configuration.
    Values are JSON; anything else is taken as text.
    """
    params = dict(list(inspect.signature(job).parameters.items())[2:])
    groups = {name: p.default for name, p in params.items() if is_dataclass(p.default)}
    found = {}
    for setting in settings:
        name, _, text = setting.partition("=")
        try:
            value = json.loads(text)
        except ValueError:
            value = text
        group = next((g for g, default in groups.items()
                      if name in {f.name for f in fields(default)}), None)
        if group:
            if isinstance(getattr(groups[group], name), tuple):
                value = tuple(value) if isinstance(value, list) else (value,)
            found[group] = groups[group] = replace(groups[group], **{name: value})
        elif name in params and name not in groups:
            found[name] = value
        else:
            raise ValueError(f"{job.__name__} has no setting {name!r}")
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ludex", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of <table>.parquet files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this new path")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="set a parameter, filter or weight of the job; may be repeated")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        for name in sorted(available):
            doc = (available[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if not args.job or not args.data_dir or args.job not in available:
        parser.print_usage(sys.stderr)
        print("unknown or missing job; use --list", file=sys.stderr)
        return 2
    try:
        chosen = job_arguments(available[args.job], args.set)
    except ValueError as error:
        print(error, file=sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"ludex-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir, **chosen)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0
