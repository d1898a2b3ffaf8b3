"""Command line: run one job or report over a folder of tables.

    python -m tributary <name> <tables folder> [--as-of YYYY-MM-DD]
        [--run-ts YYYY-MM-DDTHH:MM:SS] [--param NAME=VALUE ...] [--out PATH]
        [--show N] [--master URL]

``--param`` sets any other parameter of the query (``refresh_days=7``,
``k=2``, ``since=2026-06-01T00:00:00``); values are converted by the
parameter's annotated type.

With ``--out`` the result is written there as Parquet; otherwise the first
``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from tributary.plans import dashboards, erasure, feed_reports, gold_reports, jobs, log_reports, sales_reports, schedule, silver_reports
from tributary.session import build_session
from tributary.streaming import bronze as bronze_streams
from tributary.streaming import current_state, gold as gold_streams

MODULES = (
    feed_reports, log_reports, silver_reports, gold_reports, sales_reports, dashboards, erasure, jobs, schedule,
    bronze_streams, current_state, gold_streams,
)


def runnable() -> dict:
    """Every public function of the plan and stream modules taking (spark, tables, ...)."""
    found = {}
    for module in MODULES:
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or function.__module__ != module.__name__:
                continue
            if list(inspect.signature(function).parameters)[:2] == ["spark", "tables"]:
                found[name] = function
    return found


CONVERTERS = {
    "int": int,
    "float": float,
    "dt.date": dt.date.fromisoformat,
    "dt.datetime": dt.datetime.fromisoformat,
    "str": str,
}


def convert(parameter: inspect.Parameter, text: str):
    """Convert command-line text by the parameter's annotation (``int``,
    ``dt.date | None``, ...); unknown annotations keep the text."""
    annotation = str(parameter.annotation).split("|")[0].strip()
    return CONVERTERS.get(annotation, str)(text)


def main(argv: list[str] | None = None) -> None:
    available = runnable()
    parser = argparse.ArgumentParser(prog="python -m tributary", description=__doc__.split("\n")[0])
    parser.add_argument("name", choices=sorted(available))
    parser.add_argument("tables")
    parser.add_argument("--as-of", type=dt.date.fromisoformat)
    parser.add_argument("--run-ts", type=dt.datetime.fromisoformat)
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    args = parser.parse_args(argv)

    function = available[args.name]
    params = inspect.signature(function).parameters
    kwargs = {}
    if args.as_of is not None and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.run_ts is not None and "run_ts" in params:
        kwargs["run_ts"] = args.run_ts
    for item in args.param:
        name, _, text = item.partition("=")
        if name not in params or name in ("spark", "tables"):
            parser.error(f"{args.name} has no parameter {name!r}")
        kwargs[name] = convert(params[name], text)
    spark = build_session(args.master, app=f"tributary-{args.name}")
    result = function(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
