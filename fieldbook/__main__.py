"""Run one job from the command line.

    python -m fieldbook list
    python -m fieldbook run weather_month_stats /data/raw --param month=7 --show 20
    python -m fieldbook run calls_by_month /data/raw --param year=2017 --out /data/answers/by_month

``run`` builds a session (master and settings come from ``spark-submit`` or
the environment), calls the job with the data folder and the given
parameters, then either shows rows or writes the result as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import json

from fieldbook.plans import calls, candy, climate, flights, publish, trips, weather

PREFIXES = ("catalog_", "weather_", "calls_", "flights_", "airports_", "candy_", "trips_")


def jobs() -> dict:
    """Every job function of the plan modules, by name."""
    found = {}
    for module in (weather, climate, calls, flights, candy, trips, publish):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and name.startswith(PREFIXES):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "tables_dir"]:
                    found[name] = fn
    return found


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fieldbook")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--param", action="append", default=[], help="name=value (JSON values allowed)")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--out", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0]}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    params = dict(p.split("=", 1) for p in args.param)
    from fieldbook.session import build_session

    spark = build_session(app_name=f"fieldbook-{args.job}")
    result = registry[args.job](spark, args.tables_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
