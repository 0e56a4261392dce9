"""Command line: run one report or job over a folder of standings tables.

    python -m podium list
    python -m podium run NAME DATA_DIR [--out PATH] [--show N] [--master local[8]]

``run`` writes the result as Parquet to ``--out`` when given, otherwise prints
the first ``--show`` rows. Jobs that write tables put them under the folder
named by ``spark.checkpoint.dir`` (pass it with ``--conf``).
"""

from __future__ import annotations

import argparse
import inspect

from podium import jobs
from podium.session import build_session


def available() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    }


def describe(name: str) -> str:
    """First docstring line of the ready-to-run function, or of the operator it calls."""
    import importlib
    import pkgutil

    import podium.operators
    import podium.plans

    own = getattr(jobs, name).__doc__
    if own:
        return own.strip().splitlines()[0]
    for package in (podium.operators, podium.plans):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            fn = getattr(module, name, None)
            if inspect.isfunction(fn) and fn.__doc__:
                return fn.__doc__.strip().splitlines()[0]
    return ""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m podium")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available reports and jobs")
    run = sub.add_parser("run", help="run one report or job")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    run.add_argument("--master")
    run.add_argument("--conf", action="append", default=[], help="key=value Spark setting")
    args = parser.parse_args(argv)

    names = available()
    if args.command == "list":
        for name in sorted(names):
            print(f"{name:38s} {describe(name)}")
        return
    if args.name not in names:
        parser.error(f"unknown report or job {args.name!r}; see 'list'")
    conf = dict(item.partition("=")[::2] for item in args.conf)
    spark = build_session(master=args.master, conf=conf)
    df = names[args.name](spark, args.data_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
