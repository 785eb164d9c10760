"""Command line: run one job over a folder of tables and show or write its result.

    python -m cinerank <job> <folder> [--users ID,ID] [--n N] [--show N] [--write PATH]
    python -m cinerank --list
"""

from __future__ import annotations

import argparse
import inspect

from cinerank.plans import analytics, model, requests, streaming
from cinerank.session import create_session


def jobs() -> dict:
    out = {}
    for module in (analytics, model, requests, streaming):
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                out[name] = fn
    return out


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cinerank", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("folder", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--users", type=lambda text: [int(u) for u in text.split(",")],
                        help="user ids to serve, separated by commas (default: all who asked)")
    parser.add_argument("--n", type=int, help="length of a top-n list")
    parser.add_argument("--model", dest="model_name", help="stored model to use; in-service for the one that the last "
                                                           "retraining put into service")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--write", help="write the result as Parquet to this new path")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name in sorted(table):
            doc = (table[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return
    if not args.folder:
        parser.error("a folder of tables is required")
    options = {name: getattr(args, name) for name in ("users", "n", "model_name") if getattr(args, name) is not None}
    for name in options:
        if name not in inspect.signature(table[args.job]).parameters:
            parser.error(f"{args.job} takes no --{name.removesuffix('_name')}")
    spark = create_session()
    df = table[args.job](spark, args.folder, **options)
    if args.write:
        df.write.parquet(args.write)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
