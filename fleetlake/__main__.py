"""Command line: ``python -m fleetlake <query> <tables folder> [--out DIR] [--show N]``."""

from __future__ import annotations

import argparse
import inspect

from fleetlake.catalog import job, names
from fleetlake.session import build_session


def main() -> None:
    p = argparse.ArgumentParser(prog="fleetlake")
    p.add_argument("query", choices=names())
    p.add_argument("root", help="folder holding <table>.parquet files")
    p.add_argument("--out", help="output folder for jobs that write tables")
    p.add_argument("--master", default=None)
    p.add_argument("--show", type=int, default=20)
    a = p.parse_args()
    spark = build_session(a.master)
    fn = job(a.query)
    kwargs = {"out": a.out} if a.out and "out" in inspect.signature(fn).parameters else {}
    fn(spark, a.root, **kwargs).show(a.show, truncate=False)


if __name__ == "__main__":
    main()
