"""Command line: run one job over a table folder.

    python -m floodready <job> <folder> [--as-of "2026-07-01 00:00:00"] [--show N] [--output PATH]

Without ``--output`` the first rows are printed; with it the result is written as Parquet.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame

from floodready.plans import (analytics, baselines, features, feeds, hindsight, intake, live, model, nearby, outcomes, terrain,
                              wards, zones)
from floodready.session import build_session
from floodready.streaming import changes
from floodready.streaming import jobs as streams

JOBS = {
    name: fn
    for module in (wards, live, analytics, hindsight, baselines, feeds, terrain, features, nearby, zones, model, outcomes, intake,
                   streams, changes)
    for name, fn in vars(module).items()
    if inspect.isfunction(fn) and fn.__module__ == module.__name__
    and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]
    and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="floodready", description="Run one flood-readiness job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("--as-of", dest="as_of", help="reference time, e.g. '2026-07-01 00:00:00'")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)

    spark = build_session()
    fn = JOBS[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    df = fn(spark, args.folder, **kwargs)
    if args.output:
        df.write.mode("overwrite").parquet(args.output)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
