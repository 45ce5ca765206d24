"""Run one job from the command line.

    spark-submit -m cardmart JOB DATA_DIR [--out PATH] [--show N] [--param NAME=VALUE ...]
    python -m cardmart JOB DATA_DIR ...

The job's rows are written as Parquet to ``--out`` (a new path) or shown. ``--param``
passes keyword parameters to lookups, for example ``--param zip_code=01000``.
"""

from __future__ import annotations

import argparse
import sys

from cardmart.plans import analysis, jobs, mart, streams
from cardmart.session import build_session

MODULES = (jobs, streams, analysis, mart)


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
            return fn
    raise SystemExit(f"unknown job {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cardmart", description="Run one card-mart job.")
    parser.add_argument("job")
    parser.add_argument("data_dir")
    parser.add_argument("--out", help="write the rows as Parquet to this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--param", action="append", default=[], help="NAME=VALUE keyword parameter")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    spark = build_session()
    df = find_job(args.job)(spark, args.data_dir, **params)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
