"""Run one job from the command line.

    python -m omniwh revenue_by_channel /data/extracts --set start=2025-01-01 --set end=2025-03-31
    python -m omniwh load_warehouse /data/extracts --set warehouse_dir=/data/warehouse
    python -m omniwh fact_orders /data/extracts --out /data/out/fact_orders

Without ``--out`` the first rows are shown; with it the result is written as
Parquet (or CSV with ``--format csv``).
"""

from __future__ import annotations

import argparse
import inspect

from omniwh import jobs
from omniwh.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if inspect.isfunction(f) and f.__module__ == jobs.__name__
                  and not n.startswith("_"))


def _typed(job, params: dict[str, str]) -> dict:
    """Convert NAME=VALUE text to the type of the parameter's default (int, float or text)."""
    signature = inspect.signature(job).parameters
    out = {}
    for name, text in params.items():
        if name not in signature:
            raise SystemExit(f"{job.__name__} has no parameter {name!r}")
        default = signature[name].default
        if text.lower() == "none":
            out[name] = None
        elif isinstance(default, bool):
            out[name] = text.lower() in ("1", "true", "yes")
        elif isinstance(default, (int, float)):
            out[name] = type(default)(text)
        else:
            out[name] = text
    return out


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="omniwh", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("source_dir", help="folder holding <table>.parquet extracts")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter, e.g. start=2025-01-01")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    args = parser.parse_args(argv)
    params = dict(item.split("=", 1) for item in args.set)
    spark = build_session()
    job = getattr(jobs, args.job)
    df = job(spark, args.source_dir, **_typed(job, params))
    if args.out:
        writer = df.write.mode("errorifexists")
        (writer.option("header", "true").csv(args.out) if args.format == "csv"
         else writer.parquet(args.out))
    else:
        df.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
