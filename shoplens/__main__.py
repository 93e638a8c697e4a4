"""Run one shoplens job from the command line.

    python -m shoplens user_daily_activity --root /data/shop --as-of 2025-11-30
    python -m shoplens top_popular_products --root /data/shop --show 10
    python -m shoplens --list

Every ``<name>_job`` function of :mod:`shoplens.plans.jobs`,
:mod:`shoplens.plans.model_jobs` and :mod:`shoplens.plans.streams` is a job.
The result is written to ``--output`` as Parquet, or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens.plans import jobs, model_jobs, streams
from shoplens.session import build_session


def available_jobs() -> dict:
    """Job name -> function of (spark, root, ...)."""
    found = {}
    for module in (jobs, streams, model_jobs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--root", help="folder holding <table>.parquet")
    parser.add_argument("--as-of", help="snapshot date YYYY-MM-DD for jobs that take one")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(registry.items()):
            print(f"{name:40s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return
    if args.job not in registry or not args.root:
        parser.error("give a job from --list and --root")
    fn = registry[args.job]
    kwargs = {}
    if args.as_of and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = args.as_of
    spark = build_session(f"shoplens-{args.job}", master=args.master)
    result = fn(spark, args.root, **kwargs)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
