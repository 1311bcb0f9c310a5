"""Command line: run one job over a folder of raw tables.

    python -m shopworks JOB SOURCE_DIR [--show N] [--out PATH]

JOB is the name of a function in ``shopworks.jobs.*`` (for example
``monthly_revenue`` or ``build_all_marts``); ``python -m shopworks --list``
prints them. The result is shown (``--show``) and optionally written as
Parquet (``--out``).
"""

from __future__ import annotations

import argparse
import importlib
import inspect

MODULES = ["orders", "revenue", "customers", "products", "traffic", "quality", "history",
           "incremental", "weather", "catalog"]


def available_jobs() -> dict:
    jobs = {}
    for m in MODULES:
        mod = importlib.import_module(f"shopworks.jobs.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "source_dir"] \
                    and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def main() -> None:
    parser = argparse.ArgumentParser(prog="python -m shopworks", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("source_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="also write the result as Parquet here")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args()
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            print(f"{name:32s} {((jobs[name].__doc__ or '').strip().splitlines() or [''])[0]}")
        return
    if args.job not in jobs or not args.source_dir:
        parser.error("give a job name from --list and a source folder")
    from shopworks.session import build_session
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.source_dir)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
