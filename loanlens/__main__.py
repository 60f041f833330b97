"""Run one job from the command line and print (or save) its result.

    python -m loanlens JOB ROOT [--out PATH] [--rows N]

``JOB`` is a job name from :mod:`loanlens.plans` (for example
``cohort_vintage_default_rates``), ``ROOT`` the folder holding the input
Parquet tables. ``--out`` writes the result as Parquet instead of printing.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from loanlens import plans
from loanlens.session import build_session


def available_jobs() -> dict:
    jobs = {}
    for mod in pkgutil.iter_modules(plans.__path__):
        module = importlib.import_module(f"loanlens.plans.{mod.name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and "DataFrame" in str(sig.return_annotation):
                jobs[name] = fn
    return jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="loanlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("root", nargs="?", help="folder with the input tables")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.job == "list":
        for name in sorted(jobs):
            print(name)
        return
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; try 'list'")
    spark = build_session(master=args.master) if args.master else build_session()
    result = jobs[args.job](spark, args.root)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
