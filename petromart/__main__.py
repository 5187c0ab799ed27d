"""Run a job from the command line.

    python -m petromart list
    python -m petromart run JOB TABLES_FOLDER [--out FOLDER] [--show N] [--master URL]

``run`` executes the job over the tables in TABLES_FOLDER and either writes
the result as Parquet to --out or prints its first --show rows.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from petromart.jobs import analytics, loading, quality, reporting, steps, streams

JOB_MODULES = (loading, reporting, analytics, quality, steps, streams)


def available_jobs() -> dict:
    """Every public job function: defined in a jobs module and taking (spark, folder)."""
    jobs = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="petromart")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master URL (default: from the environment)")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'python -m petromart list'", file=sys.stderr)
        return 2
    from petromart.session import build_session

    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
