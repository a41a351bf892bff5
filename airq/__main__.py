"""Command line: run one job over a folder of input tables.

    python -m airq <job> <source_dir> [--show N] [--output PATH]

`<job>` is the name of a job function in `airq.plans` (for example
`run_batch_ingest` or `daily_top_cities`).  The result is printed, or written
as Parquet to `--output`.
"""

import argparse
import inspect
import sys

from airq.plans import analytics, incremental, metrics, readings, stations, tables, uploads
from airq.session import build_session

MODULES = (tables, analytics, readings, stations, metrics, uploads, incremental)


def _is_job(module, name: str) -> bool:
    """A job is a public function of the module taking (spark, source_dir)
    and returning a DataFrame."""
    job = getattr(module, name, None)
    if name.startswith("_") or not inspect.isfunction(job) or job.__module__ != module.__name__:
        return False
    signature = inspect.signature(job)
    returns = signature.return_annotation
    return list(signature.parameters)[:2] == ["spark", "source_dir"] and getattr(returns, "__name__", returns) == "DataFrame"


def find_job(name: str):
    """The job function called `name`, or None."""
    for module in MODULES:
        if _is_job(module, name):
            return getattr(module, name)
    return None


def job_names():
    """Names of all jobs, sorted."""
    return sorted({name for module in MODULES for name in dir(module) if _is_job(module, name)})


def main(argv=None) -> int:
    """Run the command line; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m airq", description="Run an airq job.")
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("source_dir", nargs="?", help="folder of input tables (<name>.parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    args = parser.parse_args(argv)
    if args.job == "list":
        print("\n".join(job_names()))
        return 0
    job = find_job(args.job)
    if job is None or not args.source_dir:
        parser.error(f"unknown job {args.job!r} or missing source_dir; use 'list'")
    spark = build_session(f"airq-{args.job}")
    result = job(spark, args.source_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
