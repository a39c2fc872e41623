"""Command line: run an ingest, publish the views, or run any job and store its rows.

    python -m formshred ingest --base /data/forms --warehouse /lake/forms
    python -m formshred publish --warehouse /lake/forms
    python -m formshred run va_incident --base /lake/forms --output /lake/reports/va_incident
    python -m formshred list

Jobs read their tables from ``--base`` (``{base}/{name}.parquet``). ``run``
writes the job's rows as Parquet to ``--output``, replacing what was there,
or shows the first rows when no output is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formshred.plans import arrivals, catalog, changes, completeness, documents, hierarchy, incidents, ingest
from formshred.plans import profiling, reporting, validation
from formshred.session import build_session

_MODULES = (ingest, reporting, validation, profiling, documents, incidents, arrivals, hierarchy, catalog, changes, completeness)


def _is_job(func) -> bool:
    """A job takes (spark, base), every other parameter has a default, and it returns rows."""
    if not inspect.isfunction(func):
        return False
    sig = inspect.signature(func)
    params = list(sig.parameters.values())
    return (
        [p.name for p in params[:2]] == ["spark", "base"]
        and all(p.default is not inspect.Parameter.empty for p in params[2:])
        and sig.return_annotation in ("DataFrame", DataFrame)
    )


# Jobs that take (spark, base) and return rows, by name.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: func
    for module in _MODULES
    for name, func in vars(module).items()
    if not name.startswith("_") and getattr(func, "__module__", "") == module.__name__ and _is_job(func)
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m formshred", description=__doc__.splitlines()[0])
    parser.add_argument("--master", default=None, help="Spark master (default: the environment's)")
    sub = parser.add_subparsers(dest="command", required=True)

    p_ingest = sub.add_parser("ingest", help="shred both payload tables under one run and append")
    p_ingest.add_argument("--base", required=True, help="folder holding forms_va and forms_vc")
    p_ingest.add_argument("--warehouse", required=True, help="folder of the shredded tables")
    p_ingest.add_argument("--run-id", default=None)
    p_ingest.add_argument("--encoding", default="plain", choices=["plain", "base64", "escaped"])

    p_publish = sub.add_parser("publish", help="publish the validation and reporting views")
    p_publish.add_argument("--warehouse", required=True)

    p_run = sub.add_parser("run", help="run one job and store or show its rows")
    p_run.add_argument("job", choices=sorted(JOBS))
    p_run.add_argument("--base", required=True)
    p_run.add_argument("--output", default=None, help="Parquet folder to replace with the rows")

    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:30s} {doc[0] if doc else ''}")
        return 0

    spark = build_session(master=args.master)
    if args.command == "ingest":
        ingest.ingest_source_tables(
            spark, args.base, args.warehouse, args.run_id, encoding=args.encoding
        ).show(truncate=False)
    elif args.command == "publish":
        catalog.publish_views(spark, args.warehouse).show(truncate=False)
    else:
        rows = JOBS[args.job](spark, args.base)
        if args.output:
            rows.write.mode("overwrite").parquet(args.output)
        else:
            rows.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
