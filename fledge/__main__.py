"""Run a job by name: ``python -m fledge run <job> <tables folder> [--out DIR] [--show N]``.

``python -m fledge list`` prints the job names.  Results are written as
Parquet to ``--out`` when given, otherwise the first rows are shown.  Tables
that the job staged for itself are removed at the end.
"""

from __future__ import annotations

import argparse
import inspect

from .plans import jobs
from .session import build_session, recorded_run


def job_names() -> list[str]:
    return sorted(name[:-4] for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if name.endswith("_job") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fledge", description="Run a fledge job over a folder of tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("tables", help="folder holding <table>.parquet files")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return
    spark = build_session(args.master)
    with recorded_run(spark) as staged:
        result = getattr(jobs, f"{args.job}_job")(spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    staged.remove()


if __name__ == "__main__":
    main()
