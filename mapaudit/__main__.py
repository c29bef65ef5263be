"""Run one job over a folder of tables: `python -m mapaudit JOB FOLDER [--out PATH]`.

Without `--out` the result is printed; with it, the result is written as
Parquet. With `--files`, FOLDER holds the extract files themselves, and `--write-to` names
the new folder for the lines or layer that the job writes. `python -m mapaudit --list` names
the jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from mapaudit.plans import jobs as file_jobs
from mapaudit.plans import runs
from mapaudit.session import build_session
from mapaudit.sources.tables import read_binary_files
from mapaudit.streaming import runs as stream_runs


def available_jobs() -> dict:
    jobs = {}
    for module in (runs, stream_runs):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def run_on_files(spark: SparkSession, job: str, folder: str, write_to: str | None) -> DataFrame:
    """Run a job on the extract files in a folder; ValueError if the job can't do so."""
    run = getattr(file_jobs, job, None)
    parameters = list(inspect.signature(run).parameters) if run else []
    if parameters[:1] != ["files"]:
        raise ValueError(f"{job} reads tables, not extract files")
    target = [name for name in parameters if name.endswith("_path")]
    if write_to and not target:
        raise ValueError(f"{job} writes no lines or layer; use --out for its result")
    return run(read_binary_files(spark, folder), **({target[0]: write_to} if write_to else {}))


def main(argv=None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m mapaudit", description=__doc__)
    parser.add_argument("job", nargs="?", choices=sorted(jobs), metavar="JOB")
    parser.add_argument("folder", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--files", action="store_true", help="FOLDER holds .osm.pbf or .blob files, not tables")
    parser.add_argument("--write-to", help="with --files: new folder for the job's lines or layer")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(jobs)))
        return 0
    if not args.folder:
        parser.error("FOLDER is required")
    if args.write_to and not args.files:
        parser.error("--write-to needs --files")
    spark = build_session(args.master, app_name=f"mapaudit-{args.job}")
    if args.files:
        try:
            result = run_on_files(spark, args.job, args.folder, args.write_to)
        except ValueError as problem:
            parser.error(str(problem))
    else:
        result = jobs[args.job](spark, args.folder)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
