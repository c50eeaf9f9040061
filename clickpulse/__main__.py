"""Command line: run one job over a folder of input tables.

    python -m clickpulse JOB DATA_DIR [--out PATH] [--show N]

With ``--out`` the result is written there as Parquet (replacing it);
otherwise the first ``--show`` rows are printed.  ``python -m clickpulse
--list`` prints the job names.  Under ``spark-submit`` the cluster's own
settings apply; set ``spark.checkpoint.dir`` to a shared folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from clickpulse import jobs


def job_names() -> list[str]:
    """Jobs of :mod:`clickpulse.jobs`: public functions of (spark, data_dir)."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if not name.startswith("_") and fn.__module__ == jobs.__name__ and params == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m clickpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list job names and exit")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.data_dir:
        parser.error("give a job name from --list and a data folder")
    spark = SparkSession.builder.appName(f"clickpulse-{args.job}").getOrCreate()
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
