"""Run one job on a folder of tables and write its result as Parquet.

    python -m tidemark load.incremental_fact_load_job /data/tables /data/out

The job is named as ``<module>.<function>`` under ``tidemark.plans``.
Without an output folder the result's row count is printed instead.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidemark", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job as <module>.<function>, e.g. load.incremental_fact_load_job")
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"tidemark.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tidemark {args.job}").getOrCreate()
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        print(result.count())


if __name__ == "__main__":
    main()
