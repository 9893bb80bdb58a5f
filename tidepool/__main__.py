"""Run one batch report and write its result as Parquet.

    python -m tidepool reviews.review_body_word_frequency /data/tables /data/out/body_words

The report is ``<module>.<function>`` of ``tidepool.plans``; it reads the tables of the given
folder and its result is written to the output folder (which must not exist yet).
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidepool", description="Run a tidepool report over a folder of tables.")
    parser.add_argument("report", help="report as <module>.<function> of tidepool.plans, e.g. corpus.word_frequency")
    parser.add_argument("tables_dir", help="folder holding one <name>.parquet per table")
    parser.add_argument("output", help="folder to write the result to, as Parquet")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.report.rpartition(".")
    if not module_name:
        parser.error("report must be <module>.<function>")
    report = getattr(importlib.import_module(f"tidepool.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tidepool {args.report}").getOrCreate()
    report(spark, args.tables_dir).write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
