"""Command line: ``python -m featurecast <command> ...``.

Commands:

* ``smooth-exports --input PATH --output PATH [--alpha 0.5] [--format lines|text]
  [--output-format parquet|csv]``
  runs the main job: parse monthly CSV exports (a Parquet line table, or a
  folder of raw export files with ``--format text``), smooth every series and
  write ``file_name, line_no, timestamp, smoothed_value``.
* ``job NAME --data-dir DIR --output PATH`` runs any job of
  ``featurecast.plans`` (for example ``readings.readings_latest_level``) on
  the tables in DIR and writes its result as Parquet.

The session comes from ``spark-submit`` settings; ``spark.checkpoint.dir``
must name a folder shared by all executors.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from featurecast.plans.monthly import run_monthly_smoothing


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="featurecast")
    commands = parser.add_subparsers(dest="command", required=True)
    smooth = commands.add_parser("smooth-exports", help="smooth monthly export series")
    smooth.add_argument("--input", required=True)
    smooth.add_argument("--output", required=True)
    smooth.add_argument("--alpha", type=float, default=0.5)
    smooth.add_argument("--format", choices=["lines", "text"], default="lines")
    smooth.add_argument("--output-format", choices=["parquet", "csv"], default="parquet")
    job = commands.add_parser("job", help="run a job of featurecast.plans")
    job.add_argument("name", help="module.function, e.g. readings.readings_latest_level")
    job.add_argument("--data-dir", required=True)
    job.add_argument("--output", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("featurecast").getOrCreate()
    if args.command == "smooth-exports":
        run_monthly_smoothing(spark, args.input, args.output, args.alpha, args.format,
                              args.output_format)
    else:
        module_name, _, function_name = args.name.rpartition(".")
        module = importlib.import_module(f"featurecast.plans.{module_name}")
        getattr(module, function_name)(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
