"""Command line: ``python -m tripkit layers --source IN --target OUT``.

Runs the layered ride-log job over the delivered CSV files of a folder and
stores raw, silver and gold layers under the target folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from tripkit.plans.layered import run_from_csv


def main(argv=None) -> None:
    """Parse the command line and run the requested job."""
    parser = argparse.ArgumentParser(prog="tripkit")
    sub = parser.add_subparsers(dest="command", required=True)
    layers = sub.add_parser("layers", help="CSV deliveries -> raw, silver and gold Parquet layers")
    layers.add_argument("--source", required=True, help="folder of delivered *.csv files")
    layers.add_argument("--target", required=True, help="folder receiving raw/, silver/ and gold/")
    layers.add_argument("--sep", default=";", help="field separator (default ';')")
    layers.add_argument("--ref-column", default="DATA_INICIO", help="time column giving the reference date")
    layers.add_argument("--partition-column", default="DT_REFE", help="name of the reference-date column")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("tripkit-layers").getOrCreate()
    gold = run_from_csv(spark, args.source, args.target, args.sep, args.ref_column, args.partition_column)
    print(f"gold rows: {gold.count()}")


if __name__ == "__main__":
    main()
