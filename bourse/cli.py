"""Command-line entry for the batch jobs.

Examples (with the package importable, for instance shipped to the cluster with
``--py-files``)::

    python -m bourse.cli ticker-summary --prices hdfs:///exports/prices --output hdfs:///reports/job1
    python -m bourse.cli sector-report --prices ... --listings ... --output ...
    python -m bourse.cli similar-pairs --prices ... --output ... [--year 2017] [--threshold 1.0]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from bourse.plans import jobs


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="bourse")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in ("ticker-summary", "sector-report", "similar-pairs", "similar-pairs-same-months"):
        p = sub.add_parser(name)
        p.add_argument("--prices", required=True, help="folder of CSV price export files")
        p.add_argument("--output", required=True, help="output folder, replaced if present")
        if name == "sector-report":
            p.add_argument("--listings", required=True, help="folder of CSV listing export files")
            p.add_argument("--start-year", type=int, default=2009)
            p.add_argument("--end-year", type=int, default=2018)
        if name.startswith("similar-pairs"):
            p.add_argument("--year", type=int, default=2017)
            p.add_argument("--threshold", type=float, default=1.0)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"bourse-{args.job}").getOrCreate()
    if args.job == "ticker-summary":
        jobs.ticker_summary_csv_job(spark, args.prices, args.output)
    elif args.job == "sector-report":
        jobs.sector_report_csv_job(spark, args.prices, args.listings, args.output, args.start_year, args.end_year)
    elif args.job == "similar-pairs":
        jobs.similar_pairs_csv_job(spark, args.prices, args.output, args.year, args.threshold)
    else:
        jobs.similar_pairs_same_months_csv_job(spark, args.prices, args.output, year=args.year,
                                               threshold=args.threshold)


if __name__ == "__main__":
    main()
