"""Command line: run one of the three jobs over a data folder and write its tables.

    python -m mlbatch regression --data DATA_DIR --out OUT_DIR
    python -m mlbatch clustering --data DATA_DIR --out OUT_DIR
    python -m mlbatch sentiment  --data DATA_DIR --out OUT_DIR

Input may also be header CSV files. Name the columns whose headers differ from the table's:

    python -m mlbatch regression --csv CSV_PATH --column record_id=id --column model_year=year --out OUT_DIR

Files without a key column will do: each of their rows then counts as a record of its own.

On a cluster, zip the package and submit its main module; master and settings (including
``spark.checkpoint.dir``) are those of the submission. Without a master, the job runs locally.

    zip -r mlbatch.zip mlbatch
    spark-submit --py-files mlbatch.zip mlbatch/__main__.py regression --data DATA_DIR --out OUT_DIR
"""

from __future__ import annotations

import argparse

from mlbatch.session import job_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mlbatch")
    parser.add_argument("job", choices=["regression", "clustering", "sentiment"])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--data", help="folder holding fuel_records/car_specs/posts .parquet")
    source.add_argument("--csv", help="header CSV file or folder with the job's table; its rows are kept under OUT/input")
    parser.add_argument("--column", action="append", default=[], metavar="NAME=HEADER", help="the CSV header of a table column")
    parser.add_argument("--out", required=True, help="new folder for the job's output tables")
    args = parser.parse_args(argv)

    spark = job_session(f"mlbatch-{args.job}")

    from mlbatch.plans import cars, fuel, posts
    from mlbatch.sources.csv import import_csv_table

    run, table = {
        "regression": (fuel.run_regression_job, "fuel_records"),
        "clustering": (cars.run_clustering_job, "car_specs"),
        "sentiment": (posts.run_sentiment_job, "posts"),
    }[args.job]
    data = args.data
    if args.csv:
        data = f"{args.out.rstrip('/')}/input"
        import_csv_table(spark, args.csv, table, data, dict(pair.split("=", 1) for pair in args.column))
    run(spark, data, args.out).show(truncate=False)


if __name__ == "__main__":
    main()
