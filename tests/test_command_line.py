"""The command line: jobs from header CSV files, and the master of a submitted job."""

from __future__ import annotations

import os
import subprocess

import pyspark
import pytest

import mlbatch
from mlbatch.__main__ import main
from mlbatch.plans import cars, fuel
from mlbatch.sources.tables import read_car_specs, read_fuel_records
from tests.conftest import rows_of


def _write_csv(df, path):
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.repartition(3).write.options(header=True, escape='"', **keep).csv(path)


def test_jobs_give_the_same_report_from_csv(spark, sf0001, tmp_out):
    _write_csv(read_fuel_records(spark, sf0001).drop("loaded_at").withColumnRenamed("record_id", "row no."), f"{tmp_out}/fuel")
    main(["regression", "--csv", f"{tmp_out}/fuel", "--column", "record_id=row no.", "--out", f"{tmp_out}/a"])
    assert rows_of(spark.read.parquet(f"{tmp_out}/a/report")) == rows_of(fuel.fuel_regression_job(spark, sf0001))
    _write_csv(read_car_specs(spark, sf0001), f"{tmp_out}/cars")
    main(["clustering", "--csv", f"{tmp_out}/cars", "--out", f"{tmp_out}/b"])
    found = spark.read.parquet(f"{tmp_out}/b/report").select("cluster", "n_rows", "cost")
    assert rows_of(found, 3) == rows_of(cars.car_clustering_job(spark, sf0001), 3)


def test_submitted_master_is_kept(tmp_out):
    script = f"{tmp_out}/show_master.py"
    with open(script, "w") as file:
        file.write("from mlbatch.session import job_session\nprint('master', job_session('test').sparkContext.master)\n")
    submit = os.path.join(os.path.dirname(pyspark.__file__), "bin", "spark-submit")
    root = os.path.dirname(os.path.dirname(mlbatch.__file__))
    run = subprocess.run(
        [submit, "--master", "local[3]", "--conf", "spark.ui.enabled=false", script],
        env=os.environ | {"PYTHONPATH": root}, capture_output=True, text=True, timeout=120,
    )
    assert "master local[3]" in run.stdout
