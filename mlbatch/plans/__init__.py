"""Queries and end-to-end jobs over the three raw tables.

Each public function takes ``(spark, data_dir)``, reads the tables it needs from ``data_dir`` and
returns a DataFrame. The ``run_*_job`` functions also write their tables to an output folder.
"""
