"""Declared schemas of the three raw inputs.

Measured cells arrive as text, the way a header CSV is read, so every measure is a string until
a job types it. Keys and load times are typed.
"""

from pyspark.sql import types as T

FUEL_NUMERIC_COLUMNS = (
    "mpg",
    "cylinders",
    "displacement",
    "horsepower",
    "weight",
    "acceleration",
    "model_year",
)

FUEL_RECORDS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in FUEL_NUMERIC_COLUMNS]
    + [
        T.StructField("car_name", T.StringType(), True),
        T.StructField("loaded_at", T.TimestampType(), False),
    ]
)

CAR_SPEC_TEXT_COLUMNS = (
    "make",
    "fuel_type",
    "aspiration",
    "doors",
    "body",
    "drive",
    "cylinders",
    "horsepower",
    "peak_rpm",
    "city_mpg",
    "highway_mpg",
    "price",
)

CAR_SPECS_SCHEMA = T.StructType(
    [T.StructField("spec_id", T.LongType(), False)]
    + [T.StructField(name, T.StringType(), True) for name in CAR_SPEC_TEXT_COLUMNS]
)

POSTS_SCHEMA = T.StructType(
    [
        T.StructField("post_id", T.LongType(), False),
        T.StructField("sentiment", T.StringType(), True),
        T.StructField("post_text", T.StringType(), True),
        T.StructField("author", T.StringType(), False),
        T.StructField("lang", T.StringType(), True),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("posted_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
    ]
)

SCHEMAS = {
    "fuel_records": FUEL_RECORDS_SCHEMA,
    "car_specs": CAR_SPECS_SCHEMA,
    "posts": POSTS_SCHEMA,
}

# Keys and the columns that the jobs compute with; a job also runs on a table whose other columns are null.
JOB_COLUMNS = {
    "fuel_records": ("record_id", *FUEL_NUMERIC_COLUMNS),
    "car_specs": ("spec_id", "doors", "body", "horsepower", "peak_rpm", "city_mpg"),
    "posts": ("post_id", "sentiment", "post_text"),
}
