"""Table sources: declared schemas, Parquet readers and header CSV text files."""

from mlbatch.sources.schemas import CAR_SPECS_SCHEMA, FUEL_RECORDS_SCHEMA, POSTS_SCHEMA
from mlbatch.sources.tables import read_car_specs, read_fuel_records, read_posts, table_path

__all__ = [
    "CAR_SPECS_SCHEMA",
    "FUEL_RECORDS_SCHEMA",
    "POSTS_SCHEMA",
    "read_car_specs",
    "read_fuel_records",
    "read_posts",
    "table_path",
]
