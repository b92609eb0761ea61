"""Reading named input tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """``{base_dir}/{name}.parquet`` as a DataFrame; projections and filters push into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def stream_path(base_dir: str, name: str) -> str:
    """The table as a file-stream source path.

    The file stream source wants a folder or a glob; a one-character class turns the table's path
    into a glob that matches exactly that file or folder.
    """
    path = table_path(base_dir, name)
    return f"{path[:-1]}[{path[-1]}]"
