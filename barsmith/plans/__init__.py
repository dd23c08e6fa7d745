"""Ready-made jobs: each takes a SparkSession and the folder holding the input tables.

A job reads the tables it needs with :func:`table` and returns a DataFrame;
nothing is collected to the driver.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))
