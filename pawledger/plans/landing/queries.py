"""Predefined reports over ``landing_files``, a table that stores the full contents of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pawledger.sources.csv_files import (
    parse_chunk_records,
    split_stored_files,
    parse_stored_headers,
)
from pawledger.sources.dialects import DIALECTS
from pawledger.sources.registers import read_table
from pawledger.storage import Lakehouse


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landing_files")
