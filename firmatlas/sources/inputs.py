"""Readers for input tables, each stored in the input folder as a file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmatlas.sources.folders import Location
from firmatlas.sources.schemas import SCHEMAS


def input_location(spark: SparkSession, data_dir: str, table_name: str) -> Location:
    """Return the location of a table in the input folder."""
    return Location(spark, str(data_dir)) / f"{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from older files are null."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        input_location(spark, data_dir, table_name).path
    )


def stream_input(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream an input table with its declared schema. Files added to its folder arrive as new rows."""
    reader = spark.readStream.schema(SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    location = input_location(spark, data_dir, table_name)
    if location.is_file():
        # The file source only accepts folders and globs, so use a glob that matches just this file.
        location = input_location(spark, data_dir, f"{{{table_name}}}")
    return reader.parquet(location.path)


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
