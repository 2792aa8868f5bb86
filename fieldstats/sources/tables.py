"""Named tables in a data folder, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldstats import schema as S


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed observation table, columns in declared order."""
    df = read_table(spark, data_dir, "observations")
    return df.select(*[f.name for f in S.OBSERVATION_SCHEMA.fields])


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "requests")


def weather_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "weather_readings")


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def upload_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "upload_lines")
