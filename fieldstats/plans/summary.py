"""A daily yield summary that new messages keep current."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.functions.means import join_parts, unit_parts, units_rest
from fieldstats.functions.timeparts import utc_date
from fieldstats.operators.cleaning import drop_nulls
from fieldstats.session import fresh_folder
from fieldstats.sources.landing import is_missing
from fieldstats.sources.tables import messages
from fieldstats.sources.topic import decoded_records

KEYS = ("day", S.CROP, S.REGION)
_SUMS = "day date, Crop string, Region string, records long, low long, middle long, high long, rest double, run_no int"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if is_missing(err):
            return spark.createDataFrame([], schema)
        raise


def _put(rows: DataFrame, path: str, *parts: str) -> None:
    """Store what belongs to one run, in place of an earlier try of it."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(path)


def add_messages(topic: DataFrame, folder: str, run_no: int) -> DataFrame:
    """Add the new records of some messages to the summary in ``folder``, and
    return it as it is then (``stored_summary``).

    A record is new unless an earlier run had it, with all fields equal. Known
    records lie by day, so only the days that occur in the new messages are read
    again, and no message is. Each run stores its own records and partial sums;
    a run that failed is repeated under its number and replaces what it left.
    """
    spark = topic.sparkSession
    complete = drop_nulls(decoded_records(topic)).distinct().withColumn("day", utc_date(F.col(S.OBSERVED_AT)))
    draft = f"{fresh_folder(spark, 'new-records')}"
    complete.write.parquet(draft)
    arrived = spark.read.parquet(draft)
    days = [r.day for r in arrived.select("day").distinct().collect()]
    numbered = arrived.withColumn("run_no", F.lit(run_no))
    known = _stored(spark, f"{folder}/records", numbered.schema).where(F.col("day").isin(days) & (F.col("run_no") < run_no))
    fresh = numbered.join(known.drop("run_no"), [*S.MESSAGE_FIELDS, "day"], "left_anti")

    low, middle, high = unit_parts(F.col(S.YIELD))
    sums = {"low": low, "middle": middle, "high": high, "rest": units_rest(F.col(S.YIELD))}
    _put(fresh, f"{folder}/records", "run_no", "day")
    own = _stored(spark, f"{folder}/records", numbered.schema).where(F.col("run_no") == run_no)
    added = own.groupBy(*KEYS).agg(F.count("*").alias("records"), *(F.sum(c).alias(n) for n, c in sums.items()))
    _put(added.withColumn("run_no", F.lit(run_no)), f"{folder}/sums", "run_no")
    return stored_summary(spark, folder, run_no)


def stored_summary(spark: SparkSession, folder: str, run_no: int) -> DataFrame:
    """Records and mean yield per day, crop and region, and how many of the
    records run ``run_no`` added."""
    sums = _stored(spark, f"{folder}/sums", _SUMS)
    total = join_parts(F.sum("low"), F.sum("middle"), F.sum("high")).cast("double") / F.lit(1_000_000.0)
    count = F.sum("records")
    return sums.groupBy(*KEYS).agg(
        count.alias("Records"), ((total + F.sum("rest")) / count).alias("Avg_Yield"),
        F.sum(F.when(F.col("run_no") == run_no, F.col("records")).otherwise(0)).alias("New_Records"),
    )


def summary_refresh(
    spark: SparkSession, data_dir: str, cut: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), folder: str | None = None
) -> DataFrame:
    """The summary after two runs: messages sent before ``cut``, then all others."""
    folder = folder or fresh_folder(spark, "refreshed_summary")
    topic = messages(spark, data_dir)
    add_messages(topic.where(F.col("sent_at") < F.lit(cut)), folder, 1)
    return add_messages(topic.where(F.col("sent_at") >= F.lit(cut)), folder, 2)
