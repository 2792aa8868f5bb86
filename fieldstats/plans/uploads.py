"""Raw CSV uploads merged into the observation table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.session import dataset_folder
from fieldstats.sources.landing import csv_scan
from fieldstats.sources.tables import observations, upload_lines


def merge_uploads(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Add each new uploaded record once and return the added rows.

    A record is new if no observation equals it in all uploaded columns. Under
    ``folder`` this writes ``observations`` (the merged table) and
    ``quarantine`` (file name, line number and text of lines that are malformed
    or have no record id). Without ``folder`` these lie in the data folder's own
    place, where each merge replaces the one before.
    """
    target = folder or dataset_folder(spark, data_dir, "merged_uploads")
    columns = [f.name for f in S.UPLOAD_SCHEMA.fields]
    scanned = csv_scan(upload_lines(spark, data_dir), keep=("line",))
    unusable = F.col("malformed") | F.col(S.RECORD_ID).isNull()
    scanned.filter(unusable).select("file_name", "line_no", "line").write.mode("overwrite").parquet(f"{target}/quarantine")

    present = observations(spark, data_dir)
    added = scanned.filter(~unusable).select(*columns).subtract(present.select(*columns))
    added.write.mode("overwrite").parquet(f"{target}/added")
    added = spark.read.parquet(f"{target}/added")
    present.unionByName(added, allowMissingColumns=True).write.mode("overwrite").parquet(f"{target}/observations")
    return added
