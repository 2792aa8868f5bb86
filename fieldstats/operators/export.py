"""Export dashboard rows as a headed UTF-8 CSV named by the export date.

The dashboard's export is a download of the filtered rows, so by default it
is one file: the rows are read and filtered in parallel, written by one task, and the part file is renamed
(a metadata operation on the file system, no data through the driver). For
large exports ``single_file=False`` keeps Spark's parallel part files in a
folder with the same name.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Text options that round-trip every stored value: no trimming, ISO-8601
# timestamps with microseconds and an explicit UTC offset.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def export_name(export_date: dt.date, prefix: str = "crop_yield_export") -> str:
    return f"{prefix}_{export_date.isoformat()}.csv"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_csv_export(
    df: DataFrame,
    folder: str,
    export_date: dt.date,
    single_file: bool = True,
) -> str:
    """Write ``df`` under ``folder`` and return the export's path."""
    spark = df.sparkSession
    target = f"{folder.rstrip('/')}/{export_name(export_date)}"
    if not single_file:
        df.write.options(**CSV_OPTIONS).mode("errorifexists").csv(target)
        return target
    staging = f"{folder.rstrip('/')}/_staging_{uuid.uuid4().hex}"
    df.repartition(1).write.options(**CSV_OPTIONS).mode("errorifexists").csv(staging)
    fs, staging_path = _fs(spark, staging)
    parts = [s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    _, target_path = _fs(spark, target)
    if not fs.rename(parts[0], target_path):
        raise RuntimeError(f"could not move the export to {target}")
    fs.delete(staging_path, True)
    return target


# Reading: an unquoted empty field is null, a quoted "" is the empty string
# (the writer quotes empty strings); the null marker is a character that
# never occurs in the data.
READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0000", "multiLine": "true"}


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an export back with its schema."""
    return spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
