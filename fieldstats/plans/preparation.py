"""Cleaning, shaping, sampling and ingest jobs over the landed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.operators import cleaning as C
from fieldstats.operators import sampling as SM
from fieldstats.operators.positions import with_position
from fieldstats.plans.dashboard import processed_location
from fieldstats.session import fresh_folder
from fieldstats.sources import landing as L
from fieldstats.sources import topic as TP
from fieldstats.sources.tables import messages, observations, table_path, upload_lines


def clean_observations(
    spark: SparkSession, data_dir: str, processed_path: str | None = None
) -> DataFrame:
    """Write the processed table (distinct complete rows, boolean flags).

    The table is written to ``processed_path`` (default: the data folder's
    processed location in the shared folder), where the dashboard looks
    first, and the written table is returned.
    """
    target = processed_path or processed_location(spark, data_dir)
    cleaned = C.clean_observations(observations(spark, data_dir))
    # Sorting each output file by time (no extra shuffle) gives Parquet row
    # groups tight min/max statistics, so the dashboard's date filter skips
    # most of them.
    cleaned.sortWithinPartitions(S.OBSERVED_AT).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def preferred_source_scan(
    spark: SparkSession, data_dir: str, processed_path: str | None = None
) -> DataFrame:
    """The processed table when it exists, else the landed observations."""
    candidates = [processed_path or processed_location(spark, data_dir), table_path(data_dir, "observations")]
    return L.preferred_source_scan(spark, candidates)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_duplicates(observations(spark, data_dir))


def drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.drop_nulls(observations(spark, data_dir))


def flags_to_boolean(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    return C.flags_to_boolean(observations(spark, data_dir), strict=strict)


def flags_to_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.flags_to_numeric(observations(spark, data_dir))


def rename_columns(spark: SparkSession, data_dir: str, reverse: bool = False) -> DataFrame:
    return C.rename_columns(observations(spark, data_dir), reverse=reverse)


def downcast_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.downcast_types(observations(spark, data_dir))


def backfill_timestamps(
    spark: SparkSession,
    data_dir: str,
    end: dt.datetime = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc),
) -> DataFrame:
    return C.backfill_timestamps(observations(spark, data_dir), end)


def backfill_columns(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Stand-in humidity, pH and NPK columns where the landed table lacks them.

    Columns that exist are kept as they are, so on a table that has all three
    the job returns its input unchanged.
    """
    return C.backfill_columns(observations(spark, data_dir), seed)


def sample_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    return SM.sample_fraction(observations(spark, data_dir), fraction, seed)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return SM.train_test_split(observations(spark, data_dir), (0.8, 0.2), seed)


def publication_order(df: DataFrame) -> list[str]:
    """record_id, observed_at, then the other columns in table order."""
    first = [S.RECORD_ID, S.OBSERVED_AT]
    return first + [c for c in df.columns if c not in first]


def batched(df: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Number rows in publication order and cut them into batches from 1."""
    positioned, _ = with_position(df, publication_order(df), name="_pos")
    batch = (F.floor(F.col("_pos") / F.lit(batch_size)) + 1).cast("int")
    return positioned.withColumn("batch_no", batch).drop("_pos")


def batch_sizes(df: DataFrame, batch_size: int = 1000) -> DataFrame:
    """Batch number and size of each consecutive batch of ``df``'s rows."""
    out = batched(df, batch_size)
    return out.groupBy("batch_no").agg(F.count("*").alias("rows")).orderBy("batch_no")


def batched_ingest(
    spark: SparkSession,
    data_dir: str,
    batch_size: int = 1000,
    interval: str = "0.5 seconds",
    deliver: bool = True,
) -> DataFrame:
    """Feed landed rows in consecutive batches and report each batch's size.

    With ``deliver`` the rows are published as messages and then delivered
    one batch per trigger, ``interval`` apart, in batch order; the report is
    taken from what was delivered. Without it, the batches are only cut.
    """
    if not deliver:
        return batch_sizes(observations(spark, data_dir), batch_size)
    from fieldstats.streaming.jobs import StreamRun, deliver_batches

    published = fresh_folder(spark, "batched_messages")
    messages_out = publish_observations(spark, data_dir, published, batch_size)
    count = messages_out.agg(F.max("batch_no")).first()[0] or 0
    if count == 0:
        return batch_sizes(observations(spark, data_dir).limit(0), batch_size)
    run = StreamRun.fresh(spark, "batched_ingest")
    got = deliver_batches(spark, published, count, run, interval)
    return got.groupBy(F.col("batch_no").cast("int").alias("batch_no")).agg(
        F.count("*").alias("rows")
    ).orderBy("batch_no")


def message_batches(df: DataFrame, batch_size: int = 1000) -> DataFrame:
    """(batch_no, value): each row as one JSON message."""
    return batched(df, batch_size).select("batch_no", TP.encode_rows(df, df.columns).alias("value"))


def publish_observations(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    batch_size: int = 1000,
    kafka_servers: str | None = None,
    kafka_topic: str = "crop_yield_topic",
) -> DataFrame:
    """Publish every landed row as one keyless JSON message, in batches.

    Offline the messages go to a message folder (Parquet, batch number as a
    column); with ``kafka_servers`` they go to the topic. Returns
    the published (batch_no, value) rows.
    """
    encoded = message_batches(observations(spark, data_dir), batch_size)
    if kafka_servers:
        TP.write_kafka(encoded, kafka_servers, kafka_topic)
        return encoded
    # batch_no stays a column: a folder per 1,000-row batch would not scale.
    # Range partitioning in ``batched`` already keeps each file's batches
    # contiguous, so a reader can replay batches in order by filtering.
    target = folder or fresh_folder(spark, "published_messages")
    encoded.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target).select("batch_no", "value")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uploaded CSV lines parsed with the declared schema."""
    return L.csv_scan(upload_lines(spark, data_dir))


def upload_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per uploaded file: data lines, malformed lines and the malformed share."""
    counts = L.malformed_per_file(csv_scan(spark, data_dir))
    return counts.withColumn(
        "malformed_share", F.round(F.col("malformed_lines") / F.col("lines"), 4)
    ).orderBy("file_name")


def json_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return TP.json_decode(messages(spark, data_dir))


# Expected-result SQL (DuckDB dialect) for the preparation jobs.
_ALL = (
    "record_id, field_id, observed_at, Region, Soil_Type, Crop, Rainfall_mm, "
    "Temperature_Celsius, Fertilizer_Used, Irrigation_Used, Weather_Condition, "
    "Days_to_Harvest, Yield_tons_per_hectare, Humidity_pct, Soil_pH, NPK_Score"
)
_COMPLETE = """
record_id IS NOT NULL AND field_id IS NOT NULL AND observed_at IS NOT NULL
AND Region IS NOT NULL AND Soil_Type IS NOT NULL AND Crop IS NOT NULL
AND Rainfall_mm IS NOT NULL AND NOT isnan(Rainfall_mm)
AND Temperature_Celsius IS NOT NULL AND NOT isnan(Temperature_Celsius)
AND Fertilizer_Used IS NOT NULL AND Irrigation_Used IS NOT NULL
AND Weather_Condition IS NOT NULL AND Days_to_Harvest IS NOT NULL
AND Yield_tons_per_hectare IS NOT NULL AND NOT isnan(Yield_tons_per_hectare)
AND Humidity_pct IS NOT NULL AND NOT isnan(Humidity_pct)
AND Soil_pH IS NOT NULL AND NOT isnan(Soil_pH) AND NPK_Score IS NOT NULL
"""


def _flag_sql(c: str, true_value: str = "true", false_value: str = "false") -> str:
    return (
        f"CASE WHEN upper(trim({c})) = 'TRUE' THEN {true_value} ELSE {false_value} END AS {c}"
    )


def _unit_hash_sql(salt: str) -> str:
    return (
        f"(CAST('0x' || substr(md5('{salt}' || CAST(record_id AS VARCHAR)), 1, 8) AS BIGINT)"
        " / 4294967296.0)"
    )


_WITH_FLAGS = (
    "record_id, field_id, observed_at, Region, Soil_Type, Crop, Rainfall_mm, "
    "Temperature_Celsius, {f}, {i}, Weather_Condition, Days_to_Harvest, "
    "Yield_tons_per_hectare, Humidity_pct, Soil_pH, NPK_Score"
)

CLEAN_OBSERVATIONS_SQL = f"""
SELECT {_WITH_FLAGS.format(f=_flag_sql('Fertilizer_Used'), i=_flag_sql('Irrigation_Used'))}
FROM (SELECT DISTINCT {_ALL} FROM observations WHERE {_COMPLETE})
"""

PREFERRED_SOURCE_SCAN_SQL = f"SELECT {_ALL} FROM observations"

DROP_DUPLICATES_SQL = f"SELECT DISTINCT {_ALL} FROM observations"

DROP_NULLS_SQL = f"SELECT {_ALL} FROM observations WHERE {_COMPLETE}"

FLAGS_TO_BOOLEAN_SQL = f"""
SELECT {_WITH_FLAGS.format(f=_flag_sql('Fertilizer_Used'), i=_flag_sql('Irrigation_Used'))}
FROM observations
"""

FLAGS_TO_NUMERIC_SQL = f"""
SELECT {_WITH_FLAGS.format(f=_flag_sql('Fertilizer_Used', '1.0::DOUBLE', '0.0::DOUBLE'),
                           i=_flag_sql('Irrigation_Used', '1.0::DOUBLE', '0.0::DOUBLE'))}
FROM observations
"""

RENAME_COLUMNS_SQL = """
SELECT record_id, field_id, observed_at, Region, Soil_Type, Crop AS Crop_Type, Rainfall_mm,
       Temperature_Celsius AS Temperature_C, Fertilizer_Used, Irrigation_Used,
       Weather_Condition, Days_to_Harvest, Yield_tons_per_hectare AS Yield_Tons_ha,
       Humidity_pct, Soil_pH, NPK_Score
FROM observations
"""

DOWNCAST_TYPES_SQL = """
SELECT CAST(record_id AS INTEGER) AS record_id, CAST(field_id AS INTEGER) AS field_id,
       observed_at, Region, Soil_Type, Crop, CAST(Rainfall_mm AS FLOAT) AS Rainfall_mm,
       CAST(Temperature_Celsius AS FLOAT) AS Temperature_Celsius, Fertilizer_Used,
       Irrigation_Used, Weather_Condition, Days_to_Harvest,
       CAST(Yield_tons_per_hectare AS FLOAT) AS Yield_tons_per_hectare,
       CAST(Humidity_pct AS FLOAT) AS Humidity_pct, CAST(Soil_pH AS FLOAT) AS Soil_pH, NPK_Score
FROM observations
"""

_ORDER_COLUMNS = ["record_id", "observed_at"] + [
    c for c in _ALL.split(", ") if c not in ("record_id", "observed_at")
]
_PUBLICATION_ORDER = ", ".join(f"{c} ASC NULLS FIRST" for c in _ORDER_COLUMNS)

BACKFILL_TIMESTAMPS_SQL = f"""
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY {_PUBLICATION_ORDER}) - 1 AS p,
         count(*) OVER () AS n
  FROM observations)
SELECT {_ALL},
       TIMESTAMPTZ '2026-01-01 00:00:00+00' - (n - 1 - p) * INTERVAL 1 MINUTE AS Date
FROM numbered
"""

SAMPLE_FRACTION_SQL = f"SELECT {_ALL} FROM observations WHERE {_unit_hash_sql('sample:42:')} < 0.1"

TRAIN_TEST_SPLIT_SQL = f"""
SELECT {_ALL}, CASE WHEN {_unit_hash_sql('split:42:')} < 0.8 THEN 'train' ELSE 'test' END AS split
FROM observations
"""

BATCHED_INGEST_SQL = f"""
WITH numbered AS (SELECT row_number() OVER (ORDER BY {_PUBLICATION_ORDER}) - 1 AS p FROM observations)
SELECT CAST(p // 1000 + 1 AS INTEGER) AS batch_no, count(*) AS rows
FROM numbered GROUP BY 1 ORDER BY 1
"""
