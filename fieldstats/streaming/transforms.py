"""Stream transformations, shared with batch where the meaning is the same.

The topic arrives as msg_offset, msg_partition, sent_at and payload. Records
are decoded with the declared schema, de-duplicated on all thirteen fields
(state kept for the whole stream; a watermarked variant bounds it), and
cleaned with the same steps the batch jobs use.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.functions.means import rounded_mean
from fieldstats.operators.cleaning import drop_nulls, flags_to_boolean, flags_to_numeric
from fieldstats.operators.model import score
from fieldstats.sources.topic import decoded_records


def distinct_records(topic: DataFrame) -> DataFrame:
    """Each distinct decoded record once (null = null, NaN = NaN)."""
    return decoded_records(topic).dropDuplicates(list(S.MESSAGE_FIELDS))


def distinct_records_within(topic: DataFrame, delay: str = "21 days") -> DataFrame:
    """Distinct records within an event-time watermark on observed_at.

    State for a record is dropped once the watermark passes it, so state
    stays bounded; a copy arriving later than ``delay`` behind the newest
    observation time seen may be emitted again or dropped as late. Records
    without an observation time have no place in event time and are left out.
    """
    records = decoded_records(topic).filter(F.col(S.OBSERVED_AT).isNotNull())
    return records.withWatermark(S.OBSERVED_AT, delay).dropDuplicatesWithinWatermark(
        list(S.MESSAGE_FIELDS)
    )


def cleaned_records(topic: DataFrame) -> DataFrame:
    """Distinct complete records with boolean flags.

    Incomplete records are dropped before the de-duplication state sees
    them; distinctness is still judged on the flag text as sent.
    """
    complete = drop_nulls(decoded_records(topic))
    return flags_to_boolean(complete.dropDuplicates(list(S.MESSAGE_FIELDS)))


def yield_by_crop(cleaned: DataFrame) -> DataFrame:
    """Report 1 kept current: records and rounded mean yield per crop."""
    return cleaned.groupBy(S.CROP).agg(
        F.count("*").alias("Records"), rounded_mean(S.YIELD, 2).alias("Avg_Yield")
    )


def records_by_weather(cleaned: DataFrame) -> DataFrame:
    """Report 9 kept current: records per weather condition."""
    return cleaned.groupBy(S.WEATHER).agg(F.count("*").alias("Total_Records"))


def scored_records(cleaned: DataFrame, model: PipelineModel) -> DataFrame:
    """The model's prediction for each cleaned record (flags as 0/1)."""
    numeric = flags_to_numeric(cleaned)
    return score(model, numeric).select(S.RECORD_ID, S.CROP, S.YIELD, "prediction")


def hearings(topic: DataFrame, days: int = 30) -> DataFrame:
    """When each field was first and last heard in every stretch of ``days``.

    Silences longer than ``days`` lie between stretches, never inside one, so
    these two times are all that has to be kept. They don't depend on the
    order in which messages arrive. Messages without a field count for field null,
    which tells how far the topic has come.
    """
    heard = decoded_records(topic, ("sent_at",), (S.FIELD_ID,))
    stretch = F.floor(F.unix_micros("sent_at") / F.lit(days * 86_400_000_000)).cast("long")
    grouped = heard.groupBy(S.FIELD_ID, stretch.alias("stretch"))
    return grouped.agg(F.min("sent_at").alias("first_heard"), F.max("sent_at").alias("last_heard"))


def silences(heard: DataFrame, days: int = 30) -> DataFrame:
    """Stretches of more than ``days`` in which a field was not heard, from its
    ``hearings``. One that still lasts has no end."""
    now = heard.agg(F.max("last_heard")).scalar()
    following = F.lead("first_heard").over(Window.partitionBy(S.FIELD_ID).orderBy("stretch"))
    gaps = heard.where(F.col(S.FIELD_ID).isNotNull()).select(S.FIELD_ID, F.col("last_heard").alias("silent_from"), following.alias("silent_until"))
    length = F.unix_micros(F.coalesce("silent_until", now)) - F.unix_micros("silent_from")
    return gaps.where(length > days * 86_400_000_000)


def throughput(topic: DataFrame, lateness: str | None = None, seconds: int = 5) -> DataFrame:
    """Messages, messages per second and mean broker delay per time window.

    Windows are ``seconds`` long on sent_at, aligned to the epoch. Every
    message counts; the delay averages sent_at - observed_at over messages
    whose observation time decodes. Without ``lateness`` every message
    counts however late it is read (the state is one small row per window);
    with it, a watermark on broker time lets old windows leave the state
    store, and messages read later than that are dropped.
    """
    delay = (F.unix_micros("sent_at") - F.unix_micros(S.OBSERVED_AT)) / F.lit(1_000_000.0)
    timed = decoded_records(topic, ("sent_at",), (S.OBSERVED_AT,)).select("sent_at", delay.alias("_delay"))
    if lateness:
        timed = timed.withWatermark("sent_at", lateness)
    counted = timed.groupBy(F.window("sent_at", f"{seconds} seconds").alias("w")).agg(
        F.count("*").alias("messages"), F.avg("_delay").alias("mean_delay_s")
    )
    return counted.select(
        F.col("w.start").alias("window_start"),
        "messages",
        (F.col("messages") / F.lit(float(seconds))).alias("msgs_per_sec"),
        "mean_delay_s",
    )
