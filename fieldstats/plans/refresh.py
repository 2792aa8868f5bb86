"""The daily run: publish new rows, take them in, report, retrain.

Steps run in order; a step that fails is retried once, and a second failure
stops the run with the error. Runs share a folder with the messages, the
table of cleaned records with its stream progress, the reports and the model
quality, so each run takes in only messages that no earlier one has.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstats import schema as S
from fieldstats.operators import cleaning as C
from fieldstats.operators.reports import sql_reports
from fieldstats.plans import model as MJ
from fieldstats.plans.preparation import message_batches
from fieldstats.session import dataset_folder, fresh_folder
from fieldstats.sources.landing import is_missing
from fieldstats.sources.tables import observations
from fieldstats.sources.topic import encode_rows
from fieldstats.streaming import jobs as SJ

Step = tuple[str, Callable[[], DataFrame]]


def run_steps(spark: SparkSession, steps: list[Step], retries: int = 1) -> DataFrame:
    """Run each step (materialising its result), retrying a failure ``retries`` times."""
    log = []
    for name, step in steps:
        for attempt in range(1, retries + 2):
            started = time.time()
            try:
                rows = step().count()
            except Exception as err:
                log.append((name, attempt, "failed", time.time() - started, None, str(err)[:500]))
                if attempt > retries:
                    raise
                continue
            log.append((name, attempt, "ok", time.time() - started, rows, None))
            break
    schema = "step string, attempt int, status string, seconds double, rows long, error string"
    return spark.createDataFrame(log, schema)


def daily_run(spark: SparkSession, rows: DataFrame, folder: str, run_no: int, model_path: str | None = None) -> DataFrame:
    """One run over new observation rows; returns the log of its steps.

    ``folder`` lasts between runs. It gets ``messages``, ``records``,
    ``reports`` and ``quality`` (the last two with the number of their run).
    """
    sink = SJ.StreamRun(f"{folder}/records", f"{folder}/progress")

    def replace_run(result: DataFrame, name: str) -> None:
        """Store what belongs to this run; a repeated step writes over its first try."""
        own = result.withColumn("run_no", F.lit(run_no)).write.mode("overwrite")
        own.option("partitionOverwriteMode", "dynamic").partitionBy("run_no").parquet(f"{folder}/{name}")

    def publish() -> DataFrame:
        replace_run(message_batches(rows), "messages")
        return spark.read.parquet(f"{folder}/messages").where(F.col("run_no") == run_no)

    def ingest() -> DataFrame:
        sent = spark.readStream.schema("batch_no int, value string, run_no int").parquet(f"{folder}/messages")
        return SJ.stream_ingest(spark, folder, topic=sent.select(F.col("value").alias("payload")), run=sink)

    def records() -> DataFrame:
        return spark.read.parquet(sink.sink)

    def saved(result: DataFrame, name: str) -> DataFrame:
        replace_run(result.withColumn("saved_at", F.current_timestamp()), name)
        return result

    def train() -> DataFrame:
        usable = C.flags_to_numeric(records())
        if MJ.training_rows(usable).isEmpty():
            return usable.limit(0)
        return saved(MJ.fit_and_check(usable, model_path or f"{folder}/model"), "quality")

    steps: list[Step] = [
        ("publish", publish),
        ("ingest", ingest),
        ("reports", lambda: saved(sql_reports(records()), "reports")),
        ("train", train),
    ]
    return run_steps(spark, steps)


def unpublished(rows: DataFrame, folder: str) -> DataFrame:
    """Rows that no earlier run in ``folder`` has sent as a message."""
    try:
        sent = rows.sparkSession.read.parquet(f"{folder}/messages").select(F.col("value").alias("_sent"))
    except AnalysisException as err:
        if is_missing(err):
            return rows
        raise
    return rows.withColumn("_message", encode_rows(rows)).join(sent, F.col("_message") == F.col("_sent"), "left_anti").drop("_message")


def daily_refresh(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """A run over the observations that landed since earlier ones for this folder."""
    folder = dataset_folder(spark, data_dir, "daily")
    landed = unpublished(observations(spark, data_dir), folder)
    log = daily_run(spark, landed, folder, int(time.time()), model_path or MJ.model_location(spark, data_dir))
    return log.withColumn("seconds", F.round("seconds", 3))


def successive_daily_runs(
    spark: SparkSession, data_dir: str, cut: dt.datetime = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), folder: str | None = None
) -> DataFrame:
    """Two connected runs: rows observed before ``cut`` or at no known time,
    then all others. One row per run with what it sent, added and learnt."""
    folder = folder or fresh_folder(spark, "daily_runs")
    rows = observations(spark, data_dir)
    late = F.coalesce(F.col(S.OBSERVED_AT) >= F.lit(cut), F.lit(False))
    table, before = [], 0
    for run_no, part in ((1, rows.filter(~late)), (2, rows.filter(late))):
        log = {r.step: r.rows for r in daily_run(spark, part, folder, run_no).collect() if r.status == "ok"}
        r2 = None
        if log["train"]:
            r2 = spark.read.parquet(f"{folder}/quality").filter(F.col("run_no") == run_no).agg(F.max_by("r2", "saved_at")).first()[0]
        table.append((run_no, log["publish"], log["ingest"] - before, log["ingest"], r2))
        before = log["ingest"]
    return spark.createDataFrame(table, "run_no int, published long, added long, table_rows long, r2 double")
