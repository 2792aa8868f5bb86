"""Preparation of a text corpus in stages.

Each stage takes the documents that the one before kept, and a folder with the
tables ``labels`` and ``benchmark``. All stages but the last return documents
with all their columns; the last adds their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldstats.llm import decontamination, pieces, simhash, toxicity
from fieldstats.llm.queries import labelled_documents
from fieldstats.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    model = toxicity.train(labelled_documents(spark, sf_dir))
    scored = toxicity.score(docs.withColumnRenamed("score", "_own_score"), model, keep_text=True)
    return scored.where("score < 0.5").drop("score").withColumnRenamed("_own_score", "score").select(*(f"`{c}`" for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth stands in benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the pieces that encode their texts."""
    return pieces.encode(docs, pieces.default_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = fresh_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
