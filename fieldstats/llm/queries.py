"""The operators applied to a folder of tables.

Each function takes a session and a folder that holds ``documents``,
``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet, and covers
all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldstats.llm import (
    decontamination, hard_negatives, language_model, licenses, neighbours, pieces, ranked_search, repeated_spans, sharding, simhash, toxicity, url_filter, warc,
)
from fieldstats.session import fresh_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _id_remainder(divisor: int) -> Column:
    """A lasting, even split of documents by their ids."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % divisor


def labelled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents to learn toxicity from; a fifth of all labels is held out."""
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").where(_id_remainder(5) != 0)
    return toxicity.draw_labelled(_table(spark, folder, "documents").select("doc_id", "text"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, and whether its label was held out."""
    model = toxicity.train(labelled_documents(spark, folder))
    docs = _table(spark, folder, "documents").select("doc_id", "text", (_id_remainder(5) == 0).alias("held_out"))
    return toxicity.score(docs, model).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    found = decontamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, and by which rule."""
    judged = url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of equal counts that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("digest")
    )
    placed = sharding.balanced_shards(docs, F.col("digest"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document under a model of nine tenths of them."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = _id_remainder(10) == 0
    model = language_model.train(docs.where(~held_out))
    scored = language_model.score(docs.withColumn("held_out", held_out), model)
    return scored.withColumn("train_tokens", F.lit(model.train_tokens).cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the first document of its group."""
    marked = simhash.add_fingerprint(_table(spark, folder, "documents").select("doc_id", "text")).checkpoint()
    groups = simhash.fingerprint_groups(marked).select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and put together again from them."""
    archives = fresh_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    found = warc.captures(warc.read_records(spark, archives, with_block=False))
    page = lambda text: F.nullif(text, F.lit("")).cast("long")
    return found.select(
        page(F.regexp_extract(F.col("metadata.block").cast("string"), r"page: (-?\d*)", 1)).alias("page_id"),
        F.col("response.payload_bytes"), F.col("response.payload_digest"), F.col("response.type").alias("record_type"),
        page(F.regexp_extract(F.coalesce("response.refers_to", F.lit("")), r"(-?\d+)$", 1)).alias("refers_to"),
    )


def document_pieces(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Each document as pieces of a vocabulary, and whether they restore it."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    encoded = pieces.encode(docs, vocabulary or pieces.default_vocabulary(), keep_text=False)
    return encoded.select("doc_id", F.coalesce(F.size("piece_ids"), F.lit(0)).alias("n_pieces"), "piece_ids", "restored")


def hard_negatives_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth vector; every seventh row is given the
    next label first, as a stand-in for noisy labels."""
    relabelled = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = hard_negatives.whole_vectors(_table(spark, folder, "embeddings").withColumn("label", relabelled))
    return hard_negatives.mine_hard_negatives(vectors, F.col("id") % 100 == 0)


def documents_for_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    index = ranked_search.build_index(_table(spark, folder, "documents"))
    return ranked_search.search(_table(spark, folder, "benchmark"), index)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document an earlier one already has, and a digest of the rest."""
    found = repeated_spans.remove_repeats(_table(spark, folder, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
