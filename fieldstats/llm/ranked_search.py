"""Ranked search for words in a corpus.

``build_index`` reads the documents once. Each task turns its documents into
shards: inverted lists of words, with a summary of the greatest share that a
word can add to a score. For the corpus's commonest words a shard also holds,
for every pair, the greatest joint share of a document that has both.

``search`` ranks documents for many queries at once. In a shard, a query's
words are taken from the weightiest down. Once the words that remain cannot
lift a new document among the best any more, only documents already found are
completed. What remains is bounded by the stored maxima; common words are
bounded in pairs, which is tighter than the sum of their own maxima, because
two words seldom have their best document in common.

A word's weight is ``floor(1000 * ln((2N + 2) / (2 df + 1)))``, and it adds
``weight * ((10^9 tf) div (1000 tf + 8 m))`` to a document's score, with
``m = 10 + (90 n N) div L``: N documents have words at all, L words in all, and
n words are in this document. Scores are whole numbers, so ranks do not depend
on the order of additions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from fieldstats.llm.batches import text_slices, utf8_texts
from fieldstats.llm.shared_files import load_table, save_table, stored_batches
from fieldstats.session import fresh_folder

#: Bytes of text in a shard; a longer text is a shard of its own.
SHARD_BYTES = 32 << 20
#: The commonest words, whose pairs are stored.
PAIRED_WORDS = 64
#: Queries that a task ranks at once.
QUERIES_AT_ONCE = 1_024
#: What Spark reads of the inverted lists.
WORD_COUNTS = "word binary, df long"

# Letters, digits and everything beyond ASCII make words; A-Z are lower-cased.
_TO_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def words_of(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """All words of some texts, and for each the place of its text among them."""
    split = pc.split_pattern(pa.array([text.translate(_TO_WORDS) for text in utf8_texts(texts)], pa.binary()), b" ")
    words = split.flatten()
    real = pc.greater(pc.binary_length(words), 0)  # spaces in a row have nothing between them
    return words.filter(real), pc.list_parent_indices(split).filter(real)


@dataclass(frozen=True)
class Index:
    """An index in the shared folder, and the figures that weights need."""

    folder: str
    documents: int  # with at least one word
    words: int  # in all of them, with repeats
    paired: tuple[tuple[bytes, int], ...]  # the commonest words and their weights


def build_index(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shard_bytes: int = SHARD_BYTES) -> Index:
    """Index all words of all documents, in shards of about ``shard_bytes`` of text.

    A null text has no words; a null id is an id like any other, and rows with
    equal ids are documents of their own.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "word-index")
    spark.createDataFrame([], WORD_COUNTS).write.parquet(f"{folder}/lists")  # there even without documents
    run = lambda batches: _write_shards(batches, folder, shard_bytes)
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    named.mapInArrow(run, "shard string, documents long, words long").write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    totals = shards.agg(F.sum("documents"), F.sum("words"), F.count("*")).first()
    common = _commonest(_word_counts(spark, folder), totals[0] or 0, totals[2])
    index = Index(folder, totals[0] or 0, totals[1] or 0, tuple((bytes(r.word), int(_weight(r.df, totals[0]))) for r in common))
    _summarise(shards.select("shard"), index)
    return index


def _word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How many documents of each shard have a word, from the stored lists.

    A task that was repeated may have left shards that do not count; the table
    ``shards`` names those that do.
    """
    shards = spark.read.parquet(f"{folder}/shards").select(F.concat("shard", F.lit(".parquet")).alias("file"))
    stored = spark.read.schema(WORD_COUNTS).parquet(f"{folder}/lists").select("word", "df", F.col("_metadata.file_name").alias("file"))
    return stored.join(F.broadcast(shards), "file", "left_semi").select("word", "df")


def _commonest(counted: DataFrame, documents: int, shards: int) -> list[Row]:
    """The ``PAIRED_WORDS`` commonest words, without adding up the rare ones.

    Counts from some of the shards show how common a word must be at least. In
    one shard or more, it then has an even share of that or a greater one. Where
    that share is only a few documents, it rules out too little, and all words
    are added up.
    """
    top = lambda rows: rows.groupBy("word").agg(F.sum("df").alias("df")).orderBy(F.desc("df"), "word").limit(PAIRED_WORDS).collect()
    frequent = top(counted.where(F.col("df") * shards >= documents / 50))
    if len(frequent) < PAIRED_WORDS or frequent[-1].df < 50 * shards:
        return top(counted)
    likely = counted.where(F.col("df") * shards >= frequent[-1].df).select("word").distinct()
    return top(counted.join(F.broadcast(likely), "word", "left_semi"))


def _write_shards(batches: Iterator[pa.RecordBatch], folder: str, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        for part in text_slices(batch, "text", max(1, shard_bytes // 4)):
            held.append(part)
            size += part.column("text").nbytes
            if size >= shard_bytes:
                yield _write_shard(held, folder)
                held, size = [], 0
    if held:
        yield _write_shard(held, folder)


def _write_shard(parts: list[pa.RecordBatch], folder: str) -> pa.RecordBatch:
    """Store the inverted lists of some documents and return the shard's totals."""
    found, lengths = [], []
    for part in parts:
        words, text = words_of(part.column("text"))
        lengths.append(np.bincount(text, minlength=part.num_rows))
        found.append(words.dictionary_encode())
    lengths = np.concatenate(lengths)
    numbered = pa.chunked_array(found).unify_dictionaries()
    names, numbers = numbered.chunk(0).dictionary, np.concatenate([part.indices for part in numbered.chunks])
    order = pc.sort_indices(names).to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    doc = np.repeat(np.arange(len(lengths)), lengths)
    key, tf = np.unique(place[numbers] * len(lengths) + doc, return_counts=True)
    word, doc = np.divmod(key, len(lengths))
    starts = np.searchsorted(word, np.arange(len(order) + 1)).astype(np.int32)
    shard = uuid.uuid4().hex
    lists = [pa.ListArray.from_arrays(pa.array(starts), pa.array(values.astype(np.int32))) for values in (doc, tf)]
    names = names.take(pa.array(order))
    save_table(f"{folder}/lists", shard, pa.table([names, np.diff(starts).astype(np.int64), *lists], ["word", "df", "docs", "tf"]))
    ids = pa.concat_arrays([p.column("id") for p in parts])
    save_table(f"{folder}/documents", shard, pa.table([ids, pa.array(lengths)], ["id", "length"]))
    totals = [pa.array([shard]), pa.array([np.count_nonzero(lengths)]), pa.array([lengths.sum()])]
    return pa.RecordBatch.from_arrays(totals, ["shard", "documents", "words"])


def _weight(df: np.ndarray | int, documents: int) -> np.ndarray:
    return np.floor(1000 * np.log((2 * documents + 2) / (2 * np.asarray(df, float) + 1))).astype(np.int64)


def _shares(tf: np.ndarray, length: np.ndarray, index: Index) -> np.ndarray:
    """What a word of weight one adds to the scores of documents."""
    m = 10 + 90 * length * index.documents // index.words
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


def _summarise(shards: DataFrame, index: Index) -> None:
    """Store each word's greatest share in every shard, and the joint ones of pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.column("shard").to_pylist():
                yield _summary(shard, index)

    spread = shards.repartition(max(1, shards.count()))
    spread.mapInArrow(run, "shard string, most array<long>, pairs array<long>").write.parquet(f"{index.folder}/maxima")


def _summary(shard: str, index: Index) -> pa.RecordBatch:
    lists = _Lists(shard, index)
    shares = _shares(lists.tf, lists.lengths[lists.docs], index) if len(lists.tf) else lists.tf
    most = np.maximum.reduceat(shares, lists.starts[:-1]) if len(shares) else shares
    added = np.zeros((len(index.paired), len(lists.lengths)), np.int64)
    for row, (place, (_, weight)) in enumerate(zip(lists.find(pa.array([w for w, _ in index.paired], pa.binary())), index.paired)):
        if place >= 0:
            at = slice(lists.starts[place], lists.starts[place + 1])
            added[row, lists.docs[at]] = weight * shares[at]
    pairs = [np.where((added > 0) & (one > 0), added + one, 0).max(1, initial=0) for one in added]
    joint = np.array(pairs, np.int64).ravel()
    columns = [pa.array([shard]), pa.array([most], pa.list_(pa.int64())), pa.array([joint], pa.list_(pa.int64()))]
    return pa.RecordBatch.from_arrays(columns, ["shard", "most", "pairs"])


class _Lists:
    """The inverted lists of one shard."""

    def __init__(self, shard: str, index: Index):
        table = load_table(f"{index.folder}/lists", shard, ["word", "docs", "tf"]).combine_chunks()
        one = lambda name: pa.concat_arrays(table.column(name).chunks or [pa.array([], table.schema.field(name).type)])
        self.words = one("word")
        self.starts = one("docs").offsets.to_numpy()
        self.docs, self.tf = one("docs").flatten().to_numpy(), one("tf").flatten().to_numpy().astype(np.int64)
        documents = load_table(f"{index.folder}/documents", shard)
        self.ids, self.lengths = documents.column("id").combine_chunks(), documents.column("length").to_numpy()

    def find(self, words: pa.Array) -> np.ndarray:
        """Places of words in the lists; -1 for absent ones."""
        return pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()


def search(queries: DataFrame, index: Index, limit: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(query id, rank, doc_id, score) of each query's ``limit`` best documents.

    Only scores above zero count, and equal ones go by the smaller id (null
    last). A query's words count once each. Rows that share a query id are one
    query with the words of all its rows.
    """
    spark = queries.sparkSession
    counted = _word_counts(spark, index.folder)

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, text = words_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("query").take(text), words], ["query", "word"])

    named = queries.select(F.col(id_col).alias("query"), F.col(text_col).alias("text"))
    kind = named.schema["query"].dataType.simpleString()
    asked = named.mapInArrow(split, f"query {kind}, word binary").distinct()
    known = counted.join(asked.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.sum("df").alias("df"))
    folder = fresh_folder(spark, "queries")
    weighed = asked.join(known, "word").groupBy("query").agg(F.sort_array(F.collect_list(F.struct("word", "df"))).alias("words"))
    weighed.select("query", "words.word", "words.df").write.parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, most, pairs in zip(batch.column("shard").to_pylist(), batch.column("most"), batch.column("pairs")):
                searched = _Shard(shard, index, most.values.to_numpy(), pairs.values.to_numpy())
                for asked in stored_batches(folder, QUERIES_AT_ONCE):
                    yield searched.best(asked, limit)

    maxima = spark.read.parquet(f"{index.folder}/maxima")
    found = maxima.repartition(max(1, maxima.count())).mapInArrow(run, f"query {kind}, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))))
    return ranked.where(F.col("rank") <= limit).select(F.col("query").alias(id_col), "rank", "doc_id", "score")


class _Shard(_Lists):
    def __init__(self, shard: str, index: Index, most: np.ndarray, pairs: np.ndarray):
        super().__init__(shard, index)
        self.index, self.most = index, most
        self.paired = {word: row for row, (word, _) in enumerate(index.paired)}
        self.joint = pairs.reshape(len(index.paired), -1) if len(pairs) else pairs
        self.by_id = pc.rank(self.ids, "ascending", null_placement="at_end", tiebreaker="first").to_numpy().astype(np.int64)

    def best(self, queries: pa.RecordBatch, limit: int) -> pa.RecordBatch:
        """Each query's best documents of this shard."""
        asked, docs, scores = [], [], []
        words, df = queries.column("word"), queries.column("df").flatten().to_numpy()
        bounds = np.cumsum([0, *pc.list_value_length(words).to_numpy()])
        known = list(zip(words.flatten().to_pylist(), self.find(words.flatten()), _weight(df, self.index.documents)))
        for row, (start, stop) in enumerate(zip(bounds, bounds[1:])):
            doc, score = self._rank(known[start:stop], limit)
            asked.append(np.full(len(doc), row)), docs.append(doc), scores.append(score)
        at = [pa.array(np.concatenate([np.empty(0, np.int64), *part]).astype(np.int64)) for part in (asked, docs, scores)]
        return pa.RecordBatch.from_arrays([queries.column("query").take(at[0]), self.ids.take(at[1]), at[2]], ["query", "doc_id", "score"])

    def _rank(self, words: list[tuple[bytes, int, int]], limit: int) -> tuple[np.ndarray, np.ndarray]:
        found = [(int(weight * self.most[place]), word, place, weight) for word, place, weight in words if place >= 0 and weight > 0]
        found.sort(reverse=True)
        rest = self._bounds([(bound, self.paired.get(word)) for bound, word, *_ in found])
        scores = np.zeros(len(self.lengths), np.int64)
        done = 0
        while done < len(found) and np.count_nonzero(scores > rest[done]) < limit:
            self._add(scores, *found[done][2:])
            done += 1
        least = max(1, int(np.partition(scores, -limit)[-limit])) if len(scores) >= limit else 1
        candidates = np.flatnonzero(scores + rest[done] >= least)
        total = scores[candidates]
        for _, _, place, weight in found[done:]:
            total += self._looked_up(candidates, place, weight)
        order = np.lexsort((self.by_id[candidates], -total))[:limit]
        return candidates[order], total[order]

    def _bounds(self, found: list[tuple[int, int | None]]) -> list[int]:
        """For each number of words already taken, the most that the others can add
        to one document. Paired words are bounded together, two by two."""
        bounds, alone, waiting = [0], 0, None
        for bound, row in reversed(found):
            if row is None:
                alone += bound
            elif waiting is None:
                waiting = (bound, row)
            else:
                alone += max(bound, waiting[0], int(self.joint[row, waiting[1]]))
                waiting = None
            bounds.append(alone + (waiting[0] if waiting else 0))
        return bounds[::-1]

    def _add(self, scores: np.ndarray, place: int, weight: int) -> None:
        at = slice(self.starts[place], self.starts[place + 1])
        docs = self.docs[at]
        scores[docs] += weight * _shares(self.tf[at], self.lengths[docs], self.index)

    def _looked_up(self, candidates: np.ndarray, place: int, weight: int) -> np.ndarray:
        at = slice(self.starts[place], self.starts[place + 1])
        docs, tf = self.docs[at], self.tf[at]
        near = np.minimum(np.searchsorted(docs, candidates), len(docs) - 1)
        return np.where(docs[near] == candidates, weight * _shares(tf[near], self.lengths[candidates], self.index), 0)
