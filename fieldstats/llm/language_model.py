"""Bigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words and word pairs over the training texts. The counts are kept
in the shared folder as sorted arrays, cut into parts of bounded size, and the
workers that score texts memory-map them, so the model may be larger than a
worker's memory.

Word ids are the places of the words' 64-bit hashes in the sorted vocabulary. A
pair's key is (first id, second id) in one number, so the pairs of one first
word stand together, and a part of the pair array is a range of keys. The
ranges are laid out from the word counts; a very common first word is spread
over several.

Probability of word v after u, with c the pair's count:
    p(v | u) = max(c - D(c), 0) / c(u) + g(u) * q(v)
    q(v) = max(a(v) - E(a(v)), 0) / A + h / (V + 1)
a(v) is the number of different words seen before v, A their sum, D and E the
discounts for counts 1, 2 and 3 or more, and g and h give away what the
discounts took. V + 1 counts the known words and one for all unknown words.
A text's end is a word, and it is also what stands before a first word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldstats.llm.arrays import StoredArray, save_array
from fieldstats.llm.batches import text_slices, utf8_buffer
from fieldstats.session import fresh_folder

#: Pairs that one task holds before it hands them on, and about as many
#: occurrences go to one part of the stored pair array.
PAIRS_AT_ONCE = 3_000_000
_PIECE = 1 << 20
_rng = np.random.default_rng(20240229)
_BYTE_CODE = _rng.integers(1, 2**63, 256, np.uint64)
_BYTE_CODE[65:91] = _BYTE_CODE[97:123]  # A-Z count as a-z
_STEP = np.uint64(int(_rng.integers(1, 2**62)) * 4 + 3)
_UNSTEP = np.uint64(pow(int(_STEP), -1, 2**64))
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
TEXT_END = np.int64(0x1E3779B97F4A7C15)


def _powers(factor: np.uint64, size: int) -> np.ndarray:
    return np.cumprod(np.r_[np.uint64(1), np.full(size, factor, np.uint64)], dtype=np.uint64)


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of some texts, and each text's number of words.

    Words are what stands between ASCII white space, with A-Z lower-cased.
    ``data`` holds the texts' bytes and ``bounds`` where each begins and ends.
    """
    solid = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    first = np.flatnonzero(solid & (edge[:-1] | np.r_[True, ~solid[:-1]]))
    last = np.flatnonzero(solid & (edge[1:] | np.r_[~solid[1:], True])) + 1
    out = np.empty(len(first), np.uint64)
    up, down = _powers(_STEP, _PIECE), _powers(_UNSTEP, _PIECE)
    at = 0
    while at < len(first):
        start = first[at]
        to = int(np.searchsorted(last, start + _PIECE, side="right"))
        if to == at:  # one word longer than a piece
            to, size = at + 1, int(last[at] - start)
            up, down = _powers(_STEP, size), _powers(_UNSTEP, size)
        codes = _BYTE_CODE[data[start : last[to - 1]]]
        sums = np.r_[np.uint64(0), np.cumsum(codes * up[: len(codes)], dtype=np.uint64)]
        a, z = first[at:to] - start, last[at:to] - start
        out[at:to] = (sums[z] - sums[a]) * down[a]
        at = to
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    out ^= out >> np.uint64(32)
    return out.view(np.int64), np.diff(np.searchsorted(first, bounds))


def _tokens(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words with an end after each text, and where each text ends."""
    ends = np.cumsum(counts + 1) - 1
    out = np.full(len(hashes) + len(counts), TEXT_END)
    word = np.ones(len(out), bool)
    word[ends] = False
    out[word] = hashes
    return out, ends


def _merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    key, count = np.concatenate(keys), np.concatenate(counts)
    order = np.argsort(key, kind="stable")
    key, count = key[order], count[order]
    new = np.flatnonzero(np.r_[True, key[1:] != key[:-1]]) if len(key) else np.empty(0, np.int64)
    return key[new], np.add.reduceat(count, new) if len(new) else count


class _Counter:
    """Sums counts by key within a task, in bounded memory."""

    def __init__(self):
        self.held, self.size = [], 0

    def add(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        self.held.append(np.unique(keys, return_counts=True))
        self.size += len(self.held[-1][0])
        if self.size > PAIRS_AT_ONCE:
            yield from self.rest()

    def rest(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.held:
            yield _merged(*zip(*self.held))
        self.held, self.size = [], 0


@dataclass(frozen=True)
class BigramModel:
    """What a worker needs to open the stored arrays."""

    folder: str
    train_tokens: int
    words: int  # distinct training tokens
    discounts: tuple[float, float, float, float]  # by pair count: 0, 1, 2, 3 or more

    def open(self) -> "_Opened":
        return _Opened(self)


class _Opened:
    def __init__(self, model: BigramModel):
        self.model = model
        self.hashes = StoredArray(model.folder, "hash", np.int64)
        self.counts = StoredArray(model.folder, "count", np.int64)
        self.lower = StoredArray(model.folder, "lower", np.float64)
        self.given = StoredArray(model.folder, "given", np.float64)
        self.pairs = StoredArray(model.folder, "pair", np.int64)
        self.pair_counts = StoredArray(model.folder, "paircount", np.int64)

    def score(self, tokens: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each text: known tokens, log10 probability under plain word
        counts with 0.1 added to each, and under this model."""
        model = self.model
        unique, back = np.unique(tokens, return_inverse=True)
        ids = self.hashes.find(unique)
        known = ids >= 0
        count = np.zeros(len(ids))
        count[known] = self.counts.take(ids[known])
        unseen = 1.0 / (model.words + 1)
        lower = np.full(len(ids), self._unknown(unseen))
        lower[known] = self.lower.take(ids[known])
        given = np.ones(len(ids))
        given[known] = self.given.take(ids[known])
        plain = np.log10((count + 0.1) / (model.train_tokens + 0.1 * (model.words + 1)))

        end = int(np.searchsorted(unique, TEXT_END)) if len(unique) else 0
        before = np.r_[end, back[:-1]]
        both = known[before] & known[back]
        key, where = np.unique((ids[before[both]] << 32) | ids[back[both]], return_inverse=True)
        place = self.pairs.find(key)
        seen = place >= 0
        pair = np.zeros(len(key), np.int64)
        pair[seen] = self.pair_counts.take(place[seen])
        direct = np.zeros(len(tokens))
        direct[both] = (pair - np.array(model.discounts)[np.minimum(pair, 3)])[where] / count[before[both]]
        chance = np.log10(direct + given[before] * lower[back])
        starts = np.r_[0, ends[:-1] + 1]
        return tuple(np.add.reduceat(x, starts) for x in (known[back].astype(np.int64), plain[back], chance))

    def _unknown(self, unseen: float) -> float:
        spare = StoredArray(self.model.folder, "spare", np.float64)
        return float(spare.parts[0][0]) * unseen if len(spare) else unseen


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float, float]:
    """Modified Kneser-Ney discounts from how many things were counted once to
    four times. Where a small input lacks one of these, its discount stays at
    half of the count at most."""
    y = n1 / (n1 + 2 * n2) if n1 else 0.5
    found = [k - (k + 1) * y * b / a if a else k / 2 for k, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4))]
    return (0.0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(found, 1)))


def _by_count(table: DataFrame, column: str) -> list[int]:
    return [x or 0 for x in table.agg(*(F.sum((F.col(column) == k).cast("long")) for k in (1, 2, 3, 4))).first()]


def train(docs: DataFrame, text_col: str = "text") -> BigramModel:
    """Count all texts of ``docs`` and store their model in the shared folder.

    A null text counts as empty. Without any text the model gives every token
    the same chance.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "bigrams")
    texts = docs.select(text_col)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter()
        row = lambda found: pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["hash", "n"])
        for batch in batches:
            for part in text_slices(batch, text_col):
                yield from map(row, counter.add(_tokens(*word_hashes(*utf8_buffer(part.column(0))))[0]))
        yield from map(row, counter.rest())

    vocabulary = texts.mapInArrow(count_words, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).checkpoint()
    words, total = vocabulary.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    def save_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        held = [[c.to_numpy() for c in batch.columns] for batch in batches]
        for name, parts in zip(("hash", "count"), zip(*held)):
            save_array(folder, name, part, np.concatenate(parts))
        yield pa.RecordBatch.from_arrays([pa.array([len(held)])], ["batches"])

    parts = max(1, -(-words // PAIRS_AT_ONCE))
    vocabulary.repartitionByRange(parts, "hash").sortWithinPartitions("hash").mapInArrow(save_words, "batches long").agg(F.sum("batches")).collect()

    buckets = max(1, -(-total // PAIRS_AT_ONCE))

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts = StoredArray(folder, "hash", np.int64), StoredArray(folder, "count", np.int64)
        # Tokens before each word's first pair, were pairs in the order of their keys.
        before = np.cumsum(np.concatenate([np.zeros(1, np.int64), *counts.parts]))
        end = hashes.find(np.array([TEXT_END]))[0]

        def send(found: tuple[np.ndarray, np.ndarray]) -> pa.RecordBatch:
            key, count = found
            first, second = key >> 32, key & 0xFFFFFFFF
            at = before[first] + (before[first + 1] - before[first]) * (second / words)
            bucket = np.minimum((at * (buckets / total)).astype(np.int64), buckets - 1)
            cuts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
            stops = np.r_[cuts[1:], len(key)]
            rows = [(int(bucket[a]), key[a:b].tobytes(), count[a:b].astype(np.uint32).tobytes()) for a, b in zip(cuts, stops)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["bucket", "keys", "counts"])

        counter = _Counter()
        for batch in batches:
            for part in text_slices(batch, text_col):
                tokens, _ = _tokens(*word_hashes(*utf8_buffer(part.column(0))))
                unique, back = np.unique(tokens, return_inverse=True)
                ids = hashes.find(unique)[back]
                yield from map(send, counter.add((np.r_[end, ids[:-1]] << 32) | ids))
        yield from map(send, counter.rest())

    def save_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, keys, counts in _buckets(batches):
            key, count = _merged(keys, counts)
            save_array(folder, "pair", bucket, key)
            save_array(folder, "paircount", bucket, count)
            first, start = np.unique(key >> 32, return_index=True)
            once, twice, more = (np.add.reduceat(x.astype(np.int64), start) for x in (count == 1, count == 2, count > 2))
            second, preceded = np.unique(key & 0xFFFFFFFF, return_counts=True)
            none = np.zeros(len(second), np.int64)
            sizes = np.array([(count == k).sum() for k in (1, 2, 3, 4)])
            columns = [np.r_[first, second, -1], np.r_[once, none, sizes[0]], np.r_[twice, none, sizes[1]], np.r_[more, none, sizes[2]], np.r_[np.zeros(len(first), np.int64), preceded, sizes[3]]]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["id", "once", "twice", "more", "preceded"])

    sent = texts.mapInArrow(count_pairs, "bucket long, keys binary, counts binary")
    dealt = sent.repartitionByRange(buckets, "bucket").sortWithinPartitions("bucket")
    tallied = dealt.mapInArrow(save_pairs, "id long, once long, twice long, more long, preceded long")
    tally = tallied.groupBy("id").agg(*(F.sum(c).alias(c) for c in ("once", "twice", "more", "preceded"))).checkpoint()

    sizes = tally.where("id = -1").first()
    discounts = _discounts(*sizes[1:]) if sizes else (0.0, 0.5, 1.0, 1.5)
    by_word = tally.where("id >= 0")
    lower = _discounts(*_by_count(by_word, "preceded"))
    pairs, taken = by_word.agg(
        F.sum("preceded"), F.sum(F.element_at(F.array(*map(F.lit, lower)), F.least(F.col("preceded"), F.lit(3)).cast("int") + 1))
    ).first()
    if words:
        save_array(folder, "spare", 0, np.array([taken / pairs]))

    def save_chances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = StoredArray(folder, "count", np.int64)
        held = [[c.to_numpy() for c in batch.columns] for batch in batches]
        if not held:
            return
        at, once, twice, more, preceded = map(np.concatenate, zip(*held))
        part = TaskContext.get().partitionId()
        direct = (preceded - np.array(lower)[np.minimum(preceded, 3)]) / pairs
        save_array(folder, "lower", part, direct + taken / pairs / (words + 1))
        save_array(folder, "given", part, (discounts[1] * once + discounts[2] * twice + discounts[3] * more) / counts.take(at))
        yield pa.RecordBatch.from_arrays([pa.array([len(at)])], ["rows"])

    if words:
        ordered = by_word.repartitionByRange(parts, "id").sortWithinPartitions("id")
        ordered.mapInArrow(save_chances, "rows long").agg(F.sum("rows")).collect()
    return BigramModel(folder, int(total), int(words), discounts)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[np.ndarray], list[np.ndarray]]]:
    at, keys, counts = None, [], []
    for batch in batches:
        for bucket, key, count in zip(*(c.to_pylist() for c in batch.columns)):
            if bucket != at and keys:
                yield at, keys, counts
                keys, counts = [], []
            at = bucket
            keys.append(np.frombuffer(key, np.int64))
            counts.append(np.frombuffer(count, np.uint32).astype(np.int64))
    if keys:
        yield at, keys, counts


def score(docs: DataFrame, model: BigramModel, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, plus ``n_tokens``, ``n_known``,
    ``base_score`` (plain word counts) and ``score`` (the model), both the
    log10 probability of the whole text; divided by ``n_tokens`` and negated,
    the latter is the logarithm of its perplexity. A null text is empty: its
    only token is its end."""
    new = ["n_tokens", "n_known", "base_score", "score"]
    kept = [f for f in docs.schema if f.name not in (text_col, *new)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = model.open()
        for batch in batches:
            for part in text_slices(batch, text_col):
                hashes, counts = word_hashes(*utf8_buffer(part.column(text_col)))
                found = [counts + 1, *opened.score(*_tokens(hashes, counts))]
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), *map(pa.array, found)], [*names, *new])

    fields = [T.StructField(n, T.LongType() if n.startswith("n_") else T.DoubleType()) for n in new]
    return docs.select(*(f"`{n}`" for n in names), text_col).mapInArrow(run, T.StructType([*kept, *fields]))
