"""Hard negatives for contrastive training.

For an anchor vector and one of its nearest vectors of the same label (a
positive), the hard negatives are vectors of other labels that score almost as
high as the positive. Scores are inner products of whole numbers, so every
machine finds the same ones.

Vectors are stored in windows: up to ``WINDOW_ROWS`` vectors of one label that
lie in a similar direction. A window keeps the range of its vectors' angles to
a few reference directions, and of their norms. By the triangle inequality on
the sphere, an anchor's own angles to the references bound its angle to every
vector of the window, and so its scores there. Only windows whose bounds reach
into the wanted range of scores are scored.

Anchors are dealt over the tasks. Each task reads the windows one after the
other and holds only the best rows found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldstats.llm.shared_files import stored_batches
from fieldstats.session import fresh_folder

WINDOW_ROWS = 512
REFERENCES = 16
#: Anchors that a task handles at once.
ANCHORS_AT_ONCE = 2_048
_WINDOW = (
    "label long, ids array<long>, vectors array<long>, angles_from array<double>, angles_to array<double>, norm_from double, norm_to double"
)
_FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_vectors(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", scale: int = 256) -> DataFrame:
    """(id, label, vector) with each component as ``floor(scale * x)``.

    Rows with a null id, label or vector, or with a null or non-finite
    component, are left out.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    named = rows.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.when(finite, whole).alias("vector"))
    return named.dropna()


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100
) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``vectors`` is what ``whole_vectors`` returns. An anchor's positives are
    its ``positives`` highest-scoring rows of the same label; for each, the
    ``negatives`` highest-scoring rows of other labels are returned whose score
    is between ``low_percent`` and ``high_percent`` of the positive's. Equal
    scores go by the smaller id. Rows with the anchor's own id are never its
    positives or negatives; other repeated rows count each time, and a repeated
    anchor is answered each time. A shorter vector counts as continued by zeros.
    Scores must fit 64 bits. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    prepared = vectors.withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
    folder = fresh_folder(spark, "hard-negatives")
    prepared.write.parquet(f"{folder}/vectors")
    stored = spark.read.parquet(f"{folder}/vectors")
    width = stored.agg(F.max(F.size("vector"))).first()[0] or 1
    chosen = stored.orderBy(F.xxhash64("id"), "id", "vector").select("vector").limit(REFERENCES).collect()
    references = _unit(_matrix(pa.array([r.vector for r in chosen], pa.list_(pa.int64())), width))
    _windows(stored, references, width).write.parquet(f"{folder}/windows")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors = _Anchors(batch, references, width)
            held = anchors.best(f"{folder}/windows", positives)
            yield anchors.hard_negatives(f"{folder}/windows", held, negatives, low_percent, high_percent)

    anchors = stored.where("anchor").select("id", "label", "vector")
    tasks = max(spark.sparkContext.defaultParallelism, -(-anchors.count() // ANCHORS_AT_ONCE))
    return anchors.repartition(tasks, F.xxhash64("id")).mapInArrow(_in_parts(search), _FOUND)


def _in_parts(search):
    """``search`` over batches of at most ``ANCHORS_AT_ONCE`` rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return search(b.slice(at, ANCHORS_AT_ONCE) for b in batches for at in range(0, b.num_rows, ANCHORS_AT_ONCE))

    return run


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    values, sizes = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors.astype(float), axis=1, keepdims=True), 1e-300)


def _angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(_unit(vectors) @ references.T, -1, 1))


def _windows(stored: DataFrame, references: np.ndarray, width: int) -> DataFrame:
    """The vectors in windows of one label and a similar direction."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                angles = _angles(_matrix(batch.column("vector"), width), references)
                placed = [pa.array(angles.argmin(1)), pa.array(angles.min(1))]
                yield pa.RecordBatch.from_arrays([*batch.columns, *placed], [*batch.schema.names, "near", "turn"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column("label").to_numpy()
            cuts = np.flatnonzero(np.diff(labels)) + 1
            runs = zip([0, *cuts], [*cuts, len(labels)])
            rows = []
            for start, stop in ((a, min(a + WINDOW_ROWS, to)) for begin, to in runs for a in range(begin, to, WINDOW_ROWS)):
                vectors = _matrix(batch.column("vector").slice(start, stop - start), width)
                angles, norms = _angles(vectors, references), np.linalg.norm(vectors.astype(float), axis=1)
                rows.append((labels[start], batch.column("id")[start:stop].to_numpy(), vectors.ravel(), angles.min(0), angles.max(0), norms.min(), norms.max()))
            if rows:
                types = [pa.int64(), *[pa.list_(pa.int64())] * 2, *[pa.list_(pa.float64())] * 2, pa.float64(), pa.float64()]
                names = [column.split()[0] for column in _WINDOW.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(zip(*rows), types)], names)

    placed = stored.select("id", "label", "vector").mapInArrow(place, "id long, label long, vector array<long>, near long, turn double")
    order = ["label", "near", "turn"]
    return placed.repartitionByRange(*order, "id").sortWithinPartitions(*order, "id").select("id", "label", "vector").mapInArrow(pack, _WINDOW)


def _best_of(wish: np.ndarray, score: np.ndarray, row: np.ndarray, count: int) -> list[np.ndarray]:
    """The ``count`` best rows of every wish, in order."""
    order = np.lexsort((row, -score, wish))
    wish, score, row = wish[order], score[order], row[order]
    first = np.flatnonzero(np.diff(wish, prepend=-1))
    place = np.arange(len(wish)) - np.repeat(first, np.diff([*first, len(wish)]))
    return [values[place < count] for values in (wish, score, row)]


class _Anchors:
    def __init__(self, batch: pa.RecordBatch, references: np.ndarray, width: int):
        self.ids, self.labels = batch.column("id").to_numpy(), batch.column("label").to_numpy()
        self.vectors = _matrix(batch.column("vector"), width)
        self.norms = np.linalg.norm(self.vectors.astype(float), axis=1)
        self.angles = _angles(self.vectors, references)
        self.width = width

    def _bounds(self, window: dict) -> tuple[np.ndarray, np.ndarray]:
        """The least and greatest score that each anchor can have in a window."""
        start, stop = np.array(window["angles_from"]), np.array(window["angles_to"])
        least = np.maximum(np.maximum(start - self.angles, self.angles - stop), 0).max(1)
        first, last = self.angles + start, self.angles + stop
        most = np.where(last <= np.pi, last, np.where(first >= np.pi, 2 * np.pi - first, np.pi)).min(1)
        high, low = np.cos(least), np.cos(most)
        high = high * np.where(high > 0, window["norm_to"], window["norm_from"]) * self.norms
        low = low * np.where(low > 0, window["norm_from"], window["norm_to"]) * self.norms
        slack = 1 + 1e-6 * self.norms * window["norm_to"]  # more than angles and norms lose by rounding
        return low - slack, high + slack

    def _scores(self, chosen: np.ndarray, vectors: np.ndarray, norm: float) -> np.ndarray:
        """Exact inner products, in the smallest type that holds all partial sums."""
        largest = norm * self.norms[chosen].max()
        kind = np.float32 if largest < 2**23 else np.float64 if largest < 2**52 else np.int64
        return self.vectors[chosen].astype(kind) @ vectors.astype(kind).T

    def _scan(self, folder: str, same_label: bool, lowest: np.ndarray, highest: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """(anchor, score, row id) of all rows within the anchors' limits, window by
        window. The caller may raise ``lowest`` in between."""
        for batch in stored_batches(folder, 64):
            for window in batch.to_pylist():
                low, high = self._bounds(window)
                chosen = np.flatnonzero(((self.labels == window["label"]) == same_label) & (high >= lowest) & (low <= highest))
                if len(chosen):
                    ids = np.array(window["ids"])
                    scores = self._scores(chosen, np.array(window["vectors"]).reshape(-1, self.width), window["norm_to"])
                    fits = (scores >= lowest[chosen, None]) & (scores <= highest[chosen, None]) & (ids != self.ids[chosen, None])
                    anchor, row = np.nonzero(fits)
                    yield chosen[anchor], scores[anchor, row].astype(np.int64), ids[row]

    def best(self, folder: str, count: int) -> list[np.ndarray]:
        """(anchor, score, row id) of each anchor's best rows of its own label."""
        lowest, highest = np.full(len(self.ids), -np.inf), np.full(len(self.ids), np.inf)
        held = [np.empty(0, np.int64)] * 3
        for found in self._scan(folder, True, lowest, highest):
            held = _best_of(*(np.concatenate(pair) for pair in zip(held, found)), count)
            self._raise(lowest, held, count)
        return held

    @staticmethod
    def _raise(lowest: np.ndarray, held: list[np.ndarray], count: int) -> None:
        """A wish that has all its rows needs no lower scores than its last one."""
        full = np.bincount(held[0], minlength=len(lowest)) == count
        last = np.flatnonzero(np.diff(held[0], append=-1))
        reached = last[full[held[0][last]]]
        lowest[held[0][reached]] = np.maximum(lowest[held[0][reached]], held[1][reached])

    def hard_negatives(self, folder: str, positives: list[np.ndarray], count: int, low_percent: int, high_percent: int) -> pa.RecordBatch:
        anchor, score, positive = positives
        hundreds, rest = np.divmod(score, 100)  # so that no product leaves 64 bits
        floor, ceiling = hundreds * low_percent - (-low_percent * rest // 100), hundreds * high_percent + high_percent * rest // 100
        lowest_wish = floor.astype(float)
        first = np.searchsorted(anchor, np.arange(len(self.ids) + 1))
        lowest, highest = np.full(len(self.ids), np.inf), np.full(len(self.ids), -np.inf)
        np.minimum.at(lowest, anchor, lowest_wish)
        np.maximum.at(highest, anchor, ceiling.astype(float))
        held = [np.empty(0, np.int64)] * 3
        for at, value, row in self._scan(folder, False, lowest, highest):
            wishes = np.diff(first)[at]
            wish = np.repeat(first[at], wishes) + np.arange(wishes.sum()) - np.repeat(np.cumsum(wishes) - wishes, wishes)
            value, row = np.repeat(value, wishes), np.repeat(row, wishes)
            fits = (value >= lowest_wish[wish]) & (value <= ceiling[wish])
            held = _best_of(*(np.concatenate([h, f[fits]]) for h, f in zip(held, (wish, value, row))), count)
            self._raise(lowest_wish, held, count)
            lowest[anchor] = np.inf
            np.minimum.at(lowest, anchor, lowest_wish)
        wish, value, row = held
        rank = np.arange(len(wish)) - np.searchsorted(wish, wish) + 1
        columns = [self.ids[anchor[wish]], positive[wish], rank.astype(np.int32), row, score[wish], value]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in _FOUND.split(", ")])
