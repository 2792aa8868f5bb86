"""Near-duplicate documents by SimHash fingerprints.

A text's fingerprint has 64 bits; each is the majority vote of that bit over
the hashes of its word shingles. Texts whose fingerprints differ in a few bits
are linked, and linked texts form groups.

Links are found without comparing all pairs. Every fingerprint is embedded as
the bit counts of its 32 two-bit segments. The Manhattan distance between two
embeddings never exceeds the number of differing bits, so it is a safe lower
bound, and the search for links becomes a range join on a grid of segment
counts: with the segments in ``d + 3`` bands, embeddings within distance ``d``
agree entirely on three bands at least, so they meet in the cell of some band
triple. Inside a cell the lower bound is checked first, then the bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldstats.llm.batches import text_slices, utf8_texts
from fieldstats.llm.components import connected_components

#: Fingerprints of one cell that a task compares at once. A fuller cell is cut
#: into blocks, and every pair of blocks is compared by its own task.
BLOCK_ROWS = 20_000
_LOW_BITS = 0x5555555555555555
_HASHES_AT_ONCE = 255 * 256


def text_fingerprint(text: bytes, shingle_words: int = 4, seed: int = 42) -> int:
    """The fingerprint of one UTF-8 text, as an unsigned number.

    A-Z are lower-cased and words split at ASCII white space. A text of fewer
    words than a shingle is one shingle; a text without words has fingerprint
    zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles: Iterator[bytes] = iter([b" ".join(words)])
        total = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        total = len(words) - shingle_words + 1
    votes = np.zeros(64, np.int64)
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(seed))
    for start in range(0, total, _HASHES_AT_ONCE):
        part = np.fromiter(hashes, np.uint64, min(_HASHES_AT_ONCE, total - start))
        # 255 votes fit a byte, so whole rows of bits can be added as bytes.
        padded = np.zeros(-(-len(part) // 255) * 255, np.uint64)
        padded[: len(part)] = part
        bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, 255, 64)
        votes += bits.sum(axis=1, dtype=np.uint8).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > total, bitorder="little").view(np.uint64)[0])


def add_fingerprint(docs: DataFrame, text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """``docs`` without its text, plus ``fingerprint`` (a signed 64-bit long).

    A null text counts as empty. An input column named ``fingerprint`` is
    replaced.
    """
    kept = [f for f in docs.schema if f.name not in (text_col, "fingerprint")]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col):
                found = [text_fingerprint(t, shingle_words) for t in utf8_texts(part.column(text_col))]
                column = pa.array(np.array(found, np.uint64).view(np.int64))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), column], [*names, "fingerprint"])

    schema = T.StructType([*kept, T.StructField("fingerprint", T.LongType())])
    return docs.select(*(f"`{n}`" for n in names), text_col).mapInArrow(run, schema)


def fingerprint_groups(marked: DataFrame, id_col: str = "doc_id", max_bits: int = 4) -> DataFrame:
    """(fingerprint, component, component_id) for every distinct fingerprint.

    Fingerprints that differ in at most ``max_bits`` bits are linked.
    ``component`` is one fingerprint that stands for all reachable over links,
    and ``component_id`` the smallest id of a row reachable; it is null only
    where all these rows have a null id.
    """
    distinct = marked.groupBy("fingerprint").agg(F.min(id_col).alias("low_id")).checkpoint()
    groups = connected_components(_links(distinct.select("fingerprint"), max_bits)).checkpoint()
    labelled = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "low_id", F.coalesce("component", "fingerprint").alias("component")
    )
    lowest = labelled.groupBy("component").agg(F.min("low_id").alias("component_id"))
    return labelled.join(lowest, "component").select("fingerprint", "component", "component_id")


def _sorted_segments(fingerprint: Column) -> Column:
    """Each two-bit segment with its ones moved to the low end: a unary form
    of the segment's bit count, in which Manhattan distances between counts
    are numbers of differing bits."""
    shifted = F.shiftrightunsigned(fingerprint, 1)
    either = fingerprint.bitwiseOR(shifted).bitwiseAND(F.lit(_LOW_BITS))
    both = fingerprint.bitwiseAND(shifted).bitwiseAND(F.lit(_LOW_BITS))
    return either.bitwiseOR(F.shiftleft(both, 1))


def _cell_masks(max_bits: int) -> list[int]:
    bands = max_bits + 3
    if bands > 32:
        raise ValueError("max_bits must be 29 or less")
    edges = [round(i * 32 / bands) for i in range(bands + 1)]
    masks = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    unsigned = [a | b | c for a, b, c in combinations(masks, 3)]
    return [m - (1 << 64) if m >> 63 else m for m in unsigned]


def _links(distinct: DataFrame, max_bits: int, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(src, dst) fingerprints within ``max_bits`` bits: not all such pairs,
    but enough to connect whatever all pairs would connect."""
    masks = _cell_masks(max_bits)
    embedded = distinct.withColumn("counts", _sorted_segments(F.col("fingerprint")))
    cells = embedded.select(
        "fingerprint",
        F.explode(F.array(*(F.xxhash64(F.lit(i), F.col("counts").bitwiseAND(F.lit(m))) for i, m in enumerate(masks)))).alias("cell"),
    )
    full = (
        cells.groupBy("cell").count().where(F.col("count") > block_rows)
        .select("cell", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")).checkpoint()
    )
    if full.isEmpty():
        units = cells.withColumn("unit", F.lit(0).cast("long"))
    else:
        own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("long")
        others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1), lambda k: k != own)
        pairs = F.transform(others, lambda k: F.least(k, own) * F.col("blocks") + F.greatest(k, own))
        units = cells.join(full, "cell", "left").select(
            "fingerprint", "cell",
            F.explode(F.when(F.col("blocks").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("unit"),
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, unit, prints in _whole_units(batches):
            src, dst = _connect(cell, unit, prints, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(src), pa.array(dst)], ["src", "dst"])

    dealt = units.repartition("cell", "unit").sortWithinPartitions("cell", "unit")
    return dealt.select("cell", "unit", "fingerprint").mapInArrow(run, "src long, dst long").distinct()


def _whole_units(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Sorted rows in stretches that never cut a unit."""
    held = [np.empty(0, np.int64)] * 3
    for batch in batches:
        if not batch.num_rows:
            continue
        held = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
        last = (held[0] == held[0][-1]) & (held[1] == held[1][-1])
        cut = int(np.argmax(last))
        if cut:
            yield [h[:cut] for h in held]
            held = [h[cut:] for h in held]
    if len(held[0]):
        yield held


def _segments(prints: np.ndarray) -> np.ndarray:
    low, shifted = np.uint64(_LOW_BITS), prints >> np.uint64(1)
    return ((prints | shifted) & low) | ((prints & shifted & low) << np.uint64(1))


def _connect(cell: np.ndarray, unit: np.ndarray, signed: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    prints = signed.view(np.uint64)
    counts = _segments(prints)

    def near(a, b):
        """Lower bound first, then the bits themselves."""
        close = np.bitwise_count(counts[a] ^ counts[b]) <= max_bits
        return close & (np.bitwise_count(prints[a] ^ prints[b]) <= max_bits)

    new = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (unit[1:] != unit[:-1])])
    sizes = np.diff(np.r_[new, len(cell)])
    src, dst = [], []
    small = new[(sizes > 1) & (sizes <= 4)]
    length = sizes[(sizes > 1) & (sizes <= 4)]
    for i in range(3):
        for j in range(i + 1, 4):
            a, b = small[length > j] + i, small[length > j] + j
            linked = near(a, b)
            src.append(a[linked])
            dst.append(b[linked])
    for start, size in zip(new[sizes > 4], sizes[sizes > 4]):
        left = np.arange(start, start + size)
        # Walk from print to print; what is reached is never compared again.
        while left.size > 1:
            reached, left = [left[0]], left[1:]
            while reached and left.size:
                at = reached.pop()
                linked = near(left, at)
                found = left[linked]
                if found.size:
                    src.append(np.full(found.size, at))
                    dst.append(found)
                    reached.extend(found)
                    left = left[~linked]
    pick = lambda parts: signed[np.concatenate(parts).astype(np.int64)] if parts else signed[:0]
    return pick(src), pick(dst)


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """One document of each group of linked fingerprints: that with the
    smallest id (null ids last; of rows with the same id, one text). Of rows
    that repeat it with the same id and text, one stays. All columns are kept.
    """
    text_key = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("_near_id"), text_key.alias("_near_text"), F.col(text_col).alias("text"))
    marked = add_fingerprint(rows, "text", shingle_words).distinct().checkpoint()
    groups = fingerprint_groups(marked, "_near_id", max_bits)
    first = F.min(F.struct(F.col("_near_id").isNull(), F.col("_near_id").alias("id"), F.col("_near_text").alias("text")))
    kept = marked.join(groups, "fingerprint").groupBy("component").agg(first.alias("first"))
    kept = kept.select(F.col("first.id").alias("_near_id"), F.col("first.text").alias("_near_text"))
    same = F.col(id_col).eqNullSafe(F.col("_near_id")) & (text_key == F.col("_near_text"))
    left = docs.join(kept, same).dropDuplicates(["_near_id", "_near_text"])
    return left.drop("_near_id", "_near_text")
