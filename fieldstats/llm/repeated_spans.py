"""Removal of long byte strings that an earlier document already has.

A byte goes if a string of ``length`` bytes over it also starts in a document
with a smaller id. No text is compared with all others:

1. Documents are stored in text shards. Each string of ``length`` bytes has a
   key: the smallest hash of the short strings in it. Neighbouring strings
   mostly share their key and form a run, and equal strings always share it.
2. Shards list their different runs as key, hash of the text and smallest id.
   The lists are merged key by key. Binary search in the merged list tells each
   shard which runs a smaller id has entirely; these are removed. Where a key
   has runs of different texts, such as at the ends of a shared passage, one of
   each text goes on. Everything else is unique.
3. The runs that go on are dealt by key, and get suffix arrays with common
   prefixes. Equal strings are neighbours there, and all but those of the
   smallest id are removed.
4. Every text shard is read again, without its removed bytes.

A key with very many texts is not used in step 3: its strings are dealt one by
one, by their own hashes. So no key gathers more text than a task can hold, and
copies of a hot passage are one run for each shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldstats.llm.batches import text_slices, utf8_buffer
from fieldstats.llm.shared_files import load_table, save_table
from fieldstats.llm.suffix_arrays import common_prefixes, suffix_array, words_at
from fieldstats.session import fresh_folder

#: Bytes of text in a shard; a longer document is a shard of its own.
SHARD_BYTES = 8 << 20
#: Bytes of text that are hashed at once.
HASHED_BYTES = 1 << 20
#: Bytes of text whose runs are merged in one task.
MERGED_BYTES = 32 << 20
#: Bytes of runs that get a suffix array together.
ARRAY_BYTES = 2 << 20
#: Texts of one key from which its strings are dealt one by one.
COMMON_TEXTS = 20_000
#: The short strings whose hashes make keys are 20 bytes long.
_SHORT = 20
_MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]
_UNMIX = np.uint64(pow(int(_MIX[0]), -1, 1 << 64))
#: Bits that listed keys don't need, as a part tells runs apart as well.
_SPARE_BITS = np.uint64(24)
_LAST_ID = np.iinfo(np.int64).max
# What becomes of a run.
_UNIQUE, _REMOVED, _COMPARED, _COMPARED_SINGLY = range(4)
_RUN = "key long, id long, shard string, at long, size long, bytes binary"


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's remaining bytes, and the spans that were removed.

    Returns ``id_col``, ``n_bytes`` (before), ``spans`` (from, to: maximal runs
    of removed bytes, as places in the UTF-8 text) and ``kept`` (bytes, which
    may break a character apart). Repeats inside one document stay, and so do
    those between rows with equal ids. A null id counts as greater than all
    others. A null text is empty. ``length`` is 27 at least.
    """
    if length < _SHORT + 7:
        raise ValueError(f"length must be {_SHORT + 7} at least")
    spark, folder = docs.sparkSession, fresh_folder(docs.sparkSession, "repeats")
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // MERGED_BYTES) + 31  # several tasks for small tables too

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _shards(batches, folder):
            yield pa.RecordBatch.from_arrays([pa.array([shard])], ["shard"])

    def list_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (name for batch in batches for name in batch.column("shard").to_pylist()):
            yield _Runs(_Shard(folder, shard), length).listed(shard, parts)

    named.mapInArrow(store, "shard string").write.parquet(f"{folder}/shards")
    shards = spark.read.parquet(f"{folder}/shards")
    spread = shards.repartition(max(1, shards.count()))
    listed = spread.mapInArrow(list_runs, "part long, shard string, runs binary")
    merged = listed.groupBy("part").applyInArrow(_merge, "part long, shard string, fates binary")
    runs = merged.groupBy("shard").applyInArrow(lambda t: _undecided(t, folder, length, parts), _RUN)
    dealt = runs.repartition("key").sortWithinPartitions("key", "id")
    removed = dealt.mapInArrow(lambda batches: _judge(batches, length), "shard string, at long, size long")
    everywhere = shards.select("shard", F.lit(0).cast("long").alias("at"), F.lit(0).cast("long").alias("size"))
    schema = f"`{id_col}` long, n_bytes long, spans array<struct<from: long, to: long>>, kept binary"
    return removed.unionByName(everywhere).groupBy("shard").applyInArrow(lambda t: _without_removed(t, folder, id_col), schema)


def _shards(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[str]:
    """Store documents in shards, by ascending id, and return the shards' names."""
    held: list[pa.RecordBatch] = []
    size = 0
    for part in (p for batch in batches for p in text_slices(batch, "text", SHARD_BYTES // 4)):
        held.append(part)
        size += part.column("text").nbytes
        if size >= SHARD_BYTES:
            yield _store(held, folder)
            held, size = [], 0
    if held:
        yield _store(held, folder)


def _store(parts: list[pa.RecordBatch], folder: str) -> str:
    shard = uuid.uuid4().hex
    save_table(f"{folder}/texts", shard, pa.Table.from_batches(parts).sort_by("id"))
    return shard


class _Shard:
    """The texts of a shard as one array of bytes."""

    def __init__(self, folder: str, name: str):
        table = load_table(f"{folder}/texts", name).combine_chunks()
        self.ids = table.column("id").combine_chunks()
        self.data, self.bounds = utf8_buffer(table.column("text"))
        self.order = pc.fill_null(self.ids, _LAST_ID).to_numpy()


class _Runs:
    """The runs of a shard: where the first string of each starts, where the last
    one does and one more, its key and the hash of its text."""

    def __init__(self, shard: _Shard, length: int):
        found, start = [], 0
        while start < len(shard.ids):  # a few documents at a time, as hashes take much more memory than text
            stop = max(start + 1, int(np.searchsorted(shard.bounds, shard.bounds[start] + HASHED_BYTES, side="right")) - 1)
            begin, end = shard.bounds[start], shard.bounds[stop]
            first, last, key, text = _runs(shard.data[begin:end], shard.bounds[start : stop + 1] - begin, length)
            found.append((first + begin, last + begin, key, text))
            start = stop
        self.first, self.last, self.key, self.text = (np.concatenate(part) for part in zip(*found))
        self.ids = shard.order[np.searchsorted(shard.bounds, self.first, side="right") - 1]

    def different(self, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Runs by part, key and text, where each different one starts in this order,
        and the parts. Equal runs are in the order of their ids."""
        part = self.key % np.uint64(parts)
        order = np.lexsort((self.text, self.key, part))
        key, text = self.key[order], self.text[order]
        start = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (text[1:] != text[:-1]))[: len(key)])
        return order, start, part[order[start]]

    def listed(self, name: str, parts: int) -> pa.RecordBatch:
        """The different runs of each part, packed."""
        order, start, part = self.different(parts)
        runs = order[start]
        cuts = np.searchsorted(part, np.arange(parts + 1))
        filled = [i for i in range(parts) if cuts[i] < cuts[i + 1]] or [0]
        columns = (self.key[runs] >> _SPARE_BITS, self.text[runs], self.ids[runs].view(np.uint64))
        packed = [_pack([c[cuts[i] : cuts[i + 1]] for c in columns]) for i in filled]
        return pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), pa.array([name] * len(filled)), pa.array(packed, pa.binary())], ["part", "shard", "runs"])


def _pack(columns: list[np.ndarray]) -> bytes:
    """Numbers of eight bytes, all first bytes first: so shuffled data compress well."""
    return np.concatenate([c.view(np.uint8).reshape(-1, 8).T for c in columns]).tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    """Keys, texts and ids as three rows."""
    planes = np.frombuffer(packed, np.uint8).reshape(3, 8, -1)
    return np.ascontiguousarray(planes.transpose(0, 2, 1)).view(np.uint64)[:, :, 0]


def _runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    places = len(data) - length + 1
    if places <= 0:
        return tuple(np.empty(0, kind) for kind in (np.int64, np.int64, np.uint64, np.uint64))
    words, short = words_at(data, len(data) - 7), len(data) - _SHORT + 1
    keys = _hashes(words[offset : offset + short] for offset in (0, 8, _SHORT - 8))
    window, wanted = 1, length - _SHORT + 1
    while window < wanted:
        step = min(window, wanted - window)
        keys = np.minimum(keys[:-step], keys[step:])
        window += step
    inside = np.zeros(places + 1, np.int32)
    starts, stops = bounds[:-1], bounds[1:] - length + 1
    long_enough = stops > starts
    inside[starts[long_enough]] += 1
    inside[stops[long_enough]] -= 1
    inside = np.cumsum(inside[:-1]).astype(bool)
    fresh = np.append(True, (keys[1:] != keys[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], places)
    first, last = first[inside[first]], last[inside[first]]
    # A text's hash is a polynomial of the hashes of its words, from running sums.
    sums = np.append(np.uint64(0), np.cumsum(_hashes([words]) * np.cumprod(np.full(len(words), _MIX[0]))))
    text = (sums[last + length - 8] - sums[first]) * np.cumprod(np.full(len(words), _UNMIX))[first]
    return first, last, keys[first], text ^ (last - first).view(np.uint64)


def _hashes(words: Iterable[np.ndarray]) -> np.ndarray:
    """Hashes of strings, given by their first eight bytes, some next eight and so on."""
    mixed = np.uint64(0)
    for word, factor in zip(words, cycle(_MIX)):
        mixed = word * factor + mixed
        mixed ^= mixed >> np.uint64(31)
    mixed *= _MIX[3]
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _merge(lists: pa.Table) -> pa.Table:
    """The fate of every run, from the lists of all shards."""
    packed = lists.column("runs").to_pylist()
    sizes = [len(p) // 24 for p in packed]
    key, text, ids = np.concatenate([_unpack(p) for p in packed], axis=1)
    order = np.lexsort((ids, text, key))
    key, text, ids = key[order], text[order], ids[order]
    new_key = np.append(True, key[1:] != key[:-1])[: len(key)]
    new_text = new_key | np.append(True, text[1:] != text[:-1])[: len(key)]
    keys, texts = np.flatnonzero(new_key), np.flatnonzero(new_text)
    lowest = np.repeat(ids[texts], np.diff(np.append(texts, len(key))))
    count = np.diff(np.searchsorted(texts, np.append(keys, len(key))))
    span = np.diff(np.append(keys, len(key)))
    several = np.minimum.reduceat(lowest, keys) != np.maximum.reduceat(lowest, keys) if len(keys) else new_key
    compared = np.where(several, np.where(count > COMMON_TEXTS, _COMPARED_SINGLY, _COMPARED), _UNIQUE)
    fates = np.empty(len(key), np.uint8)
    fates[order] = np.where(ids > lowest, _REMOVED, np.repeat(compared, span))
    cuts = np.cumsum([0, *sizes])
    own = pa.array([fates[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
    return pa.table([lists.column("part"), lists.column("shard"), own], ["part", "shard", "fates"])


def _undecided(fates: pa.Table, folder: str, length: int, parts: int) -> pa.Table:
    """The runs of a shard that are removed, without bytes, and those to compare."""
    name = fates.column("shard")[0].as_py()
    shard = _Shard(folder, name)
    runs = _Runs(shard, length)
    order, start, _ = runs.different(parts)
    own = np.frombuffer(b"".join(fates.sort_by("part").column("fates").to_pylist()), np.uint8)
    times = np.diff(np.append(start, len(order)))
    fate = np.empty(len(order), np.uint8)
    fate[order] = np.where(runs.ids[order] > np.repeat(runs.ids[order[start]], times), _REMOVED, np.repeat(own, times))

    gone = np.flatnonzero(fate == _REMOVED)
    first, last = runs.first[gone], runs.last[gone]
    joined = np.append(True, first[1:] != last[:-1])[: len(gone)]  # neighbours become one
    first, last = first[joined], last[np.append(joined[1:], True)[: len(gone)]]
    whole, cut = (np.flatnonzero(fate == kind) for kind in (_COMPARED, _COMPARED_SINGLY))
    sizes = (runs.last - runs.first)[cut]
    single = np.repeat(runs.first[cut], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    words = words_at(shard.data, max(len(shard.data) - 7, 0))
    own_keys = _hashes(words[single + offset] for offset in (*range(0, length - 8, 8), length - 8))

    at = np.concatenate([first, runs.first[whole], single])
    size = np.concatenate([last, runs.last[whole], single + 1]) - at + length - 1
    key = np.concatenate([first.view(np.uint64), runs.key[whole], own_keys]).view(np.int64)
    ids = np.concatenate([np.zeros(len(first), np.int64), runs.ids[whole], np.repeat(runs.ids[cut], sizes)])
    data = shard.data.tobytes()
    texts = [None] * len(first) + [data[a : a + n] for a, n in zip(at[len(first) :].tolist(), size[len(first) :].tolist())]
    columns = [pa.array(key), pa.array(ids), pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(size), pa.array(texts, pa.binary())]
    return pa.table(columns, ["key", "id", "shard", "at", "size", "bytes"])


def _judge(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """(shard, at, size) of removed bytes, from runs sorted by key and id."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        decided = batch.filter(pc.is_null(batch.column("bytes")))
        yield decided.select(["shard", "at", "size"])
        batch = batch.filter(pc.is_valid(batch.column("bytes")))
        if not batch.num_rows:
            continue
        keys = batch.column("key").to_numpy()
        begin = int(np.searchsorted(keys, keys[-1]))  # the last key may go on
        if size >= ARRAY_BYTES and (begin or keys[0] != held[-1].column("key")[-1].as_py()):
            yield _repeats([*held, batch.slice(0, begin)], length)
            held, size = [batch.slice(begin)], 0
        else:
            held.append(batch)
        size += batch.column("bytes").nbytes
    if held:
        yield _repeats(held, length)


def _repeats(parts: list[pa.RecordBatch], length: int) -> pa.RecordBatch:
    rows = pa.Table.from_batches(parts).combine_chunks()
    key, ids = rows.column("key").to_numpy(), rows.column("id").to_numpy()
    texts = rows.column("bytes").to_pylist()
    seen: dict[bytes, int] = {}
    copy = np.fromiter((seen.setdefault(t, i) != i for t, i in zip(texts, ids.tolist())), bool, len(texts))
    # What is left of a key needs no look if it is all of one document.
    left = np.flatnonzero(~copy)
    start = np.flatnonzero(np.diff(key[left], prepend=key[left[0]] - 1))
    several = np.repeat(ids[left[start]] != ids[left[np.append(start[1:], len(left)) - 1]], np.diff(np.append(start, len(left))))
    left = left[several]
    found = [(np.flatnonzero(copy), np.zeros(copy.sum(), np.int64), rows.column("size").to_numpy()[copy])]
    if len(left):
        found.append(_shared_strings([texts[i] for i in left], ids[left], length))
        found[1] = (left[found[1][0]], *found[1][1:])
    row, offset, size = (np.concatenate(part) for part in zip(*found))
    shard = rows.column("shard").combine_chunks().take(pa.array(row))
    return pa.RecordBatch.from_arrays([shard, pa.array(rows.column("at").to_numpy()[row] + offset), pa.array(size)], ["shard", "at", "size"])


def _shared_strings(texts: list[bytes], ids: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, from, size) of bytes under strings that a smaller id has as well."""
    text = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)
    whole = np.arange(len(text)) - starts[owner] <= sizes[owner] - length
    order = suffix_array(text)
    group = np.flatnonzero(common_prefixes(text, order, length) < length)
    own = np.where(whole, ids[owner], _LAST_ID)[order]
    lowest = np.repeat(np.minimum.reduceat(own, group), np.diff(np.append(group, len(order))))
    repeated = np.zeros(len(text), bool)
    repeated[order] = own > lowest
    repeated &= whole
    edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False))
    first, last = edges[::2], edges[1::2]
    return owner[first], first - starts[owner[first]], last - first + length - 1


def _without_removed(removed: pa.Table, folder: str, id_col: str) -> pa.Table:
    shard = _Shard(folder, removed.column("shard")[0].as_py())
    at, size = removed.column("at").to_numpy(), removed.column("size").to_numpy()
    change = np.zeros(len(shard.data) + 1, np.int32)
    np.add.at(change, at, 1)
    np.add.at(change, at + size, -1)
    gone = np.cumsum(change[:-1], dtype=np.int32) > 0
    bound = np.zeros(len(gone) + 1, bool)
    bound[shard.bounds] = True
    now, before = np.append(gone, False), np.insert(gone, 0, False)
    first, last = np.flatnonzero(now & (~before | bound)), np.flatnonzero(before & (~now | bound))
    owner = np.searchsorted(shard.bounds, first, side="right") - 1
    offset = shard.bounds[owner]
    spans = pa.StructArray.from_arrays([pa.array(first - offset), pa.array(last - offset)], ["from", "to"])
    spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(len(shard.ids) + 1)).astype(np.int32)), spans)
    kept = np.append(np.int32(0), np.cumsum(~gone, dtype=np.int32))[shard.bounds]
    texts = pa.Array.from_buffers(pa.binary(), len(shard.ids), [None, pa.py_buffer(kept), pa.py_buffer(shard.data[~gone])])
    return pa.table([shard.ids, pa.array(np.diff(shard.bounds)), spans, texts], [id_col, "n_bytes", "spans", "kept"])
