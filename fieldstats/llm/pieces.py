"""SentencePiece encoding and decoding of texts.

A piece vocabulary is read from a model file and its pieces are laid out in a
double-array trie. A text is cut into pieces by the Viterbi algorithm: of all
ways to write it as a row of pieces, the one with the largest sum of log
scores. A character that no piece covers is written as its UTF-8 bytes, each
of which has a piece of its own, so decoding gives back every text exactly.

Spaces are kept in the pieces as a marker. No piece holds a marker after
another character, so a text falls into chunks (spaces, then other characters)
that can be cut independently, and each distinct chunk is cut only once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from fieldstats.llm.batches import text_slices, utf8_texts

SPACE_MARKER = "▁"
#: How much worse than the worst piece an uncovered character scores.
UNKNOWN_PENALTY = 10.0
#: Distinct chunks whose pieces a task remembers; the memory starts anew beyond it.
REMEMBERED_CHUNKS = 300_000
#: The same for the pieces of those chunks, as chunks without spaces can be long.
REMEMBERED_PIECES = 2_000_000
#: Characters whose pieces are weighed at once, and bytes of text encoded at once.
#: Each needs a few hundred bytes of working memory.
STRETCH = 1 << 16
SLICE_BYTES = 1 << 20


@dataclass
class PieceTable:
    """A vocabulary as arrays that every task can read."""

    pieces: list[bytes]  # what each id stands for, with plain spaces
    scores: np.ndarray  # log score by id
    byte_ids: np.ndarray  # id of the piece for each byte value
    base: np.ndarray  # double-array trie: child of node n by byte b is base[n] + b ...
    check: np.ndarray  # ... if check of that place is n
    value: np.ndarray  # id of the piece that ends at a node, or -1
    breaks: bytes  # white space found in no piece, always a chunk of its own


def read_pieces(path: str) -> PieceTable:
    """The vocabulary of a SentencePiece model file.

    A unigram model's own log scores are used. Where the model holds merge
    ranks instead, the log score of rank r is -log(r + 1), as word
    frequencies fall off with rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    scores = {i: model.get_score(i) for i in plain}
    usual = [s for s in scores.values() if s > -1e8]
    if usual and all(float(s).is_integer() for s in usual):
        scores = {i: -float(np.log(rank + 2)) for rank, i in enumerate(plain)}
    by_byte = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
    if len(by_byte) != 256:
        raise ValueError("the vocabulary has no piece for every byte")
    texts = {i: model.id_to_piece(i).replace(SPACE_MARKER, " ").encode() for i in plain}
    return piece_table(texts, scores, by_byte, len(ids))


def piece_table(texts: dict[int, bytes], scores: dict[int, float], byte_ids: dict[int, int], size: int) -> PieceTable:
    """Arrays for pieces given by id; other ids decode to nothing, byte ids to their byte."""
    if any(b" " in t.lstrip(b" ") for t in texts.values()):
        raise ValueError("a piece has a space after another character")
    pieces = [b""] * size
    log_scores = np.zeros(size)
    for i, text in texts.items():
        pieces[i], log_scores[i] = text, scores[i]
    for byte, i in byte_ids.items():
        pieces[i] = bytes([byte])
    base, check, value = _double_array(texts)
    breaks = bytes(b for b in b"\t\n\r" if not any(b in t for t in texts.values()))
    lowest = min(scores.values(), default=0.0)
    table = PieceTable(pieces, log_scores, np.array([byte_ids[b] for b in range(256)]), base, check, value, breaks)
    table.unknown = lowest - UNKNOWN_PENALTY
    return table


def _double_array(texts: dict[int, bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    children: list[dict[int, int]] = [{}]
    ends = {}
    for i, text in texts.items():
        node = 0
        for byte in text:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ends[node] = i
    room = 2 * len(children) + 1024
    base, check, value = [0] * room, [-1] * room, [-1] * room
    check[0] = -2  # taken, and no node's child
    place = {0: 0}
    tried = [1] * 257  # where the search for so many children left off
    for node, below in enumerate(children):  # parents come before their children
        at = place[node]
        value[at] = ends.get(node, -1)
        if not below:
            continue
        first = min(below)
        start = max(first, tried[len(below)])
        while any(check[start - first + b] != -1 for b in below):
            start += 1
            if start + 257 >= len(check):
                base += [0] * room
                check += [-1] * room
                value += [-1] * room
        base[at] = start - first
        tried[len(below)] = start
        for byte, child in below.items():
            check[start - first + byte] = at
            place[child] = start - first + byte
    size = max(place.values()) + 257
    pad = lambda a, fill: np.array((a + [fill] * 257)[:size], np.int32)
    return pad(base, 0), pad(check, -1), pad(value, -1)


def cut_chunks(table: PieceTable, chunks: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Best pieces of each chunk: all their ids in a row, and how many each has."""
    # 0xFF never occurs in UTF-8: as a separator it ends every trie walk.
    text = np.frombuffer(b"\xff".join(chunks) + b"\xff", np.uint8)
    stops = np.flatnonzero(text == 0xFF)
    starts = np.r_[0, stops[:-1] + 1]
    heads = np.flatnonzero(((text & 0xC0) != 0x80) & (text != 0xFF))
    char_ends = np.r_[heads[1:], len(text)]
    char_ends = np.minimum(char_ends, stops[np.searchsorted(stops, heads)])

    # Best way to reach each place: its score, and the last piece with its length.
    best = np.full(len(text) + 1, -np.inf)
    best[starts] = 0.0
    last = np.full(len(text) + 1, -1, np.int32)
    width = np.zeros(len(text) + 1, np.int32)
    # A way only leads forward, so all pieces that start in one stretch of text
    # can be weighed and dropped before those of the next are looked up.
    for i in range(0, len(heads), STRETCH):
        start, length, piece, score = _pieces_at(table, text, heads[i : i + STRETCH], char_ends[i : i + STRETCH])
        depth = start - starts[np.searchsorted(stops, start)]
        order = np.argsort(depth, kind="stable")
        start, length, piece, score, depth = (x[order] for x in (start, length, piece, score, depth))
        cuts = np.r_[np.flatnonzero(np.r_[True, depth[1:] != depth[:-1]]), len(depth)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            reach = best[start[a:b]] + score[a:b]
            end = start[a:b] + length[a:b]
            better = reach > best[end]
            end = end[better]
            best[end] = reach[better]
            last[end] = piece[a:b][better]
            width[end] = length[a:b][better]

    # The chosen pieces, written at the places where they start.
    chosen = np.full(len(text), -1, np.int32)
    end, first = stops[stops > starts], starts[stops > starts]
    while end.size:
        begin = end - width[end]
        known = last[end] >= 0
        chosen[begin[known]] = last[end[known]]
        for k in range(4):
            more = ~known & (width[end] > k)
            chosen[begin[more] + k] = table.byte_ids[text[begin[more] + k]]
        going = begin > first
        end, first = begin[going], first[going]
    taken = np.cumsum(np.r_[0, chosen >= 0])
    return chosen[chosen >= 0], (taken[stops] - taken[starts]).astype(np.int64)


def _pieces_at(table: PieceTable, text: np.ndarray, heads: np.ndarray, char_ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, length, id and score of every piece that starts at one of the
    characters ``heads``; a character that is no piece itself gets the id -1."""
    at, node, found = heads, np.zeros(len(heads), np.int64), []
    step = 0
    while at.size:
        byte = text[at + step]
        child = table.base[node] + byte.astype(np.int64)
        alive = table.check[child] == node
        alive &= byte != 0xFF
        at, node = at[alive], child[alive]
        step += 1
        piece = table.value[node]
        ends = piece >= 0
        found.append((at[ends], np.full(int(ends.sum()), step), piece[ends]))
    start, length, piece = (np.concatenate(x).astype(np.int64) for x in zip(*found))
    own = np.searchsorted(heads, start)
    single = np.zeros(len(heads), bool)
    single[own[start + length == char_ends[own]]] = True
    bare = ~single
    score = np.r_[table.scores[piece], np.full(int(bare.sum()), table.unknown)]
    start = np.r_[start, heads[bare]]
    length = np.r_[length, (char_ends - heads)[bare]]
    return start, length, np.r_[piece, np.full(int(bare.sum()), -1)], score


def _ragged(pool: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Stretches of ``pool``, one after another."""
    ends = np.cumsum(size)
    where = np.repeat(begin - (ends - size), size)
    return pool[where + np.arange(len(where))]


class Encoder:
    """Encodes texts inside a task and remembers the chunks it has cut."""

    def __init__(self, table: PieceTable):
        self.table = table
        breaks = re.escape(table.breaks)
        self.split = re.compile(rb"[%b]| *[^ %b]+| +" % (breaks, breaks) if breaks else rb" *[^ ]+| +").findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.pool, self.begin, self.size = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All piece ids in a row, and the number of ids of each text."""
        if len(self.known) > REMEMBERED_CHUNKS or len(self.pool) > REMEMBERED_PIECES:
            self._forget()
        chunks = [self.split(b" " + t) if t else [] for t in texts]
        new = list({c for row in chunks for c in row}.difference(self.known))
        if new:
            ids, size = cut_chunks(self.table, new)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
            self.begin = np.r_[self.begin, len(self.pool) + np.cumsum(size) - size]
            self.size = np.r_[self.size, size]
            self.pool = np.r_[self.pool, ids]
        counts = np.array([len(row) for row in chunks], np.int64)
        at = np.fromiter(map(self.known.__getitem__, (c for row in chunks for c in row)), np.int64, int(counts.sum()))
        ids = _ragged(self.pool, self.begin[at], self.size[at])
        total = np.r_[0, np.cumsum(self.size[at])]
        ends = np.cumsum(counts)
        return ids, total[ends] - total[ends - counts]


class Decoder:
    """Turns piece ids back into texts inside a task."""

    def __init__(self, table: PieceTable):
        self.pool = np.frombuffer(b"".join(table.pieces), np.uint8)
        self.size = np.array([len(p) for p in table.pieces], np.int64)
        self.begin = np.cumsum(self.size) - self.size

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
        """Ids outside the vocabulary stand for nothing."""
        inside = (ids >= 0) & (ids < len(self.size))
        ids = np.where(inside, ids, 0)
        size = np.where(inside, self.size[ids], 0)
        data = _ragged(self.pool, self.begin[ids], size).tobytes()
        total = np.r_[0, np.cumsum(size)]
        ends = np.cumsum(counts)
        texts = (data[a:b] for a, b in zip(total[ends - counts].tolist(), total[ends].tolist()))
        return [t[1:] if t[:1] == b" " else t for t in texts]


def encode(docs: DataFrame, vocabulary: str, text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` plus ``piece_ids`` (the text's pieces) and ``restored``
    (whether decoding them gives exactly the text again).

    ``vocabulary`` is the path of a SentencePiece model file with byte pieces,
    read where the job is started. A null text has null ids and is
    ``restored``; an empty one has none. Input columns with the names of the
    new ones are replaced; ``keep_text=False`` leaves the text out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_pieces(vocabulary))
    new = ("piece_ids", "restored")
    kept = [f for f in docs.schema if f.name not in new and (keep_text or f.name != text_col)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, decoder = Encoder(shared.value), Decoder(shared.value)
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                column = part.column(text_col)
                texts = utf8_texts(column)
                ids, counts = encoder.encode(texts)
                same = [a == b for a, b in zip(decoder.decode(ids, counts), texts)]
                offsets = pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32), mask=np.r_[column.is_null().to_numpy(zero_copy_only=False), False])
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), lists, pa.array(same)], [*names, *new])

    schema = T.StructType([*kept, T.StructField("piece_ids", T.ArrayType(T.IntegerType())), T.StructField("restored", T.BooleanType())])
    columns = list(dict.fromkeys([*names, text_col]))
    return docs.select(*(f"`{n}`" for n in columns)).mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str, ids_col: str = "piece_ids", text_col: str = "text") -> DataFrame:
    """``encoded`` plus the text that its piece ids stand for.

    Null ids give a null text. Bytes that form no character are shown as the
    replacement character, and ids outside the vocabulary stand for nothing.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_pieces(vocabulary))
    kept = [f for f in encoded.schema if f.name != text_col]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(shared.value)
        for batch in batches:
            column = batch.column(ids_col)
            counts = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            ids = column.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            texts = [t.decode("utf-8", "replace") for t in decoder.decode(ids, counts)]
            text = pa.array(texts, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), text], [*names, text_col])

    return encoded.mapInArrow(run, T.StructType([*kept, T.StructField(text_col, T.StringType())]))


def default_vocabulary(folder: str | None = None) -> str:
    """The model file in ``folder``, by default the folder that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
