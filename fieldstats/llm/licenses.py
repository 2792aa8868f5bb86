"""Licence notices and licence texts within texts, by likeness to templates.

A run of words and a template are compared in lower case by the Dice
coefficient of their distinct word bigrams: twice the bigrams they share, over
the bigrams of both. Every run of a text counts, wherever it starts and ends, so
a notice is found inside a paragraph and across line breaks.

Few runs have to be looked at. One that is like a template holds most of its
bigrams, so texts without these are left out at once, and the likest runs begin
where bigrams of the template begin.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from importlib.resources import files
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldstats.llm.batches import text_slices

#: Short notices by which works name their licence, by SPDX identifier.
TEMPLATES: dict[str, str] = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}

#: Whole licence texts, by SPDX identifier.
FULL_TEXTS: dict[str, str] = {
    file.name.removesuffix(".txt"): file.read_text(encoding="utf-8")
    for file in sorted(files("fieldstats.llm").joinpath("license_texts").iterdir(), key=lambda file: file.name)
}

_WORD = re.compile(r"[^\W_]+")
_NEVER = -(1 << 60)


def _words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def _likest_run(last: np.ndarray, following: np.ndarray, inside: np.ndarray, size: int, least: float) -> float:
    """The largest Dice coefficient of any run of a text's bigrams with a
    template of ``size`` bigrams, if it is ``least`` or more.

    ``inside`` tells which bigrams the template has; ``last`` and ``following``
    are the places where the same bigram stands before and after.
    """
    needed = int(np.ceil(size * least / (2 - least) - 1e-9))
    spare = 2 * size * (1 / least - 1) + 1e-9  # other bigrams that a run may have
    starts = np.flatnonzero(inside)
    if len(starts) < max(needed, 1):
        return 0.0
    # Bigrams of the template in a row belong together. A run that has all of
    # them again further on is as good without them.
    heads = np.flatnonzero(np.r_[True, np.diff(starts) > 1])
    ends = np.maximum.reduceat(following[starts], heads)
    # A run has room for so many others only before it holds what it needs.
    reach = 4 * size
    others = np.r_[0, np.cumsum(~inside & (last < np.arange(len(last)) - reach))]
    full = starts[np.minimum(heads + needed - 1, len(starts) - 1)]
    fits = others[np.minimum(full, starts[heads] + reach)] - others[starts[heads]] <= spare
    fits &= heads + needed <= len(starts)
    best = 0.0
    for start, end in zip(starts[heads[fits]].tolist(), ends[fits].tolist()):
        length = 2 * size + 16
        while True:
            part = slice(start, min(end, start + length))
            new = last[part] < start
            other = np.cumsum(new & ~inside[part])
            if part.stop == end or other[-1] > spare:
                break
            length *= 2
        shared = np.cumsum(new & inside[part])
        best = max(best, float((2.0 * shared / (shared + other + size)).max()))
        if best == 1:
            break
    return best if best >= least else 0.0


class _Finder:
    def __init__(self, templates: list[tuple[str, str]], least: float):
        self.least = least
        split = [(name, _words(text)) for name, text in templates]
        split = [(name, words) for name, words in split if words]
        self.names = [name for name, _ in split]
        self.ids = {word: i for i, word in enumerate(dict.fromkeys(chain.from_iterable(words for _, words in split)))}
        # A template of one word has no bigram; the word itself is sought.
        self.single = {i: words[0] for i, (_, words) in enumerate(split) if len(words) == 1}
        pairs = [np.unique(self._keys(np.array([self.ids[w] for w in words]))) for _, words in split]
        self.keys = np.unique(np.concatenate([*pairs, np.empty(0, np.int64)]))
        self.has = np.array([np.isin(self.keys, p) for p in pairs]).reshape(len(pairs), -1)
        self.sizes = self.has.sum(axis=1)

    def _keys(self, ids: np.ndarray) -> np.ndarray:
        return ids[:-1] * len(self.ids) + ids[1:]

    def find(self, texts: list[str | None]) -> list[list[tuple[float, str]]]:
        """For each text: (likeness, licence) of the templates it has."""
        found: list[list[tuple[float, str]]] = [[] for _ in texts]
        words = [_words(text) for text in texts]
        sizes = np.array([len(w) for w in words], np.int64)
        for i, word in self.single.items():
            for at, own in enumerate(words):
                if word in own:
                    found[at].append((1.0, self.names[i]))
        if not len(self.keys) or not sizes.sum():
            return found
        ids = np.fromiter(map(self.ids.get, chain.from_iterable(words), repeat(-1)), np.int64, sizes.sum())
        text = np.repeat(np.arange(len(texts)), sizes)
        known = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0) & (text[:-1] == text[1:]))
        key = ids[known] * len(self.ids) + ids[known + 1]
        place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        hit = self.keys[place] == key
        pair = np.full(len(ids), -1)
        pair[known[hit]] = place[hit]
        distinct = np.unique(text[known[hit]] * len(self.keys) + place[hit])
        owner, distinct = np.divmod(distinct, len(self.keys))
        enough = self.sizes * self.least / (2 - self.least) - 1e-9
        possible = np.array([np.bincount(owner[has[distinct]], minlength=len(texts)) for has in self.has]) >= np.maximum(enough, 1)[:, None]
        starts = np.cumsum(sizes) - sizes
        for at in np.flatnonzero(possible.any(axis=0)).tolist():
            own: dict[str, int] = {}
            numbers = np.array([own.setdefault(w, len(own)) for w in words[at]])
            codes = numbers[:-1] * len(own) + numbers[1:]
            order = np.argsort(codes, kind="stable")
            again = np.flatnonzero(codes[order[1:]] == codes[order[:-1]])
            last, following = np.full(len(codes), _NEVER), np.full(len(codes), len(codes))
            last[order[again + 1]], following[order[again]] = order[again], order[again + 1]
            here = pair[starts[at] : starts[at] + len(codes)]
            for i in np.flatnonzero(possible[:, at]).tolist():
                likeness = _likest_run(last, following, (here >= 0) & self.has[i][here], int(self.sizes[i]), self.least)
                if likeness:
                    found[at].append((likeness, self.names[i]))
        return found


def find_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: Mapping[str, str] | None = None, least: float = 0.8
) -> DataFrame:
    """One row per document: ``doc_id``, ``licenses`` (identifiers found,
    sorted), ``best`` (the likest, or null) and ``likeness`` (its Dice
    coefficient, or null).

    Without ``templates``, both short notices and whole licence texts are
    sought. A null or empty text has no licence. Of equally like templates the
    first by name is the best. Equal rows get a result each.
    """
    known = [*TEMPLATES.items(), *FULL_TEXTS.items()] if templates is None else list(templates.items())
    fields = [T.StructField("licenses", T.ArrayType(T.StringType())), T.StructField("best", T.StringType()), T.StructField("likeness", T.DoubleType())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(known, least)
        for batch in batches:
            for part in text_slices(batch, "text"):
                found = finder.find(part.column("text").to_pylist())
                best = [min(f, key=lambda x: (-x[0], x[1]), default=(None, None)) for f in found]
                columns = [
                    pa.array([sorted({name for _, name in f}) for f in found], pa.list_(pa.string())),
                    pa.array([name for _, name in best], pa.string()), pa.array([likeness for likeness, _ in best], pa.float64()),
                ]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], ["doc_id", *(f.name for f in fields)])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, T.StructType([rows.schema["doc_id"], *fields]))
