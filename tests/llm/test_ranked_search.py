"""Ranked search against plain scoring, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from fieldstats.llm import ranked_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS, QUERIES = "doc_id long, text string, score string, word string", "item_id long, text string, rank string"


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def expected(docs, queries, count=10):
    split = [(d[0], Counter(words(d[1]))) for d in docs]
    n, total = sum(bool(c) for _, c in split), sum(c.total() for _, c in split)
    df = Counter(w for _, c in split for w in c)
    asked = {}
    for item, text, *_ in queries:
        asked.setdefault(item, set()).update(words(text))
    out = []
    for item, terms in asked.items():
        scored = []
        for doc, c in split:
            m = 10 + 90 * c.total() * n // total if total else 0
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t])
            scored += [(-score, doc is None, doc)] if score else []
        out += [(item, rank + 1, doc, -minus) for rank, (minus, _, doc) in enumerate(sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:count])]
    return Counter(out)


def made_up_docs(count, seed=5):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["Ünder", "ñ", "9", "A1b"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [rng.choice([" ", ", ", "\n"]).join(rng.choices(vocabulary, weights, k=rng.randint(1, 120))) for _ in range(count)]
    odd = [None, "", " .,;", "w1", "w1", "W1", "w0 " * 5_000, texts[0], texts[0], "\x00é'é"]
    return [(i, t, "own", "own") for i, t in enumerate(texts + odd)] + [(None, "w2 w250", "", ""), (3, "w299 w299", "", "")]


@pytest.mark.parametrize("shard_bytes", [2_000, 32 << 20])
def test_ranks_match_plain_scoring(spark, shard_bytes):
    docs, rng = made_up_docs(400), random.Random(1)
    queries = [(i, " ".join(f"w{rng.randrange(300) if k % 2 else rng.randrange(20)}" for k in range(rng.randint(1, 40))), "") for i in range(40)]
    queries += [(100, None, ""), (101, "absent words", ""), (102, "w1 W1, w1", ""), (None, "ñ under", ""), (103, "w5", ""), (103, "w250 w5", "")]
    index = ranked_search.build_index(spark.createDataFrame(docs, DOCS).repartition(3), shard_bytes=shard_bytes)
    found = ranked_search.search(spark.createDataFrame(queries, QUERIES), index)
    assert Counter(tuple(r) for r in found.collect()) == expected(docs, queries)


def test_equal_scores_at_the_last_rank_and_more_ranks_than_documents(spark):
    docs = [(i, f"same words {'rare' if i % 9 == 0 else 'other'}", "", "") for i in range(60)] + [(None, "same words rare", "", ""), (5, None, "", "")]
    queries = [(1, "same words", ""), (2, "rare same", ""), (3, "other rare words same", "")]
    index = ranked_search.build_index(spark.createDataFrame(docs, DOCS).coalesce(1))
    for limit in (7, 100):
        found = ranked_search.search(spark.createDataFrame(queries, QUERIES), index, limit)
        assert Counter(tuple(r) for r in found.collect()) == expected(docs, queries, limit)


def test_words_come_with_the_place_of_their_text():
    texts = pa.array(["left out", None, "", " .,;", "Ab  c9, É-é\n", "\x00x", "x x"]).slice(1)
    found, text = ranked_search.words_of(texts)
    assert [w.decode() for w in found.to_pylist()] == ["ab", "c9", "É", "é", "x", "x", "x"]
    assert text.to_pylist() == [3, 3, 3, 3, 4, 5, 5]


def test_pairs_bound_what_their_words_add_together(spark):
    """Two common words that never meet are bounded by one of them."""
    docs = [(i, "left" if i % 2 else "right", "", "") for i in range(40)] + [(50, "rare left", "", "")]
    index = ranked_search.build_index(spark.createDataFrame(docs, DOCS).coalesce(1))
    row = spark.read.parquet(f"{index.folder}/maxima").first()
    shard = ranked_search._Shard(row.shard, index, np.array(row.most), np.array(row.pairs))
    left, right = shard.paired[b"left"], shard.paired[b"right"]
    assert shard._bounds([(700, None), (500, left), (400, right)]) == [1200, 500, 400, 0]


@pytest.mark.parametrize("times, documents", [(1, 500), (100, 50_000), (100, 80_000_000)])
def test_commonest_words_of_uneven_shards(spark, times, documents):
    """Many words are frequent in one shard only; among 80 million documents none is frequent."""
    rng = random.Random(3)
    rows = [(f"w{w}".encode(), times * rng.choice([1, 2, 30, 90 if w % 5 == shard else 3])) for shard in range(5) for w in range(200) if rng.random() < 0.8]
    total = Counter()
    for word, df in rows:
        total[word] += df
    found = ranked_search._commonest(spark.createDataFrame(rows, ranked_search.WORD_COUNTS), documents, 5)
    assert [(bytes(r.word), r.df) for r in found] == sorted(total.items(), key=lambda c: (-c[1], c[0]))[: ranked_search.PAIRED_WORDS]


def test_shards_of_repeated_tasks_do_not_count(spark):
    """A task that fails late has stored shards already, which its repetition stores again."""
    docs = [(1, "one two two", "", ""), (2, "two", "", ""), (3, None, "", "")]
    index = ranked_search.build_index(spark.createDataFrame(docs, DOCS).coalesce(1))
    left = pa.RecordBatch.from_pydict({"id": [1], "text": ["one two two"]})
    ranked_search._write_shard([left], index.folder)
    assert Counter(tuple(r) for r in ranked_search._word_counts(spark, index.folder).collect()) == Counter([(b"one", 1), (b"two", 2)])
    found = ranked_search.search(spark.createDataFrame([(1, "two one", "")], QUERIES), index)
    assert Counter(tuple(r) for r in found.collect()) == expected(docs, [(1, "two one")])


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], DOCS)
    index = ranked_search.build_index(nothing)
    assert ranked_search.search(spark.createDataFrame([(1, "w1", "")], QUERIES), index).count() == 0
    index = ranked_search.build_index(spark.createDataFrame([(1, None, "", ""), (2, "..", "", "")], DOCS))
    assert ranked_search.search(spark.createDataFrame([(1, "w1", "")], QUERIES), index).count() == 0
    index = ranked_search.build_index(spark.createDataFrame([(1, "w1", "", "")], DOCS))
    assert ranked_search.search(spark.createDataFrame([], QUERIES), index).count() == 0
