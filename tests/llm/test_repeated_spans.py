"""Removal of repeated byte strings against plain search, on texts made up for the tests."""

import random
import tempfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from fieldstats.llm import repeated_spans

SCHEMA = "doc_id long, text string, id string, shard string"


def expected(rows, length=50):
    lowest, order = {}, lambda doc: float("inf") if doc is None else doc
    texts = [(doc, (text or "").encode()) for doc, text, *_ in rows]
    for doc, text in texts:
        for i in range(len(text) - length + 1):
            piece = text[i : i + length]
            lowest[piece] = min(lowest.get(piece, float("inf")), order(doc))
    out = []
    for doc, text in texts:
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if lowest[text[i : i + length]] < order(doc):
                gone[i : i + length] = [True] * length
        cuts = [i for i in range(len(text) + 1) if (i < len(text) and gone[i]) != (i > 0 and gone[i - 1])]
        out.append((doc, len(text), tuple(zip(cuts[::2], cuts[1::2])), bytes(b for b, g in zip(text, gone) if not g)))
    return Counter(out)


def found(rows):
    return Counter((r.doc_id, r.n_bytes, tuple((s["from"], s["to"]) for s in r.spans), bytes(r.kept)) for r in repeated_spans.remove_repeats(rows).collect())


def made_up_rows(count, seed=2):
    rng = random.Random(seed)
    text = lambda size: "".join(rng.choices("abcdé \n", k=size))
    shared = [text(rng.choice([49, 50, 51, 70, 80, 400])) for _ in range(12)]
    rows = [(i, "".join(rng.choice([text(rng.randint(0, 90)), rng.choice(shared)]) for _ in range(rng.randint(0, 8))), "", "") for i in range(count)]
    rng.shuffle(rows)
    whole = rows[5][1]
    odd = [None, "", "x" * 3_000, "x" * 49, "x" * 50, "ab" * 300, "ba" * 90, whole, whole, shared[0] * 9, shared[0][:50]]
    return [*rows, *((count + i, t, None, None) for i, t in enumerate(odd)), (None, whole, "", ""), (None, whole[:200], "", ""), (3, whole, "", ""), (3, shared[4], "", "")]


@pytest.mark.parametrize("partitions", [1, 9])
def test_matches_plain_search(spark, partitions):
    rows = made_up_rows(150)
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(partitions)) == expected(rows)


def test_common_keys_are_dealt_string_by_string(monkeypatch):
    """The same result without Spark, in many small shards with few runs a key."""
    rows = made_up_rows(60, seed=9)
    folder = tempfile.mkdtemp(prefix="repeats-")
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", 2_000)
    monkeypatch.setattr(repeated_spans, "COMMON_TEXTS", 3)
    monkeypatch.setattr(repeated_spans, "ARRAY_BYTES", 3_000)
    docs = pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows])], ["id", "text"])
    names = list(repeated_spans._shards(iter([docs]), folder))
    listed = [repeated_spans._Runs(repeated_spans._Shard(folder, n), 50).listed(n, 1) for n in names]
    merged = repeated_spans._merge(pa.Table.from_batches(listed))
    assert len(names) > 5 and any(repeated_spans._COMPARED_SINGLY in fates for fates in merged.column("fates").to_pylist())
    runs = pa.concat_tables(repeated_spans._undecided(merged.slice(i, 1), folder, 50, 1) for i in range(len(names)))
    judged = pa.Table.from_batches(repeated_spans._judge(iter(runs.sort_by([("key", "ascending"), ("id", "ascending")]).to_batches(40)), 50))
    out = Counter()
    for name in names:
        own = judged.filter(pc.equal(judged.column("shard"), name))
        own = pa.concat_tables([own, pa.table([[name], [0], [0]], own.schema.names)])
        for row in repeated_spans._without_removed(own, folder, "id").to_pylist():
            out[row["id"], row["n_bytes"], tuple((s["from"], s["to"]) for s in row["spans"]), row["kept"]] += 1
    assert out == expected(rows)


def test_equal_passages_give_equal_runs_wherever_they_stand():
    passage = "".join(random.Random(4).choices("abcdefgh ", k=900)).encode()
    found = []
    for before in (b"", b"some other beginning, of another length "):
        text = np.frombuffer(before + passage, np.uint8)
        _, _, keys, texts = repeated_spans._runs(text, np.array([0, len(text)]), 50)
        found.append(set(zip(keys.tolist(), texts.tolist())))
    assert len(found[0] & found[1]) >= len(found[0]) - 1 > 20


def test_empty_table_and_short_strings(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == Counter()
    assert found(spark.createDataFrame([(1, "short", "", ""), (2, "short", "", "")], SCHEMA)) == Counter({(1, 5, (), b"short"): 1, (2, 5, (), b"short"): 1})
    with pytest.raises(ValueError):
        repeated_spans.remove_repeats(spark.createDataFrame([], SCHEMA), length=20)
