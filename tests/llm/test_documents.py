"""Document operators against brute force, on rows made up for the tests."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from fieldstats.llm import decontamination, language_model, licenses, pieces, sharding, simhash, toxicity

SCHEMA = "doc_id long, text string, score string, row string"
SYLLABLES = ["the", "ra", "Ti", "on", "éa", "wh", "er", "9x"]


def made_up_texts(count: int, seed: int = 1) -> list[str | None]:
    rng = random.Random(seed)
    word = lambda: "".join(rng.choices(SYLLABLES, k=rng.randint(1, 2)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 60))) for _ in range(count)]
    near = [t + "." for t in texts[:5]] + [texts[0].replace(" ", "\n", 1), texts[1].upper()]
    return [*texts, *near, None, "", "   ", "a", "a", "one\t two", "x" * 5_000, "ß▁ 😀\x00", " ".join(["same"] * 300)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "own", None) for i, t in enumerate(made_up_texts(60))]
    rows += [(None, "no id", "own", None), rows[3], rows[3], (3, "another text with the same id", "own", "r")]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def expected_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_brute_force(spark, docs):
    marked = simhash.add_fingerprint(docs)
    rows = docs.collect()
    found = Counter((r.doc_id, r.fingerprint & (2**64 - 1)) for r in marked.collect())
    assert found == Counter((r.doc_id, expected_fingerprint(r.text)) for r in rows)
    prints = {f for _, f in found}
    group = {f: f for f in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (a ^ b).bit_count() <= 4:
                group[a] = group[b] = min(group[a], group[b])
    lowest = defaultdict(list)
    for doc_id, f in found:
        lowest[group[f]].append(doc_id)
    expected = {f: min((d for d in lowest[group[f]] if d is not None), default=None) for f in prints}
    assert {r.fingerprint & (2**64 - 1): r.component_id for r in simhash.fingerprint_groups(marked).collect()} == expected
    assert simhash.fingerprint_groups(simhash.add_fingerprint(empty(spark))).count() == 0
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group.values()))


def test_links_of_a_crowded_neighbourhood(spark):
    rng = random.Random(7)
    prints = {rng.getrandbits(63) for _ in range(200)}
    middle = rng.getrandbits(63)
    prints |= {middle ^ (1 << a) ^ (1 << b) for a in range(40) for b in range(40)}
    table = spark.createDataFrame([(f,) for f in prints], "fingerprint long")
    for block_rows in (20_000, 100):
        links = simhash._links(table, 4, block_rows).collect()
        assert all((r.src ^ r.dst).bit_count() <= 4 for r in links)
        group = {f: f for f in prints}

        def top(f):
            while group[f] != f:
                f = group[f]
            return f

        for r in links:
            group[top(r.src)] = top(r.dst)
        near = [f for f in prints if (f ^ middle).bit_count() <= 2]
        assert len({top(f) for f in near}) == 1
        if block_rows == 20_000:
            assert len(links) < 40 * len(near)


def expected_contamination(text, items, window):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or ""))
    doc, hit, met = words(text), set(), set()
    for item_id, item in items:
        item = words(item)
        size = min(window, len(item))
        for s in range(len(item) - size + 1) if size else ():
            for at in range(len(doc) - size + 1):
                if doc[at : at + size] == item[s : s + size]:
                    hit.update(range(at, at + size))
                    met.add(str(item_id))
    return len(doc), len(hit), sorted(met)


def test_contamination_matches_brute_force(spark, docs):
    texts = made_up_texts(60)
    items = [(1, " ".join(texts[4].split()[:6])), (2, texts[5]), (10, "same same same same same same"), (3, None), (4, "..."), (5, "RA"), (6, texts[7] + " unseen " + texts[8]), (2, texts[9])]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.contamination(docs, table, window=5).collect()
    expected = Counter((r.doc_id, *map(str, expected_contamination(r.text, items, 5))) for r in docs.collect())
    assert Counter((r.doc_id, str(r.n_words), str(r.n_hit), str(r.item_ids)) for r in found) == expected
    assert all(r.contaminated == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) for r in found)
    clean = decontamination.drop_contaminated(docs, table, window=5)
    assert clean.columns == docs.columns and clean.count() == sum(not r.contaminated for r in found)
    assert decontamination.drop_contaminated(docs, table.limit(0)).count() == docs.count()
    assert decontamination.contamination(empty(spark), table).count() == 0


def test_terms_near_each_other(spark):
    docs = spark.createDataFrame([(1, "a b c d e f g"), (2, "g f e"), (3, "a x x x x x g")], "doc_id long, text string")
    terms = decontamination.item_terms(spark.createDataFrame([(1, "g e"), (2, "a g"), (3, "a zz")], "item_id long, text string"))
    index = decontamination.build_index(docs, terms)
    names = {r.row: r.doc_id for r in index.where("term_id = -1").collect()}
    found = {(names[r.row], r.item.item_id) for r in decontamination.proximity_matches(index, terms, 2).collect()}
    assert found == {(1, 1), (2, 1)}


def expected_scores(train, texts):
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")) + ["</s>"]
    single, pair = Counter(), Counter()
    for t in train:
        words = split(t)
        single.update(words)
        pair.update(zip(["</s>", *words], words))
    total, kinds = sum(single.values()), len(single)
    before, after = Counter(v for _, v in pair), defaultdict(list)
    for (u, _), c in pair.items():
        after[u].append(c)
    steps = lambda counts: language_model._discounts(*(sum(c == k for c in counts) for k in (1, 2, 3, 4)))
    d, e = steps(pair.values()), steps(before.values())
    spare = sum(e[min(c, 3)] for c in before.values()) / len(pair)
    lower = lambda v: (max(before[v] - e[min(before[v], 3)], 0) if v in before else 0) / len(pair) + spare / (kinds + 1)

    def chance(u, v):
        if u not in single:
            return lower(v)
        c = pair[u, v]
        return (c - d[min(c, 3)]) / single[u] + sum(d[min(x, 3)] for x in after[u]) / single[u] * lower(v)

    assert sum(chance("the", v) for v in [*single, "unseen"]) == pytest.approx(1)
    for t in texts:
        words = split(t)
        base = sum(math.log10((single[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        yield len(words), sum(w in single for w in words), base, sum(math.log10(chance(u, v)) for u, v in zip(["</s>", *words], words))


def test_language_model_matches_plain_counting(spark, docs, monkeypatch):
    monkeypatch.setattr(language_model, "PAIRS_AT_ONCE", 200)
    train = docs.where("doc_id % 4 <> 0")
    model = language_model.train(train)
    rows = docs.select("doc_id", "text").collect()
    expected = sorted(zip([str(r.doc_id) for r in rows], expected_scores([r.text for r in train.collect()], [r.text for r in rows])))
    found = sorted((str(r.doc_id), (r.n_tokens, r.n_known, r.base_score, r.score)) for r in language_model.score(docs, model).collect())
    for (a, x), (b, y) in zip(found, expected, strict=True):
        assert a == b and x == pytest.approx(y, rel=1e-9)
    nothing = language_model.train(empty(spark))
    assert {r.score for r in language_model.score(docs, nothing).collect()} == {0.0}


def test_pieces_restore_every_text_and_match_the_library(spark, docs):
    from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

    path = pieces.default_vocabulary()
    table = pieces.read_pieces(path)
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = 1  # the same pieces and scores, cut as a unigram model
    for i, piece in enumerate(model.pieces):
        if piece.type in (1, 4):
            piece.type, piece.score = 1, table.scores[i]
    library = SentencePieceProcessor(model_proto=model.SerializeToString())
    encoded = pieces.encode(docs, path)
    score = lambda ids: sum(table.scores[i] for i in ids)
    for r in encoded.collect():
        assert r.restored and (r.piece_ids is None) == (r.text is None)
        if r.text and "▁" not in r.text:
            assert score(r.piece_ids) >= score(library.encode(r.text)) - 0.01
    decoded = pieces.decode(encoded.withColumnRenamed("text", "before"), path)
    assert decoded.where("not (text <=> before)").count() == 0
    assert pieces.encode(empty(spark), path).count() == 0


def test_cutting_chunks_needs_little_memory_and_no_certain_stretches(monkeypatch):
    import random
    import tracemalloc

    table = pieces.read_pieces(pieces.default_vocabulary())
    draw = random.Random(5)
    # Words made up for the test, a text without spaces, and characters that no piece covers.
    words = ["".join(draw.choices("aeinorstäß漢\U0001f9ff", k=draw.randint(1, 12))) for _ in range(60_000)]
    chunks = [w.encode() for w in sorted(set(words))] + ["".join(words[:300]).encode()]
    tracemalloc.start()
    ids, sizes = pieces.cut_chunks(table, chunks)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 90 * sum(map(len, chunks))
    monkeypatch.setattr(pieces, "STRETCH", 1 << 30)
    whole = pieces.cut_chunks(table, chunks)
    assert (ids == whole[0]).all() and (sizes == whole[1]).all()


def test_licences(spark):
    rows = [(1, "Some words.\n  released UNDER the MIT license!\nmore"), (2, licenses.TEMPLATES["GPL-3.0"]), (3, None), (4, ""), (5, "the license"), (6, "Released under the MIT License.\nLicensed under CC BY-NC 4.0."), (6, "x\n" * 5_000)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.licenses) for r in found) == [(1, ["MIT"]), (2, ["GPL-3.0"]), (3, []), (4, []), (5, []), (6, []), (6, ["CC-BY-NC-4.0", "MIT"])]

    def likeness(text, template):
        """Of the likest run of words."""
        pairs = lambda t: [w for words in [re.findall(r"[^\W_]+", t.lower())] for w in zip(words, words[1:])]
        own, known = pairs(text), set(pairs(template))
        runs = (set(own[a:b]) for a in range(len(own)) for b in range(a + 1, len(own) + 1))
        return max((2 * len(run & known) / (len(run) + len(known)) for run in runs), default=0)

    rng = random.Random(5)
    lines = [t.replace("License", "Licence").replace("work", "book") for t in licenses.TEMPLATES.values()]
    words = " ".join(licenses.TEMPLATES.values()).split()[:12]
    lines += [" ".join(rng.choices(words, k=60)) for _ in range(30)] + ["under the MIT x " * 12]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    for least in (0.5, 0.8):
        for r in licenses.find_licenses(table, templates=licenses.TEMPLATES, least=least).collect():
            alike = {name: likeness(lines[r.doc_id], t) for name, t in licenses.TEMPLATES.items()}
            assert r.licenses == sorted(name for name, x in alike.items() if x >= least)
            assert (r.likeness or 0) == pytest.approx(max(alike.values()) if r.licenses else 0)


def test_licences_within_paragraphs_and_whole_texts(spark):
    mit, gpl = licenses.TEMPLATES["MIT"], licenses.TEMPLATES["GPL-3.0"]
    texts = [f"The tool sorts lists of names by length. {mit} It was written in spring.", "Hello. " + gpl.replace("GNU ", "GNU\n")]
    texts += [f"Copyright 2020 A. Person\n\n{t}\nint main;" for t in licenses.FULL_TEXTS.values()]
    expected = ["MIT", "GPL-3.0", *licenses.FULL_TEXTS]
    found = licenses.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.best, r.likeness) for r in found} == {i: (name, 1.0) for i, name in enumerate(expected)}


def test_shards_are_even_and_keep_copies_together(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 100)
    texts = [f"alone {i}" for i in range(600)] + [f"pair {i // 3}" for i in range(300)] + ["crowd"] * 450 + [None] * 5
    docs = spark.createDataFrame([(i % 1200, t, i) for i, t in enumerate(texts)], "doc_id long, text string, shard long")
    rows = sharding.balanced_shards(docs, docs.text, shards=8).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and max(counts.values()) - min(counts.values()) <= 1
    for shard, count in counts.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(count))
    places = defaultdict(set)
    for r in rows:
        places[r.text].add(r.shard)
    split = sum(len(v) > 1 for k, v in places.items() if (k or "").startswith("pair"))
    assert split <= 5 and len(places["crowd"]) <= 5
    assert sharding.balanced_shards(docs.limit(0), docs.text).count() == 0


def test_shards_of_copies_only(spark, monkeypatch):
    monkeypatch.setattr(sharding, "ROWS_PER_BUCKET", 100)
    monkeypatch.setattr(sharding, "ROWS_PER_CELL", 100)
    texts = [f"pair {i // 2}" for i in range(400)] + [f"seven {i // 7}" for i in range(350)] + ["crowd"] * 453
    random.Random(2).shuffle(texts)
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    rows = sharding.balanced_shards(docs, docs.text, shards=8).collect()
    counts = Counter(r.shard for r in rows)
    assert len(rows) == len(texts) and set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    places = defaultdict(set)
    for r in rows:
        places[r.text].add(r.shard)
    assert sum(len(v) - 1 for v in places.values()) <= 7  # one for each cut between shards


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices(["ba", "ne", "ti", "ro", "lu", "sha"], k=rng.randint(1, 4))) for _ in range(400)]
    insults = ["grumblok", "zwackel", "pfuiteufel"]  # made up for the test

    def row(i):
        bag = rng.choices(words, k=rng.randint(5, 40))
        if i % 4 == 0:
            bag.insert(rng.randrange(len(bag)), rng.choice(insults))
        return " ".join(bag), int(i % 4 == 0)

    table = spark.createDataFrame([row(i) for i in range(800)] + [(None, 0), ("", None), ("x", 7)], "text string, toxic int")
    model = toxicity.train(table)
    odd = [("ba ne grum-blok ti", 1), ("lu z.w.a.c.k.e.l", 1), ("ti ro g r u m b l o k sha", 1), (None, 0), ("", 0), ("\t\n", 0), ("lu" * 9_000, 0)]
    held_out = spark.createDataFrame([row(i) for i in range(400)] + odd, "text string, score int")
    rows = toxicity.score(held_out.withColumnRenamed("score", "toxic"), model, keep_text=True).collect()
    wrong = [r for r in rows if (r.score >= 0.5) != bool(r.toxic)]
    assert len(wrong) <= 4, wrong
    assert all(0 <= r.score <= 1 for r in rows)
    assert toxicity.score(held_out, toxicity.train(table.where("toxic = 0"))).where("score >= 0.5").count() == 0


def test_labelled_texts_are_drawn_by_id(spark):
    """Every label that is 0 or 1 counts while there are few, and no more than wanted of many."""
    docs = spark.createDataFrame([(i, f"text {i}", "", "") for i in range(3_000)] + [(None, "no id", "", "")], SCHEMA)
    labels = [(i, i % 3 if i % 3 < 2 else None) for i in range(3_000)] + [(9_999, 1), (None, 1), (5_000, 7)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    everything = toxicity.draw_labelled(docs, labels)
    assert {(r.doc_id, r.toxic) for r in everything.collect()} == {(i, i % 3) for i in range(3_000) if i % 3 < 2}
    few = toxicity.draw_labelled(docs, labels.where("doc_id < 3000"), rows=40)
    assert dict(few.groupBy("toxic").count().collect()) == {0: 40, 1: 40}
    assert toxicity.draw_labelled(docs, labels.limit(0)).count() == 0
