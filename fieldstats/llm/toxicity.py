"""Toxicity scores from a subsequence string-kernel support vector machine.

Two words are alike under the kernel if they share many three-letter
subsequences. A subsequence may have gaps; each place it spans scales its
weight down. So an insult stays close to itself with letters inserted,
repeated, or set apart by other signs.

A labelled sentence (or longer text) is a bag of words. Toxic ones are
represented by the words that tell them apart, clean ones by all their words.
The kernel is approximated by the Nystroem method: words are mapped to their
similarities with a few landmark words, and a linear machine is fitted there.
A machine of that form is a weight per three letters, so scoring a word takes
a few look-ups. A text scores as its worst word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldstats.llm.batches import text_slices, utf8_texts

#: Labelled rows of each label that the classifier is fitted on, at most.
TRAINING_ROWS = 4_000
#: Words that represent each label in the fit, at most.
TRAINING_WORDS = 12_000
LANDMARKS = 300
#: A subsequence spans at most so many places, and counts DECAY for each.
SPAN = 7
DECAY = 0.8
#: Scored words that a task remembers; the memory starts anew beyond it.
REMEMBERED_WORDS = 400_000

_LETTERS = 49
_EDGE = 48  # stands before and after each word
_CLASS = np.zeros(256, np.int64)  # 0: no letter, only takes up room
_CLASS[97:123] = range(1, 27)
_CLASS[10] = _EDGE
_CLASS[128:192] = 27 + np.arange(64) % 21  # the last byte tells accented letters apart
#: Letters written one by one, as in "a b c d", are read as one word.
_SPACED = re.compile(rb"(?<!\S)(?:[^\W\d_]\s){3,}[^\W\d_](?!\S)")
_TRIPLES = [(j, k) for k in range(2, SPAN) for j in range(1, k)]


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of all words in a row, each followed by a gap as wide as
    a subsequence, and the word that each place belongs to."""
    gap = b"\n" + b" " * SPAN + b"\n"
    text = np.frombuffer(b"\n" + gap.join(words) + gap, np.uint8)
    # The first byte of a two-byte letter takes no room of its own.
    keep = (text < 192)
    sizes = np.array([len(w) for w in words], np.int64) + SPAN + 2
    owner = np.r_[np.repeat(np.arange(len(words)), sizes), 0]
    return _CLASS[text[keep]], owner[keep]


def _subsequences(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape of gaps: owning words, three-letter codes, weight."""
    letter, owner = _letters(words)
    first = np.flatnonzero(letter)
    first = first[first < len(letter) - SPAN]
    for j, k in _TRIPLES:
        at = first[(letter[first + j] > 0) & (letter[first + k] > 0)]
        yield owner[at], (letter[at] * _LETTERS + letter[at + j]) * _LETTERS + letter[at + k], DECAY ** (k + 1)


def word_decisions(weights: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Sum of the weights of each word's subsequences, by the word's norm."""
    total, norm = np.zeros(len(words)), np.full(len(words), 1e-3)
    for owner, code, decay in _subsequences(words):
        total += np.bincount(owner, weights[code] * decay, len(words))
        norm += np.bincount(owner, minlength=len(words)) * decay**2
    return total / np.sqrt(norm)


def _features(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The subsequences that some of a few words have, and each word's normed
    counts of them."""
    found = list(_subsequences(words))
    codes = np.unique(np.concatenate([code for _, code, _ in found]))
    out, norm = np.zeros((len(words), len(codes))), np.full(len(words), 1e-3)
    for owner, code, decay in found:
        np.add.at(out, (owner, np.searchsorted(codes, code)), decay)
        norm += np.bincount(owner, minlength=len(words)) * decay**2
    return codes, out / np.sqrt(norm)[:, None]


def _similarities(codes: np.ndarray, landmarks: np.ndarray, words: list[bytes]) -> np.ndarray:
    total, norm = np.zeros((len(landmarks), len(words)), np.float32), np.full(len(words), 1e-3)
    column = np.full(_LETTERS**3, len(codes))
    column[codes] = np.arange(len(codes))
    weights = np.c_[landmarks, np.zeros(len(landmarks))]  # no landmark has the rest
    for owner, code, decay in _subsequences(words):
        at = column[code]
        for row, weight in zip(total, weights):
            row += np.bincount(owner, weight[at] * decay, len(words))
        norm += np.bincount(owner, minlength=len(words)) * decay**2
    return (total / np.sqrt(norm).astype(np.float32)).T


def _fit_words(toxic: list[bytes], clean: list[bytes]) -> np.ndarray:
    """Weight of each three-letter code and, last, the machine's offset."""
    half = LANDMARKS // 2
    spread = lambda words, n: [words[i] for i in np.unique(np.linspace(0, len(words) - 1, min(n, len(words))).astype(int))]
    codes, landmarks = _features(spread(toxic, half) + clean[: half // 2] + spread(clean[half // 2 :], half // 2))
    # Insults with one letter repeated or a sign put in stay insults.
    bent = [w[:i] + x + w[i:] for n, w in enumerate(toxic) if len(w) > 3 for i in [1 + n % (len(w) - 2)] for x in (w[i : i + 1], b"-")]
    words = toxic + bent + clean
    side = np.r_[np.ones(len(toxic) + len(bent)), -np.ones(len(clean))]
    value, vector = np.linalg.eigh(landmarks @ landmarks.T)
    usable = value > 1e-6 * value.max()
    root = vector[:, usable] / np.sqrt(value[usable])
    points = np.c_[_similarities(codes, landmarks, words) @ root.astype(np.float32), np.ones(len(words), np.float32)]
    cost = np.where(side > 0, 0.5 / max((side > 0).sum(), 1), 0.5 / max((side < 0).sum(), 1)) * len(side)
    # Squared hinge loss, by Newton steps over the words inside the margin.
    solution = np.zeros(points.shape[1])
    for _ in range(30):
        inside = side * (points @ solution) < 1
        near = points[inside] * cost[inside, None]
        target = near.T @ side[inside]
        new = np.linalg.solve(near.T @ points[inside] + 0.01 * np.eye(len(solution)), target)
        if np.allclose(new, solution, atol=1e-6):
            break
        solution = new
    weights = np.zeros(_LETTERS**3 + 1)
    weights[codes], weights[-1] = landmarks.T @ (root @ solution[:-1]), solution[-1]
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray  # by three-letter code; the offset comes last
    slope: float  # of the score's logistic curve over the worst word's decision
    middle: float  # decision at which the score is one half


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.model, self.known = model, {}

    def decisions(self, texts: list[bytes]) -> np.ndarray:
        """The decision for each text's worst word; -10 without words."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        bags = []
        for text in texts:
            text = text.lower()
            bag = set(text.split())
            bag.update(re.sub(rb"\s", b"", run) for run in _SPACED.findall(text))
            bags.append(bag)
        new = list(set().union(*bags).difference(self.known))
        if new:
            # Of a word of extreme length, stretches are scored.
            short = [w for w in new if len(w) <= 64]
            found = word_decisions(self.model.weights[:-1], short) if short else []
            self.known.update(zip(short, np.asarray(found).tolist()))
            for word in set(new).difference(short):
                parts = [word[i : i + 32] for i in range(0, len(word), 24)]
                self.known[word] = float(word_decisions(self.model.weights[:-1], parts).max())
        get = self.known.__getitem__
        return np.array([max(map(get, bag), default=-10.0) for bag in bags]) + self.model.weights[-1]


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """``docs`` plus ``score``, from 0 (clean) to 1 (toxic).

    A null or empty text has no word that could be toxic and scores near 0. An
    input column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema if f.name != "score" and (keep_text or f.name != text_col)]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            for part in text_slices(batch, text_col):
                steep = np.clip(model_slope * (scorer.decisions(utf8_texts(part.column(text_col))) - middle), -500, 500)
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(1 / (1 + np.exp(-steep)))], [*names, "score"])

    model_slope, middle = model.slope, model.middle
    columns = list(dict.fromkeys([*names, text_col]))
    return docs.select(*(f"`{n}`" for n in columns)).mapInArrow(run, T.StructType([*kept, T.StructField("score", T.DoubleType())]))


def draw_labelled(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "toxic", rows: int = 3 * TRAINING_ROWS) -> DataFrame:
    """Documents with their label, ``rows`` of each label at most.

    They are chosen by a hash of their ids before any text is read, so the
    texts that move are few however large the corpus is. Copies among them are
    left to ``train``, hence the generous number.
    """
    place = F.xxhash64(id_col)
    known = labels.where(F.col(label_col).isin(0, 1)).select(id_col, F.col(label_col).cast("int").alias(label_col))
    sizes = dict(known.groupBy(label_col).count().collect())
    drawn = known.limit(0)
    for label, size in sorted(sizes.items()):
        # About twice as many rows pass the threshold as are wanted.
        near = (place / 2.0**64 + 0.5) * size <= 2 * rows + 100
        drawn = drawn.unionByName(known.where((F.col(label_col) == label) & near).orderBy(place, id_col).limit(rows))
    return docs.join(F.broadcast(drawn), id_col)


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on labelled sentences or longer texts (label 1: toxic, 0: clean).

    At most ``rows`` rows of each label are used, chosen by a hash of the
    text; rows with another or no label are left out. Without rows of both
    labels every text scores near 0.
    """
    chosen = labelled.where(F.col(label_col).isin(0, 1)).select(F.coalesce(text_col, F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label")).distinct()
    drawn = [chosen.where(f"label = {k}").orderBy(F.xxhash64("text")).limit(rows) for k in (0, 1)]
    sample = drawn[0].unionByName(drawn[1]).checkpoint()
    sizes = dict(sample.groupBy("label").count().collect())
    flat = ToxicityModel(np.zeros(_LETTERS**3 + 1), 1.0, 10.0)
    if len(sizes) < 2:
        return flat

    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = sample.select("label", F.split(F.concat(F.lit(" "), lowered), r"[ \t-\r]+").alias("words"))
    after = F.zip_with(F.slice("words", 2, F.size("words") - 1), F.slice("words", 1, F.size("words") - 1), lambda word, last: F.struct(word.alias("word"), last.alias("last")))
    # A word counts once after each other word, so copied passages add nothing.
    places = words.select("label", F.explode(after).alias("at")).select("label", "at.*").distinct().where("length(word) between 3 and 40")
    seen = places.groupBy("word").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
    # Telling words occur in several toxic texts, and far oftener than in clean ones.
    telling = (F.col("toxic") / sizes[1]) / ((F.col("clean") + 0.5) / sizes[0])
    seen = seen.withColumn("telling", telling).checkpoint()
    enough = max(5, sizes[1] // 200)
    toxic = seen.where((F.col("toxic") >= enough) & (F.col("telling") > 8)).orderBy(F.desc("telling"), "word").limit(TRAINING_WORDS)
    clean = seen.where("clean > 0").orderBy(F.desc(F.col("clean") >= 0.05 * sizes[0]), F.xxhash64("word")).limit(TRAINING_WORDS)
    toxic_words = [r.word.encode() for r in toxic.select("word").collect()]
    clean_words = [r.word.encode() for r in clean.select("word").collect()]
    if not toxic_words or not clean_words:
        return flat
    model = ToxicityModel(_fit_words(toxic_words, clean_words), 1.0, 0.0)
    # Fit again with those clean words that the first machine finds the worst.
    likely = score(seen.where("clean > 0 and telling < 2").select("word"), model, "word", keep_text=True)
    likeliest = likely.orderBy(F.desc("score"), "word").limit(TRAINING_WORDS // 2).select("word").collect()
    hard = [r.word.encode() for r in likeliest]
    clean_words = [*hard, *set(clean_words[: TRAINING_WORDS // 2]).difference(hard)]
    model = ToxicityModel(_fit_words(toxic_words, clean_words), 1.0, 0.0)

    # Where to cut, from the worst words of the sampled texts.
    marked = score(sample.select("label", "text"), model).select("label", "score").collect()
    label = np.array([r.label for r in marked])
    decision = np.array([r.score for r in marked])
    decision = np.log(decision + 1e-12) - np.log1p(1e-12 - decision)
    order = np.argsort(decision)
    # Texts below each cut that are toxic, and those above that are clean.
    missed = np.r_[0, np.cumsum(label[order] == 1)] / sizes[1]
    alarms = np.r_[(label == 0).sum() - np.r_[0, np.cumsum(label[order] == 0)]] / sizes[0]
    wrong = missed + 3 * alarms  # clean texts are far more common than toxic ones
    cuts = np.r_[decision[order][0] - 1, (decision[order][1:] + decision[order][:-1]) / 2, decision[order][-1] + 1]
    best = np.flatnonzero(wrong == wrong.min())
    widest = best[np.argmax(np.diff(np.r_[decision[order][0] - 2, decision[order], decision[order][-1] + 2])[best])]
    return replace(model, slope=4.0, middle=float(cuts[widest]))
