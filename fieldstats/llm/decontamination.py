"""Passages of test items in training documents, by a positional index.

The index holds a posting (term, document row, position) for every occurrence
of a term that some test item has; other terms can't be part of a match. A
phrase is looked up from its two rarest terms: their lists are shifted by the
terms' places in the phrase and intersected, which leaves few alignments of an
item with a document, and only these are intersected with the lists of all
the item's terms.

Everything here is DataFrame operations; nothing runs in Python workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstats.session import fresh_folder

#: Tables of so many short rows are sent to all executors, larger ones are
#: shuffled. The bound keeps a broadcast below about 50 MB.
BROADCAST_ROWS = 500_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands in the index for a document's end. No word has a space.
_TEXT_END = " "


def words(text: Column) -> Column:
    """Runs of digits, letters and any characters beyond ASCII, with A-Z
    lower-cased; none for null."""
    text = F.coalesce(text, F.lit(""))
    plain = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.filter(F.split(plain, _BETWEEN_WORDS), lambda w: w != "")


def _small(table: DataFrame) -> DataFrame:
    """A stored table, to be broadcast if it is small."""
    table = table.checkpoint()
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def item_terms(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item, place, term, n_places) of all items with words. Rows that repeat
    an item's id are items of their own, told apart by ``item``."""
    listed = items.select(F.col(id_col).alias("item_id"), words(F.col(text_col)).alias("terms")).distinct()
    listed = listed.select(F.struct("item_id", F.xxhash64("terms").alias("text_key")).alias("item"), "terms")
    return listed.select("item", F.posexplode("terms").alias("place", "term"), F.size("terms").alias("n_places"))


def build_index(docs: DataFrame, terms: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Store postings of ``docs`` for the terms of column ``term`` and return
    them: (term_id, row, position, doc_id).

    Each document also has one posting with term_id -1 at the place after its
    last word, which alone holds its ``doc_id``.
    """
    numbered = terms.select("term").distinct().withColumn("term_id", F.monotonically_increasing_id())
    end = docs.sparkSession.range(1).select(F.lit(_TEXT_END).alias("term"), F.lit(-1).cast("long").alias("term_id"))
    listed = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.concat(words(F.col(text_col)), F.array(F.lit(_TEXT_END))).alias("terms"),
    )
    spread = listed.select("row", "doc_id", F.posexplode("terms").alias("position", "term"))
    vocabulary = _small(numbered.unionByName(end))
    folder = fresh_folder(docs.sparkSession, "postings")
    postings = spread.join(vocabulary, "term").select(
        "term_id", "row", "position", F.when(F.col("term_id") == -1, F.col("doc_id")).alias("doc_id")
    )
    postings.write.parquet(f"{folder}/postings")
    vocabulary.write.parquet(f"{folder}/terms")
    return docs.sparkSession.read.parquet(f"{folder}/postings").withColumn("_terms", F.lit(f"{folder}/terms"))


def _with_term_ids(index: DataFrame, terms: DataFrame) -> DataFrame:
    path = index.select("_terms").first()
    return terms.join(index.sparkSession.read.parquet(path[0]), "term") if path else terms.withColumn("term_id", F.lit(-2))


def phrase_matches(index: DataFrame, terms: DataFrame, window: int = 13) -> DataFrame:
    """(row, item, first, last): stretches of a document, by word positions,
    that equal a stretch of an item of ``window`` words or more, or all of an
    item that has fewer. ``terms`` is as from ``item_terms``."""
    postings = index.select("term_id", "row", "position").where("term_id >= 0")
    terms = _with_term_ids(index, terms)
    rarity = postings.groupBy("term_id").count()
    placed = terms.join(rarity, "term_id", "left").select("item", "place", "n_places", "term_id", F.coalesce("count", F.lit(0)).alias("count"))
    # Every window's two rarest terms. Windows that lack a term can't occur.
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - window + 1), F.greatest(F.lit(0), F.least("place", F.col("n_places") - window)))
    in_window = placed.select("*", F.explode(starts).alias("start"))
    rank = F.struct("count", "place", "term_id")
    per_window = in_window.groupBy("item", "start").agg(F.min("count").alias("fewest"), F.slice(F.array_sort(F.collect_list(rank)), 1, 2).alias("rare"))
    seeds = per_window.where("fewest > 0").select(
        "item", F.col("rare")[0].alias("a"), F.coalesce(F.get("rare", F.lit(1)), F.col("rare")[0]).alias("b")
    ).distinct().select("item", F.col("a.term_id").alias("a"), F.col("a.place").alias("a_at"), F.col("b.term_id").alias("b"), F.col("b.place").alias("b_at"))
    seeds = _small(seeds)

    rarest = postings.join(seeds, postings.term_id == seeds.a).select("row", "item", "b", (F.col("position") - F.col("a_at")).alias("shift"), "b_at")
    second = postings.join(_small(seeds.select(F.col("b").alias("term_id")).distinct()), "term_id")
    aligned = rarest.select("row", "item", "shift", F.col("b").alias("term_id"), (F.col("shift") + F.col("b_at")).alias("position"))
    aligned = _small(aligned.join(second, ["row", "term_id", "position"], "left_semi").select("row", "item", "shift").distinct())

    near = postings.join(_small(aligned.select("row").distinct()), "row", "left_semi")
    wanted = aligned.join(placed, "item").select("row", "item", "shift", "place", "n_places", "term_id", (F.col("shift") + F.col("place")).alias("position"))
    met = wanted.join(near, ["row", "position", "term_id"], "left_semi")
    order = Window.partitionBy("row", "item", "shift").orderBy("place")
    runs = met.withColumn("run", F.col("place") - F.row_number().over(order)).groupBy("row", "item", "shift", "run", "n_places")
    found = runs.agg(F.min("position").alias("first"), F.max("position").alias("last"))
    return found.where(F.col("last") - F.col("first") + 1 >= F.least(F.lit(window), "n_places")).select("row", "item", "first", "last")


def proximity_matches(index: DataFrame, terms: DataFrame, distance: int) -> DataFrame:
    """(row, item, position): where all different terms of an item stand, in
    any order, within ``distance`` words of its rarest term's ``position``."""
    postings = index.select("term_id", "row", "position").where("term_id >= 0")
    listed = _with_term_ids(index, terms).select("item", "term_id").distinct()
    rarity = postings.groupBy("term_id").count()
    listed = listed.join(rarity, "term_id", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    rarest = listed.groupBy("item").agg(F.min(F.struct("count", "term_id")).alias("rare"), F.count(F.lit(1)).alias("n_terms")).where("rare.count > 0")
    width = 2 * distance + 1
    centres = postings.join(rarest, postings.term_id == F.col("rare.term_id")).select("row", "item", "n_terms", F.col("position").alias("centre"))
    cells = F.array_distinct(F.array(*(F.floor((F.col("centre") + d) / width) for d in (-distance, distance))))
    around = centres.join(listed, "item").select("row", "item", "n_terms", "centre", "term_id", F.explode(cells).alias("cell"))
    near = around.join(postings.withColumn("cell", F.floor(F.col("position") / width)), ["row", "term_id", "cell"])
    near = near.where(F.abs(F.col("position") - F.col("centre")) <= distance)
    complete = near.groupBy("row", "item", "centre", "n_terms").agg(F.count_distinct("term_id").alias("met")).where("met = n_terms")
    return complete.select("row", "item", F.col("centre").alias("position"))


def contamination(
    docs: DataFrame, items: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
    item_id_col: str = "item_id", item_text_col: str = "text", least_share: int = 20,
) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside a
    passage shared with an item), ``item_ids`` (these items, as sorted texts)
    and ``contaminated`` (at least one word in ``least_share`` is hit).

    A document without words, null ones included, has no hits. Equal rows of
    ``docs`` are judged each.
    """
    terms = item_terms(items, item_id_col, item_text_col).checkpoint()
    index = build_index(docs, terms, id_col, text_col)
    found = phrase_matches(index, terms, window).checkpoint()
    places = found.select("row", F.explode(F.sequence("first", "last")).alias("position")).distinct().groupBy("row").agg(F.count(F.lit(1)).alias("n_hit"))
    named = found.groupBy("row").agg(F.array_sort(F.collect_set(F.coalesce(F.col("item.item_id").cast("string"), F.lit("")))).alias("item_ids"))
    sizes = index.where("term_id = -1").select("row", "doc_id", F.col("position").cast("long").alias("n_words"))
    judged = sizes.join(places.join(named, "row"), "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (least_share * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` without contaminated ones. Rows with the same id (or none) are
    judged by their own texts."""
    text_key = F.xxhash64(words(F.col(text_col)))
    keyed = docs.select(F.struct(F.col(id_col).alias("id"), text_key.alias("text")).alias("doc_id"), F.col(text_col).alias("text"))
    judged = contamination(keyed, items, id_col="doc_id", text_col="text", **options)
    found = judged.where("contaminated").select(F.col("doc_id.id").alias("_hit_id"), F.col("doc_id.text").alias("_hit_text")).distinct()
    return docs.join(found, F.col(id_col).eqNullSafe(F.col("_hit_id")) & (text_key == F.col("_hit_text")), "left_anti")
