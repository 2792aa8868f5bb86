"""Shards of even size that keep linked documents together.

Balanced label propagation: documents start in shards of equal counts. Linked
ones are laid out in a line, group by group, and the line is cut evenly, so at
most one group stands across each cut; the others are dealt out evenly. In each
round a document wants to move where most of the documents linked to it are.
Moves between two shards only happen in exchange: for each document that goes
one way, one goes the other way, either because it wants to or because it has
no link that holds it. So the counts never change, while links between shards
become fewer.

Links are given as a key that linked documents share, so a group of any size
costs one count per shard it is in, and never its pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldstats.session import fresh_folder

#: Rows that are numbered by one task, on average.
ROWS_PER_BUCKET = 50_000
#: Documents of a large group that are numbered together, out of so many of all.
ROWS_PER_CELL = 1_000


def _numbered(rows: DataFrame, groups: list[str], name: str, total: int) -> DataFrame:
    """``rows`` with a gapless number from 0 within each group, in an arbitrary
    but lasting order. A large group is numbered by many tasks: each numbers
    a bucket of rows, and the buckets' counts give where it starts."""
    buckets = max(1, -(-total // ROWS_PER_BUCKET))
    spread = rows.withColumn("_bucket", F.pmod(F.xxhash64("uid"), F.lit(buckets)))
    counts = spread.groupBy(*groups, "_bucket").count()
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*groups, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(*groups, "_bucket").orderBy("uid")) - 1
    placed = spread.withColumn("_within", within).join(starts, [*groups, "_bucket"])
    return placed.withColumn(name, F.col("_start") + F.col("_within")).drop("_bucket", "_start", "_within")


def _in_line(linked: DataFrame, total: int) -> DataFrame:
    """``linked`` with a gapless ``place`` from 0, groups one after another. A
    group's documents are numbered in cells, so no task holds a large group."""
    spread = linked.withColumn("_cell", F.pmod(F.xxhash64("uid"), F.lit(total // ROWS_PER_CELL + 1)))
    part = F.pmod(F.xxhash64("link"), F.lit(total // ROWS_PER_BUCKET + 1))
    cells = spread.groupBy("link", "_cell").count().withColumn("_part", part)
    before = lambda window: F.coalesce(F.sum("count").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = cells.groupBy("_part").agg(F.sum("count").alias("count")).select("_part", before(Window.orderBy("_part")).alias("_first"))
    starts = cells.withColumn("_start", before(Window.partitionBy("_part").orderBy("link", "_cell"))).join(F.broadcast(parts), "_part")
    within = F.row_number().over(Window.partitionBy("link", "_cell").orderBy("uid")) - 1
    placed = spread.withColumn("_within", within).join(starts.select("link", "_cell", "_first", "_start"), ["link", "_cell"])
    return placed.withColumn("place", F.col("_first") + F.col("_start") + F.col("_within")).select(*linked.columns, "place")


def _start(documents: DataFrame, total: int, shards: int) -> DataFrame:
    """``documents`` with the ``shard`` that each starts in."""
    linked = documents.where("linked")
    each, more = divmod(linked.count(), shards)  # the first ``more`` shards get one more
    long = more * (each + 1)
    place = F.col("place")
    shard = F.when(place < long, F.floor(place / (each + 1))).otherwise(more + F.floor((place - long) / max(each, 1)))
    lined = _in_line(linked, total).withColumn("shard", shard.cast("int"))
    dealt = _numbered(documents.where("not linked"), [], "place", total).withColumn("shard", F.pmod(place + more, F.lit(shards)).cast("int"))
    return lined.unionByName(dealt).drop("place")


def _wishes(placed: DataFrame, anywhere: bool) -> DataFrame:
    """(link, shard, to): where the documents of a link group in one shard want
    to go: to the shard with most of the group, if more of the group is there
    than here or if all of the group has room there. Unless ``anywhere``, only
    shards count that have documents without links to give in exchange."""
    free = placed.where("not linked").groupBy("shard").agg(F.count(F.lit(1)).alias("free"))
    parts = placed.where("linked").groupBy("link", "shard").count().join(F.broadcast(free), "shard", "left")
    parts = parts.select("link", "shard", F.struct("count", F.xxhash64("link", "shard"), "shard").alias("weight"), "free")
    best = parts.groupBy("link").agg(F.max(F.when((F.col("free") > 0) | F.lit(anywhere), F.struct("weight", "free"))).alias("best"), F.sum("weight.count").alias("size"))
    going = (F.col("weight") < F.col("best.weight")) | (F.col("size") <= F.col("best.free"))
    wishes = parts.join(best, "link").where(going & (F.col("shard") != F.col("best.weight.shard")))
    return wishes.select("link", "shard", F.col("best.weight.shard").alias("to"))


def _exchange(wanted: dict[tuple[int, int], int], spare: dict[int, int]) -> list[tuple[int, int, bool, int, int]]:
    """How many documents go from shard to shard, as (from, to, eager, low,
    high): ranges of turns. ``wanted`` has the eager documents by shard and
    target, ``spare`` the free ones by shard. As many go each way."""
    plan, used = [], dict.fromkeys(spare, 0)
    for (a, b), count in sorted(wanted.items(), key=lambda x: (-x[1], x[0])):
        swapped = min(count, wanted.get((b, a), 0))
        filled = min(count - swapped, spare.get(b, 0) - used.get(b, 0))
        if swapped + filled:
            plan.append((a, b, True, 0, swapped + filled))
        if filled:
            plan.append((b, a, False, used[b], used[b] + filled))
            used[b] += filled
    return plan


def balanced_shards(docs: DataFrame, link: Column, shards: int = 16, rounds: int = 12) -> DataFrame:
    """``docs`` plus ``shard`` and ``slot`` (gapless from 0 within the shard).

    Documents with the same ``link`` (not null) are linked. The shards' counts
    differ by one at most. Input columns with the names of the new ones are
    replaced. Equal rows are placed each.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "shards")
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    # Row numbers hold only in a written table: a repeated scan may number anew.
    docs.select(F.struct(*(f"`{c}`" for c in names)).alias("doc"), link.alias("link"), F.monotonically_increasing_id().alias("uid")).write.parquet(folder)
    stored = spark.read.parquet(folder)
    total = stored.count()
    sizes = stored.where("link is not null").groupBy("link").count().where("count > 1").select("link", F.lit(True).alias("linked"))
    documents = stored.select("uid", "link").join(sizes, "link", "left").select("uid", "link", F.coalesce("linked", F.lit(False)).alias("linked")).checkpoint()
    placed = _start(documents, total, shards).checkpoint()
    settled = 0
    for turn in range(2 * rounds):
        # By turns, groups fill up shards with room, and swap members with each other.
        eager = placed.where("linked").join(_wishes(placed, anywhere=turn % 2 == 1), ["link", "shard"]).select("uid", "shard", "to").checkpoint()
        free = placed.where("not linked").select("uid", "shard")
        wanted = {(r.shard, r.to): r["count"] for r in eager.groupBy("shard", "to").count().collect()}
        spare = {r.shard: r["count"] for r in free.groupBy("shard").count().collect()}
        plan = _exchange(wanted, spare)
        settled = 0 if plan else settled + 1
        if settled == 2:
            break
        if not plan:
            continue
        quotas = spark.createDataFrame(plan, "shard int, to int, eager boolean, low long, high long")
        going = _numbered(eager, ["shard", "to"], "turn", total).join(F.broadcast(quotas.where("eager")), ["shard", "to"])
        filling = _numbered(free, ["shard"], "turn", total).join(F.broadcast(quotas.where("not eager")), "shard")
        moved = going.select("uid", "to", "turn", "low", "high").unionByName(filling.select("uid", "to", "turn", "low", "high"))
        placed = (
            placed.join(moved.where("turn >= low and turn < high").select("uid", "to"), "uid", "left")
            .select("uid", "link", "linked", F.coalesce("to", "shard").alias("shard")).checkpoint()
        )
    slots = _numbered(placed.select("uid", "shard"), ["shard"], "slot", total)
    return stored.join(slots, "uid").select("doc.*", "shard", "slot")
