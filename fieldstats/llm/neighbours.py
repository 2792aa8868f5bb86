"""Approximate nearest neighbours by a graph of near vectors.

NN-descent builds the graph: each vector starts with near ones of a few blocks
that form around sampled vectors, then repeatedly looks at the neighbours of its neighbours and keeps the
best. Neighbours travel by Spark joins; no task sees more than the vectors
around a few nodes. A query walks the graph greedily: it holds the best
vectors found so far and looks at the neighbours of those among the few best that it
has not yet visited, until it has visited all of these.

Graph and walk work on vectors rounded to bytes. Each node is stored with its
neighbours' vectors, so a query is scored where they lie, and only ids and scores
that improve its result travel. The vectors found are then scored exactly.

What a walk finds depends on the data: without clear clusters, or beside a few
very long vectors, it misses near ones. So its result only sets a bar for each
query. All vectors lie in windows of near ones, and every window that can hold a
vector above the bar is searched, which makes the answer exact.

Nearness is the inner product. Vectors are put on a common sphere by one more
component, which makes the order by inner product one by distance, so graph
walks find large products even among vectors of different lengths.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from fieldstats.llm.shared_files import stored_batches
from fieldstats.session import fresh_folder

#: Neighbours that each node keeps in the graph.
DEGREE = 32
#: Vectors of a starting block, on average; all pairs in it are compared.
BLOCK_ROWS = 2_000
#: Blocks that each vector is in.
START_BLOCKS = 3
#: Vectors around which the first blocks form, at most: a sample of bounded size.
CENTRES = 4_096
#: New blocks that a full one is split into at once, on average, at most.
SPLITS = 64
#: Descent ends when less than this share of the links is new.
SETTLED = 0.05
#: Best vectors that a query holds while it walks.
BEAM = 200
#: Vectors of a window, at most.
WINDOW_ROWS = 1_024
#: Queries that a task compares with the windows at once.
QUERIES_AT_ONCE = 2_048
#: Pairs of a query and a vector that are scored exactly at once.
PAIRS_AT_ONCE = 100_000


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float32)


def _best(rows: DataFrame, by: str, other: str, keep: int) -> DataFrame:
    order = Window.partitionBy(by).orderBy(F.desc("score"), other)
    return rows.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= keep).drop("_place")


def _split_full_blocks(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """``members`` (node, block) with each block that is too full split around
    new centres from its own vectors, until none is."""
    first, turn = CENTRES, 0
    while True:
        sizes = members.groupBy("block").count().where(F.col("count") > 2 * BLOCK_ROWS).checkpoint()
        if sizes.isEmpty():
            return members
        turn += 1
        full = members.join(F.broadcast(sizes), "block").join(nodes, "node")
        wanted = F.least(F.ceil(F.col("count") / BLOCK_ROWS), F.lit(SPLITS)) + 1
        drawn = full.where(F.pmod(F.xxhash64("node", F.lit(turn)), F.col("count")) < wanted)
        sample = drawn.select("block", "node", "point").orderBy("block", "node").collect()
        centres, owners = np.array([r.point for r in sample], np.float32), np.array([r.block for r in sample], np.int64)

        def join_nearest(batches: Iterator[pd.DataFrame], centres=centres, owners=owners, first=first) -> Iterator[pd.DataFrame]:
            for rows in batches:
                for block, part in rows.groupby("block"):
                    start, end = np.searchsorted(owners, [block, block + 1])
                    if start == end:  # none was drawn; the next turn draws anew
                        yield part[["node", "block"]]
                        continue
                    product = _matrix(part["point"]) @ centres[start:end].T
                    # Vectors that centres can't tell apart are dealt out among these.
                    noise = np.random.default_rng(abs(int(part["node"].iloc[0]))).random(product.shape)
                    nearest_centre = np.argmax(product + 1e-6 * np.abs(product).max() * noise, axis=1)
                    yield pd.DataFrame({"node": part["node"], "block": first + start + nearest_centre})

        split = full.select("node", "block", "point").mapInPandas(join_nearest, "node long, block long")
        members = members.join(F.broadcast(sizes), "block", "left_anti").select("node", "block").unionByName(split).checkpoint()
        first += len(sample)


def _start_graph(nodes: DataFrame, total: int, degree: int) -> DataFrame:
    """Near vectors within blocks: each vector joins the blocks of the few
    sampled centres that are nearest to it."""
    wanted = min(CENTRES, max(1, START_BLOCKS * total // BLOCK_ROWS))
    sample = [r.point for r in nodes.orderBy(F.xxhash64("node")).limit(wanted).collect()]
    centres = np.array(sample, np.float32)

    def join_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                product = _matrix(rows["point"]) @ centres.T
                nearest_centres = np.argsort(-product, axis=1)[:, :START_BLOCKS]
                for block in nearest_centres.T:
                    yield pd.DataFrame({"node": rows["node"], "block": block})

    members = _split_full_blocks(nodes.mapInPandas(join_blocks, "node long, block long").checkpoint(), nodes)
    spread = members.join(nodes, "node")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        points, ids = _matrix(rows["point"]), rows["node"].to_numpy()
        keep = min(degree, len(ids) - 1)
        found = [pd.DataFrame({"node": ids[:0], "near": ids[:0], "score": points[:0, 0]})]
        for start in range(0, len(ids) if keep else 0, 500):
            score = points[start : start + 500] @ points.T
            own = np.arange(len(score))
            score[own, start + own] = -np.inf
            best = np.argpartition(-score, keep - 1, axis=1)[:, :keep]
            near = {"near": ids[best].ravel(), "score": np.take_along_axis(score, best, 1).ravel()}
            found.append(pd.DataFrame({"node": np.repeat(ids[start : start + 500], keep), **near}))
        return pd.concat(found)

    found = spread.groupBy("block").applyInPandas(compare, "node long, near long, score float")
    found = found.groupBy("node", "near").agg(F.max("score").alias("score"))
    return _best(found, "node", "near", degree).withColumn("fresh", F.lit(True))


def _whole_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by node, in stretches that never cut a node's rows."""
    held = None
    for batch in batches:
        if batch.num_rows:
            new = pa.Table.from_batches([batch])
            held = new if held is None else pa.concat_tables([held, new])
            nodes = held["node"].to_numpy()
            cut = int(np.searchsorted(nodes, nodes[-1]))
            if cut:
                yield held.slice(0, cut)
                held = held.slice(cut)
    if held is not None:
        yield held


def _compare_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Offers (node, near, score) among the vectors around each node that beat
    a present neighbour. Pairs of which neither is new there met before."""
    for rows in _whole_nodes(batches):
        around, ids, least = (rows[c].to_numpy() for c in ("node", "near", "worst"))
        fresh = rows["fresh"].to_numpy()
        points = np.concatenate([c.flatten().to_numpy() for c in rows["point"].chunks]).reshape(len(ids), -1).astype(np.float32)
        edges = np.r_[0, np.flatnonzero(np.diff(around)) + 1, len(ids)]
        to, near, scores = [], [], []
        for start, end in zip(edges, edges[1:]):
            part = slice(start, end)
            score = points[part] @ points[part].T
            np.fill_diagonal(score, -np.inf)
            a, b = np.nonzero((score > least[part, None]) & (fresh[part, None] | fresh[part]))
            to.append(a + start)
            near.append(b + start)
            scores.append(score[a, b])
        columns = [pa.array(ids[np.concatenate(to)]), pa.array(ids[np.concatenate(near)]), pa.array(np.concatenate(scores))]
        yield pa.RecordBatch.from_arrays(columns, ["node", "near", "score"])


def _descend(graph: DataFrame, nodes: DataFrame, degree: int) -> DataFrame:
    """One round: vectors around each node are compared with each other, and
    what improves on a neighbour list is offered to it."""
    # Both directions of a link; of a hub's many followers the nearest come along.
    followers = _best(graph.select(F.col("near").alias("node"), F.col("node").alias("near"), "score", "fresh"), "node", "near", degree)
    around = graph.unionByName(followers).repartition("near").groupBy("node", "near").agg(F.max("fresh").alias("fresh"))
    worst = graph.groupBy("node").agg(F.when(F.count(F.lit(1)) >= degree, F.min("score")).alias("worst"))
    points = nodes.join(worst, "node", "left").select(F.col("node").alias("near"), "point", F.coalesce("worst", F.lit(-3e38)).cast("float").alias("worst"))
    carried = around.join(points, "near").repartition("node").sortWithinPartitions("node")
    offers = carried.select("node", "near", "worst", "fresh", "point").mapInArrow(_compare_around, "node long, near long, score float")
    pairs = graph.withColumn("fresh", F.lit(False)).unionByName(offers.withColumn("fresh", F.lit(True))).repartition("node")
    return _best(pairs.groupBy("node", "near").agg(F.max("score").alias("score"), F.min("fresh").alias("fresh")), "node", "near", degree)


def build_graph(nodes: DataFrame, degree: int = DEGREE) -> DataFrame:
    """(node, near, score): about the ``degree`` nearest of each node.
    ``nodes`` has a long ``node`` and its vector ``point``."""
    graph = _start_graph(nodes, nodes.count(), degree).checkpoint()
    while True:
        links = Observation()
        graph = _descend(graph, nodes, degree).observe(links, F.avg(F.col("fresh").cast("int")).alias("new")).checkpoint()
        if (links.get["new"] or 0) < SETTLED:
            return graph.drop("fresh")


def _with_neighbours(graph: DataFrame, nodes: DataFrame, degree: int = DEGREE) -> DataFrame:
    """Each node with the ids and vectors of its neighbours and nearest followers."""
    followers = _best(graph.select(F.col("near").alias("node"), F.col("node").alias("near"), "score"), "node", "near", degree)
    links = graph.select("node", "near").unionByName(followers.select("node", "near")).distinct()
    placed = links.join(nodes.select(F.col("node").alias("near"), "point"), "near")
    return placed.groupBy("node").agg(F.collect_list("near").alias("near"), F.flatten(F.collect_list("point")).alias("points"))


def _look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(query, node, score) of a visited node's neighbours that beat what a query holds."""
    for batch in batches:
        query, least = batch.column("query").to_numpy(), batch.column("least").to_numpy()
        found = [(query[:0], query[:0], least[:0])]
        for row, (near, points, own) in enumerate(zip(batch.column("near"), batch.column("points"), batch.column("own"))):
            own = own.values.to_numpy().astype(np.float32)
            score = points.values.to_numpy().astype(np.float32).reshape(-1, len(own)) @ own
            better = score > least[row]
            found.append((np.full(better.sum(), query[row]), near.values.to_numpy()[better], score[better]))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)], ["query", "node", "score"])


def _walk(graph: DataFrame, nodes: DataFrame, queries: DataFrame, beam: int, k: int) -> DataFrame:
    """(query, node, score): the best nodes that each query's walk finds.

    It ends when the ``k`` best are visited: they set the bar for all other vectors.
    """
    stored = fresh_folder(graph.sparkSession, "neighbours")
    _with_neighbours(graph, nodes).write.parquet(stored)
    around = graph.sparkSession.read.parquet(stored)
    # Without its last component, a query's products are those of the original vectors.
    sought = F.array_append(F.slice("point", 1, F.size("point") - 1), F.lit(0).cast("tinyint"))
    own = queries.join(nodes.select(F.col("node").alias("query"), sought.alias("own")), "query").checkpoint()
    held = queries.select("query", F.col("query").alias("node"), F.lit(float("inf")).cast("float").alias("score"), F.lit(False).alias("visited"))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"), "node")
    while True:
        full = F.count(F.lit(1)).over(Window.partitionBy("query")) >= beam
        least = F.when(full, F.min("score").over(Window.partitionBy("query"))).otherwise(F.lit(-3e38)).cast("float")
        steps = Observation()
        marked = held.withColumns({"least": least, "next": ~F.col("visited") & (F.row_number().over(by_score) <= k)})
        marked = marked.join(own, "query").withColumn("own", F.when(F.col("next"), F.col("own")))
        marked = marked.observe(steps, F.count_if("next").alias("ahead")).checkpoint()
        if not steps.get["ahead"]:
            return marked.select("query", "node", "score")
        found = marked.where("next").select("query", "node", "least", "own").join(around, "node")
        found = found.select("query", "least", "own", "near", "points").mapInArrow(_look_around, "query long, node long, score float")
        seen = marked.select("query", "node", "score", (F.col("visited") | F.col("next")).alias("visited"))
        merged = seen.unionByName(found.withColumn("visited", F.lit(False))).repartition("query").groupBy("query", "node")
        held = _best(merged.agg(F.max("score").alias("score"), F.max("visited").alias("visited")), "query", "node", beam)


def _doubles(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _write_windows(rows: DataFrame, folder: str) -> None:
    """Store ``rows`` (id, vector) in windows of vectors around one sampled
    vector, each with its middle and the largest distance from there."""
    wanted = min(CENTRES, rows.count() // WINDOW_ROWS + 1)
    centres = np.array([r.vector for r in rows.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                closeness = _doubles(batch.column("vector")) @ centres.T - (centres**2).sum(1) / 2
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(closeness.argmax(1))], ["id", "vector", "cell"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(cells)) + 1), len(cells)]
            for start in (at for begin, end in zip(edges, edges[1:]) for at in range(begin, end, WINDOW_ROWS)):
                size = min(WINDOW_ROWS, edges[np.searchsorted(edges, start, "right")] - start)
                vectors = _doubles(batch.column("vector").slice(start, size))
                middle = vectors.mean(0)
                radius = np.linalg.norm(vectors - middle, axis=1).max()
                window = {"ids": batch.column("id").slice(start, size).to_numpy(), "vectors": vectors.ravel(), "middle": middle, "radius": radius}
                yield pa.RecordBatch.from_arrays([pa.array([v], pa.float64() if k == "radius" else pa.list_(pa.int64() if k == "ids" else pa.float64())) for k, v in window.items()], list(window))

    placed = rows.select("id", "vector").mapInArrow(place, "id long, vector array<double>, cell long")
    sorted_rows = placed.repartitionByRange("cell", "id").sortWithinPartitions("cell", "id")
    sorted_rows.mapInArrow(pack, "ids array<long>, vectors array<double>, middle array<double>, radius double").write.parquet(folder)


def _search_windows(folder: str, own: np.ndarray, sought: np.ndarray, bar: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """(query's place, score, id) of the ``k`` best rows of each query that reach its bar."""
    bar, norms = bar.copy(), np.linalg.norm(sought, axis=1)
    held = (np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))
    for batch in stored_batches(folder, 1):
        ids, vectors = batch.column("ids").flatten().to_numpy(), _doubles(batch.column("vectors")).reshape(-1, sought.shape[1])
        middle, radius = _doubles(batch.column("middle"))[0], batch.column("radius")[0].as_py()
        # More than the sums of a fast product lose by rounding.
        slack = 1e-11 * norms * (np.linalg.norm(middle) + radius)
        asking = np.flatnonzero(sought @ middle + norms * radius + slack >= bar)
        if not len(asking):
            continue
        at, row = np.nonzero(sought[asking] @ vectors.T >= (bar - slack)[asking, None])
        at = asking[at]
        for start in range(0, len(at), PAIRS_AT_ONCE):
            a, r = at[start : start + PAIRS_AT_ONCE], row[start : start + PAIRS_AT_ONCE]
            # Summed in the order of the components, so equal vectors score alike anywhere.
            score = np.cumsum(sought[a] * vectors[r], axis=1)[:, -1]
            fits = (score >= bar[a]) & (ids[r] != own[a])
            query, score, near = (np.concatenate(pair) for pair in zip(held, (a[fits], score[fits], ids[r][fits])))
            order = np.lexsort((near, -score, query))
            query, score, near = query[order], score[order], near[order]
            place = np.arange(len(query)) - np.searchsorted(query, query)
            held = tuple(c[place < k] for c in (query, score, near))
            last = place == k - 1
            bar[query[last]] = score[last]
    return held


def _above_bar(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score): the ``k`` best ``rows`` (id, vector) of each of
    ``queries`` (query_id, sought, bar), of those that score its bar or more."""
    spark = rows.sparkSession
    folder = fresh_folder(spark, "neighbour-windows")
    _write_windows(rows, folder)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, QUERIES_AT_ONCE) for at in range(0, batch.num_rows, QUERIES_AT_ONCE)):
                own = part.column("query_id").to_numpy()
                query, score, near = _search_windows(folder, own, _doubles(part.column("sought")), part.column("bar").to_numpy(), k)
                yield pa.RecordBatch.from_arrays([pa.array(own[query]), pa.array(near), pa.array(score)], ["query_id", "vec_id", "score"])

    tasks = max(spark.sparkContext.defaultParallelism, -(-queries.count() // QUERIES_AT_ONCE))
    dealt = queries.select("query_id", "sought", "bar").repartition(tasks, F.xxhash64("query_id"))
    return dealt.mapInArrow(search, "query_id long, vec_id long, score double")


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", beam: int = BEAM
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row that ``is_query`` selects,
    the ``k`` other rows with the largest inner products.

    Equal products are ordered by id. Null, zero and non-finite vectors and
    rows without an id take no part. Equal vectors share one node of the graph,
    which stands for as many of them as a result can hold.
    """
    rows = vectors.where(_usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    keyed = rows.withColumn("node", F.xxhash64("vector")).groupBy("node", "id").agg(F.first("vector").alias("vector"), F.max("asks").alias("asks")).checkpoint()
    copies = keyed.withColumn("_copy", F.row_number().over(Window.partitionBy("node").orderBy("id"))).where(F.col("_copy") <= k + 1)
    copies = copies.select("node", "id", "vector", "_copy").checkpoint()
    length = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    longest = copies.agg(F.max(length)).first()[0] or 0.0
    rest = F.sqrt(F.greatest(F.lit(longest) - length, F.lit(0.0)))
    point = F.array_append("vector", rest)
    largest = copies.agg(F.max(F.array_max(F.transform(point, F.abs)))).first()[0] or 1.0
    rounded = F.transform(point, lambda x: F.rint(x * (127 / largest)).cast("tinyint"))
    nodes = copies.where("_copy = 1").select("node", rounded.alias("point")).checkpoint()

    # Queries with equal vectors walk once. A query starts at its own node.
    asked = keyed.where("asks").select(F.col("node").alias("query"), F.col("vector").alias("sought")).dropDuplicates(["query"]).checkpoint()
    held = _walk(build_graph(nodes), nodes, asked.select("query"), beam, k + 1)
    product = F.aggregate(F.zip_with("sought", "vector", lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)

    # From nodes to all rows with their vectors.
    queries = keyed.where("asks").select(F.col("id").alias("query_id"), F.col("node").alias("query")).distinct()
    near = _best(held, "query", "node", 3 * k + 1)  # more than wanted, as rounding blurs the order
    results = near.select("query", "node").join(copies, "node").join(asked, "query").select("query", F.col("id").alias("vec_id"), product.alias("score"))
    results = queries.join(results, "query").where("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def ranked(found: DataFrame) -> DataFrame:
        placed = found.select("query_id", "vec_id", "score").distinct().withColumn("rank", F.row_number().over(order))
        return placed.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

    # The k-th best row that the walk found is the bar for all others.
    bars = ranked(results).where(F.col("rank") == k).select("query_id", F.col("score").alias("bar"))
    asking = queries.join(asked, "query").join(bars, "query_id", "left").withColumn("bar", F.coalesce("bar", F.lit(float("-inf"))))
    return ranked(_above_bar(asking.checkpoint(), copies.select("id", "vector"), k))
