"""Near-duplicate vectors by NN-descent on a neighbour graph.

The graph starts from random hyperplanes: vectors of one label that fall on the
same sides become neighbours. Each round then compares the neighbours of every
vector with each other, because neighbours of neighbours are likely neighbours,
and keeps the best few per vector. Links are the edges at or above the
threshold. A list that is full of links can't show all of them. Vectors with
such a list search again, now for the nearest ones outside of the component
that their links form, until no list is full. Then every vector is compared, in
blocks, with all of its component, which finds the links no list had room for.

An audit compares some vectors with all others, more of them where links are
rare. While too many of their links are missing, more hyperplanes are tried; if
that does not help, all vectors of a family are compared. Where even a large
audit meets few links, the search is repeated until it adds next to nothing.

Equal vectors are folded into one node that remembers how many they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.common import join_hot, table
from starforge.llm.components import components
from starforge.session import materialize

MIN_COSINE = 0.93
LIST_SIZE = 5
TABLES = 12
ROUNDS = 2
BLOCK = 1024
AUDIT_VECTORS = 256
AUDIT_LINKED = 100
MIN_RECALL = 0.97
MAX_AUDITS = 4


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups with the group borders. Rows come sorted by the first column, a hash."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        if held[0].column(0)[0] != batch.column(0)[-1]:
            rows = pa.Table.from_batches(held).combine_chunks()
            key = rows.column(0).to_numpy()
            whole = int(np.flatnonzero(key != key[-1])[-1]) + 1
            yield rows.slice(0, whole), _borders(key[:whole])
            held = rows.slice(whole).to_batches()
    if held:
        rows = pa.Table.from_batches(held).combine_chunks()
        yield rows, _borders(rows.column(0).to_numpy())


def _borders(key: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]))


def _matrix(column: pa.ChunkedArray, start: int, stop: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.slice(start, stop - start).to_pylist()), "<f8").reshape(stop - start, -1)


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, node, family, unit) for each row; the last three are null where nothing can link.

    ``unit`` holds the vector at length 1 as doubles, ``node`` is the same for
    equal vectors, and only vectors of one ``family`` (label and length) compare.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for label, values in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                v = np.array([np.nan if x is None else x for x in values or ()], np.float64)
                size = np.abs(v).max() if len(v) else 0.0
                good = label is not None and size > 0 and np.isfinite(size)
                v = v / size if good else v
                units.append((v / np.sqrt(v @ v)).astype("<f8").tobytes() if good else None)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(units, pa.binary())], ["vec_id", "label", "unit"])

    label = F.col("label").cast("string")
    rows = vectors.select(F.col("vec_id").cast("long"), label.alias("label"), F.col("embedding").cast("array<double>"))
    found = rows.mapInArrow(run, "vec_id long, label string, unit binary")
    known = lambda c: F.when(F.col("unit").isNotNull(), c)
    return found.select(
        "vec_id",
        known(F.xxhash64("label", "unit")).alias("node"),
        known(F.xxhash64("label", F.octet_length("unit"))).alias("family"),
        "unit",
    )


def _best(edges: DataFrame, most: int) -> DataFrame:
    """The nearest ``most`` neighbours of each node; (node, other, cosine)."""
    order = Window.partitionBy("node").orderBy(F.desc("cosine"), "other")
    once = edges.groupBy("node", "other").agg(F.max("cosine").alias("cosine"))
    return once.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most).drop("_n")


def _compare_all(rows: DataFrame, most: int) -> DataFrame:
    """``rows`` has (group, node, component, unit). The best neighbours of each node within each group.

    Nodes of one component are no neighbours of each other. A large group is
    compared in consecutive portions of ``BLOCK`` rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table_, borders in _groups(batches):
            nodes, units = table_.column("node").to_numpy(), table_.column("unit")
            known = table_.column("component").to_numpy()
            out: list[list[np.ndarray]] = [[], [], []]
            for first, last in zip(borders[:-1].tolist(), borders[1:].tolist()):
                for start in range(first, last, BLOCK):
                    stop = min(last, start + BLOCK)
                    if stop - start < 2:
                        continue
                    near = (v := _matrix(units, start, stop)) @ v.T
                    here = nodes[start:stop]
                    near[known[start:stop, None] == known[start:stop]] = -2
                    k = min(most, stop - start - 1)
                    top = np.argpartition(-near, k - 1, axis=1)[:, :k]
                    cosine = np.take_along_axis(near, top, axis=1).ravel()
                    good = cosine > -2
                    out[0].append(np.repeat(here, k)[good])
                    out[1].append(here[top].ravel()[good])
                    out[2].append(cosine[good])
            if out[0]:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in out], ["node", "other", "cosine"])

    rows = rows.select("group", "node", "component", "unit").repartition("group").sortWithinPartitions("group", F.xxhash64("group", "node"))
    return rows.mapInArrow(run, "node long, other long, cosine double")


def _by_hyperplanes(nodes: DataFrame, bits: int, seed: tuple[int, int]) -> DataFrame:
    """Groups of nodes on the same sides of ``bits`` random hyperplanes, in each of ``TABLES`` tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            sides = []
            for unit in batch.column("unit").to_pylist():
                v = np.frombuffer(unit, "<f8")
                if len(v) not in planes:
                    planes[len(v)] = np.random.default_rng([*seed, len(v)]).standard_normal((TABLES * bits, len(v)))
                over = (planes[len(v)] @ v > 0).reshape(TABLES, bits)
                sides.append((over @ (1 << np.arange(bits))).tolist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sides, pa.list_(pa.int64()))], [*batch.schema.names, "sides"])

    placed = nodes.select("node", "family", "component", "unit")
    placed = placed.mapInArrow(run, "node long, family long, component long, unit binary, sides array<long>")
    placed = placed.select("node", "family", "component", "unit", F.posexplode("sides").alias("table", "side"))
    return placed.select(F.xxhash64("family", "table", "side").alias("group"), "node", "component", "unit")


def _descend(lists: DataFrame, near: DataFrame, nodes: DataFrame) -> DataFrame:
    """One round: all neighbours of a node, in either direction and from both tables, are compared with each other."""
    known = lists.union(near)
    both = known.select("node", "other").union(known.select("other", "node")).distinct()
    around = both.select(F.col("node").alias("group"), F.col("other").alias("node"))
    rows = join_hot(around, nodes.select("node", "component", "unit"), "node", "inner").select("group", "node", "component", "unit")
    found = _compare_all(rows.union(nodes.select(F.col("node").alias("group"), "node", "component", "unit")), LIST_SIZE)
    return _best(lists.union(found), LIST_SIZE)


def _connect(nodes: DataFrame, near: DataFrame, groups: DataFrame, min_cosine: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """Search links between the components in ``groups`` (node, component) and join what they connect.

    ``near`` has the nearest neighbours known so far. Both tables are returned
    with what was found. A list with room left shows all links that leave the
    component, so only nodes with full lists search again. Each of these has
    just joined another component, so the search ends.
    """
    asked = nodes
    for step in count():
        placed = asked.select("node", "family", "unit").join(groups, "node", "left")
        placed = materialize(placed.withColumn("component", F.coalesce("component", "node")), "vectors-asked")
        bits = min(30, max(1, math.ceil(math.log2(max(2, placed.count() / 64)))))
        lists = materialize(_best(_compare_all(_by_hyperplanes(placed, bits, (seed, step)), LIST_SIZE), LIST_SIZE), "neighbours")
        for _ in range(ROUNDS):
            lists = materialize(_descend(lists, near, placed), "neighbours")
        links = lists.where(F.col("cosine") >= min_cosine)
        if links.isEmpty():
            return near, groups
        near = materialize(_best(near.union(lists), LIST_SIZE), "neighbours")
        groups = materialize(components(groups.union(links.select("node", "other")).toDF("a", "b")), "vector-groups")
        full = links.groupBy("node").count().where(F.col("count") >= LIST_SIZE).select("node")
        if full.isEmpty():
            return near, groups
        asked = nodes.join(full, "node")


def _smallest_reached(hit: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """For each row the smallest node, of rows or columns, that a chain of hits leads to."""
    far = np.iinfo(np.int64).max
    while True:
        columns = np.minimum(columns, np.where(hit, rows[:, None], far).min(axis=0, initial=far))
        reached = np.minimum(rows, np.where(hit, columns, far).min(axis=1, initial=far))
        if (reached == rows).all():
            return rows
        rows = reached


def _compare_whole(nodes: DataFrame, groups: DataFrame, min_cosine: float, chains: bool = False) -> DataFrame:
    """Compare each node with its whole component, block by block.

    Returns (node, reached, linked) per node and block: how many rows are linked
    to the node and, with ``chains``, a node that its links lead to. These
    connect all that the links connect.
    """
    sized = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    placed = join_hot(groups, sized, "component", "inner").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    rows = placed.join(nodes.select("node", "unit", "copies"), "node")
    pair = lambda a, b: F.xxhash64("component", a.cast("long"), b.cast("long"))
    # Each row asks in its own block's turn against every block, and answers in every block's turn against its own.
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)).alias("other")
    rows = rows.select("*", other)
    asks = rows.select(pair(F.col("block"), F.col("other")).alias("group"), "node", "unit", "copies", F.lit(True).alias("asks"))
    answers = rows.select(pair(F.col("other"), F.col("block")).alias("group"), "node", "unit", "copies", F.lit(False).alias("asks"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table_, borders in _groups(batches):
            nodes_, asks_ = table_.column("node").to_numpy(), table_.column("asks").to_numpy()
            copies, units = table_.column("copies").to_numpy(), table_.column("unit")
            out: list[list[np.ndarray]] = [[], [], []]
            for start, stop in zip(borders[:-1].tolist(), borders[1:].tolist()):
                v, ask = _matrix(units, start, stop), asks_[start:stop]
                here, weight = nodes_[start:stop], copies[start:stop]
                hit = (v[ask] @ v[~ask].T >= min_cosine) & (here[ask][:, None] != here[~ask])
                out[0].append(here[ask])
                out[1].append(_smallest_reached(hit, here[ask], here[~ask]) if chains else here[ask])
                out[2].append(hit @ weight[~ask])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in out], ["node", "reached", "linked"])

    dealt = asks.union(answers).repartition("group").sortWithinPartitions("group")
    return dealt.mapInArrow(run, "node long, reached long, linked long")


def _degrees(compared: DataFrame) -> DataFrame:
    return materialize(compared.groupBy("node").agg(F.sum("linked").alias("linked")), "vector-links")


def _true_links(nodes: DataFrame, most: int, min_cosine: float) -> DataFrame:
    """(node, linked) of ``most`` nodes, from comparing them with all others."""
    asked: dict[int, list] = {}
    for q in nodes.orderBy(F.xxhash64("node")).limit(most).select("node", "family", "unit").collect():
        asked.setdefault(q.family, []).append((q.node, bytes(q.unit)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(f, rows[i : i + BLOCK]) for f, rows in asked.items() for i in range(0, len(rows), BLOCK)]
        parts = [(f, np.array([n for n, _ in rows]), np.frombuffer(b"".join(u for _, u in rows), "<f8").reshape(len(rows), -1)) for f, rows in parts]
        total = [np.zeros(len(ids), np.int64) for _, ids, _ in parts]
        for batch in batches:
            node, family, copies = (batch.column(c).to_numpy() for c in ("node", "family", "copies"))
            for (f, ids, v), linked in zip(parts, total):
                rows = np.flatnonzero(family == f)
                if len(rows):
                    units = np.frombuffer(b"".join(batch.column("unit").take(pa.array(rows)).to_pylist()), "<f8").reshape(len(rows), -1)
                    linked += ((v @ units.T >= min_cosine) & (ids[:, None] != node[rows])) @ copies[rows]
        for (_, ids, _), linked in zip(parts, total):
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(linked)], ["node", "linked"])

    true = nodes.select("node", "family", "unit", "copies").mapInArrow(run, "node long, linked long")
    return true.groupBy("node").agg(F.sum("linked").alias("linked"))


def _recall(found: DataFrame, true: DataFrame) -> tuple[float, int]:
    """Share of its links in ``true`` that ``found`` has for a node, averaged over the linked nodes, and their number."""
    both = true.where("linked > 0").join(found.select("node", F.col("linked").alias("found")), "node", "left")
    share, linked = both.agg(F.avg(F.least(F.lit(1.0), F.coalesce("found", F.lit(0)) / F.col("linked"))), F.count("*")).first()
    return (share if linked else 1.0), linked


def audit_recall(nodes: DataFrame, found: DataFrame, before: DataFrame | None, min_cosine: float) -> float:
    """Average share of the true links of a vector that are in ``found`` (node, linked); 1.0 if there are none.

    The audit grows until it has met ``AUDIT_LINKED`` linked vectors, or up to a
    multiple of the square root of the table. If it met fewer, the links
    ``before`` the last search must also hold nearly all that are known now.
    """
    size, asked = nodes.count(), AUDIT_VECTORS
    most = max(AUDIT_VECTORS, 16 * math.isqrt(size))
    while True:
        recall, linked = _recall(found, _true_links(nodes, asked, min_cosine))
        if linked >= AUDIT_LINKED or asked >= size:
            return recall
        if asked >= most:
            return min(recall, _recall(before, found)[0]) if before is not None else 0.0
        asked = min(most, 4 * asked)


def near_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``vectors`` has (vec_id, embedding, label). Returns vec_id, n_links, component_id and kept per row.

    Null, zero and non-finite vectors and those without a label link with
    nothing. Repeated rows count as vectors of their own.
    """
    rows = materialize(unit_vectors(vectors), "vectors")
    nodes = rows.where("node is not null").groupBy("node").agg(
        F.first("family").alias("family"), F.first("unit").alias("unit"), F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize(nodes, "vector-nodes")
    near = vectors.sparkSession.createDataFrame([], "node long, other long, cosine double")
    groups = vectors.sparkSession.createDataFrame([], "node long, component long")
    linked = None
    for attempt in range(MAX_AUDITS):
        near, groups = _connect(nodes, near, groups, min_cosine, attempt)
        before, linked = linked, _degrees(_compare_whole(nodes, groups, min_cosine))
        if audit_recall(nodes, linked, before, min_cosine) >= MIN_RECALL:
            break
    else:
        families = nodes.select("node", F.col("family").alias("component"))
        compared = materialize(_compare_whole(nodes, families, min_cosine, chains=True), "vectors-compared")
        groups = materialize(components(compared.select(F.col("node").alias("a"), F.col("reached").alias("b"))), "vector-groups")
        linked = _degrees(compared)
    named = nodes.select("node", "copies", "first_id").join(groups, "node", "left").join(linked, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = join_hot(named, smallest, "component").withColumn("n_links", F.coalesce("linked", F.lit(0)) + F.col("copies") - 1)
    out = join_hot(rows.select("vec_id", "node"), named.select("node", "n_links", "component_id"), "node")
    component = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    out = out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"))
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the embeddings table."""
    return near_vectors(table(spark, folder, "embeddings"))
