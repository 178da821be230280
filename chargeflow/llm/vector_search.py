"""Exact search for the largest inner products, with cover trees over queries and data."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chargeflow.llm.tables import read_table
from chargeflow.plans.common import materialize

# Vectors are dealt to the nearest of some of them, the pivots, and those of a pivot
# into blocks of about this size, with one tree each.
BLOCK_VECTORS = 4096
# Pivots of vectors of one length; they are sent to every task.
MAX_PIVOTS = 1024
# Groups of queries that are searched in one block of vectors by the same task.
SHARE_GROUPS = 64
LEAF_VECTORS = 64
# A node is only split if its children hold so many vectors on average; where
# vectors lie far apart from each other, smaller nodes could not be left out either.
CHILD_VECTORS = 4
# Vectors that are compared with a group of queries at once.
STEP_VECTORS = 1024


@dataclass
class CoverTree:
    """Vectors in tree order; each node covers a run of them around its first one.

    Children of a node lie within half its radius of their own centre, and
    their centres are at least that far apart.
    """

    ids: np.ndarray
    vectors: np.ndarray
    start: np.ndarray  # first vector of each node, its centre
    end: np.ndarray
    radius: np.ndarray
    first: np.ndarray  # first child; children follow each other, and a leaf has none
    last: np.ndarray


def cover_tree(ids: np.ndarray, vectors: np.ndarray) -> CoverTree:
    """A tree over at least one vector."""
    order = np.argsort(ids, kind="stable")
    nodes: list[list[float]] = []
    squares = np.einsum("ij,ij->i", vectors, vectors)

    def distances(center: int, members: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(squares[members] + squares[center] - 2 * (vectors[members] @ vectors[center]), 0))

    nodes.append([0, len(order), 0.0, 0, 0])
    at = 0
    while at < len(nodes):
        start, end = int(nodes[at][0]), int(nodes[at][1])
        members = order[start:end].copy()  # the order is rewritten below
        away = distances(members[0], members)
        radius = float(away.max())
        nodes[at][2] = radius
        if end - start > LEAF_VECTORS and radius > 0:
            children, placed = [], start
            while len(members) and len(children) * CHILD_VECTORS <= end - start:
                near = away <= radius / 2
                near[0] = True
                order[placed:placed + near.sum()] = members[near]
                children.append([placed, placed + int(near.sum()), 0.0, 0, 0])
                placed += int(near.sum())
                members = members[~near]
                away = distances(members[0], members) if len(members) else away
            order[placed:end] = members
            if not len(members):
                nodes[at][3:] = len(nodes), len(nodes) + len(children)
                nodes += children
        at += 1
    start, end, radius, first, last = map(np.array, zip(*nodes))
    return CoverTree(ids[order], vectors[order], start.astype(int), end.astype(int), radius,
                     first.astype(int), last.astype(int))


@dataclass
class Search:
    """The queries of one tree with the ``k`` largest inner products that each has met.

    A query is not compared with vectors of its own id; equal products go to
    smaller ids.  ``least`` never exceeds a query's k-th largest product among all vectors.
    """

    queries: CoverTree
    k: int
    best: list[np.ndarray] = field(init=False)  # rows of product and vector id
    least: np.ndarray = field(init=False)
    compared: int = 0  # products that were computed

    def __post_init__(self) -> None:
        self.least = np.full(len(self.queries.ids), -np.inf)
        self.forget()

    def forget(self) -> None:
        """Drop the products, but keep what they say about the k-th largest."""
        self.best = [np.zeros((0, 2), np.int64)] * len(self.least)

    def worst(self, node: int = 0) -> float:
        """What a vector must reach to matter to any query of ``node``."""
        return float(self.least[self.queries.start[node]:self.queries.end[node]].min())

    def limits(self, node: int, centers: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """What products of queries of ``node`` with vectors within ``radius`` of ``centers`` cannot exceed."""
        query, reach = self.queries.vectors[self.queries.start[node]], self.queries.radius[node]
        norms = np.sqrt(np.einsum("ij,ij->i", centers, centers))
        limit = centers @ query + reach * norms + radius * (np.sqrt(query @ query) + reach)
        return limit + 1e-9 * np.abs(limit) + 1e-3

    def meet(self, data: CoverTree) -> None:
        """Search ``data``, from pairs of wide nodes down to pairs of leaves."""
        self._visit(0, np.array([0]), data)

    def _products(self, node: int, at: np.ndarray, data: CoverTree) -> np.ndarray:
        own = slice(self.queries.start[node], self.queries.end[node])
        products = self.queries.vectors[own] @ data.vectors[at].T
        products[data.ids[at] == self.queries.ids[own, None]] = -np.inf
        self.compared += products.size
        return products

    def _raise(self, node: int, products: np.ndarray) -> None:
        if products.shape[1] > self.k:
            own = slice(self.queries.start[node], self.queries.end[node])
            self.least[own] = np.maximum(self.least[own], np.partition(products, -self.k, axis=1)[:, -self.k])

    def _reachable(self, node: int, nodes: np.ndarray, data: CoverTree) -> np.ndarray:
        """Those of the data's ``nodes`` that may matter to ``node``, the most promising first."""
        limits = self.limits(node, data.vectors[data.start[nodes]], data.radius[nodes])
        order = np.argsort(-limits)
        return nodes[order[limits[order] >= self.worst(node)]]

    def _visit(self, node: int, nodes: np.ndarray, data: CoverTree) -> None:
        """Search the data's ``nodes`` for the queries of ``node``, always splitting the wider side of a pair."""
        is_leaf = self.queries.last[node] == 0
        while True:
            nodes = self._reachable(node, nodes, data)
            wide = (data.last[nodes] > 0) & (is_leaf | (data.radius[nodes] >= self.queries.radius[node]))
            if not wide.any():
                break
            opened = [np.arange(data.first[n], data.last[n]) for n in nodes[wide]]
            nodes = np.concatenate([nodes[~wide], *opened])
            if is_leaf:  # centres are vectors too, so their products bound the k-th ones from below
                self._raise(node, self._products(node, data.start[nodes], data))
        if is_leaf:
            self._scan(node, nodes, data)
        elif len(nodes):
            for child in range(self.queries.first[node], self.queries.last[node]):
                self._visit(child, nodes, data)

    def _scan(self, node: int, leaves: np.ndarray, data: CoverTree) -> None:
        first = self.queries.start[node]
        while len(leaves):
            upto = max(1, int(np.searchsorted(np.cumsum(data.end[leaves] - data.start[leaves]), STEP_VECTORS)))
            at = np.concatenate([np.arange(data.start[n], data.end[n]) for n in leaves[:upto]])
            products = self._products(node, at, data)
            self._raise(node, products)
            for i, row in enumerate(products, first):
                hit = np.flatnonzero((row >= self.least[i]) & (row > -np.inf))
                if len(hit):
                    both = np.concatenate([self.best[i], np.column_stack([row[hit].astype(np.int64), data.ids[at[hit]]])])
                    self.best[i] = both[np.lexsort((both[:, 1], -both[:, 0]))[:self.k]]
                    if len(self.best[i]) == self.k:
                        self.least[i] = max(self.least[i], self.best[i][-1, 0])
            leaves = self._reachable(node, leaves[upto:], data)


@dataclass
class Cells:
    """The pivots of vectors of one length, how far their vectors lie from them, and into how many blocks they are cut."""

    pivots: np.ndarray
    radius: np.ndarray
    blocks: np.ndarray


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _in_trees(rows: DataFrame, block_vectors: int) -> tuple[dict[int, Cells], DataFrame]:
    """The cells of ``rows`` by vector length, and a pickled tree per block: size, cell, block and tree."""
    bucket = F.pmod(F.xxhash64("vec_id"), F.lit(min(MAX_PIVOTS, max(1, -(-rows.count() // block_vectors)))))
    chosen = rows.groupBy("size", bucket).agg(F.min_by("vector", F.xxhash64("vec_id", "vector")).alias("vector"))
    pivots: dict[int, list[list[float]]] = {}
    for row in chosen.collect():  # at most MAX_PIVOTS for each length
        pivots.setdefault(row["size"], []).append(row["vector"])
    centers = {size: np.array(sorted(found)) for size, found in pivots.items()}

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                vectors, own = _matrix(part["vector"]), centers[size]
                squares = (np.einsum("ij,ij->i", vectors, vectors)[:, None] - 2 * (vectors @ own.T)
                           + np.einsum("ij,ij->i", own, own))
                away = np.sqrt(np.maximum(squares.min(axis=1), 0))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(squares.argmin(axis=1)), pa.array(away)],
                                                 names=[*part.schema.names, "cell", "away"])

    celled = rows.select("vec_id", "vector", "size").mapInArrow(
        nearest, "vec_id long, vector array<double>, size int, cell long, away double")
    cells = {size: Cells(own, np.zeros(len(own)), np.zeros(len(own), int)) for size, own in centers.items()}
    held = celled.groupBy("size", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect()
    for row in held:  # one row for each pivot at most
        cells[row["size"]].radius[row["cell"]] = row["radius"]
        cells[row["size"]].blocks[row["cell"]] = -(-row["n"] // block_vectors)

    def build(block: pa.Table) -> pa.Table:
        tree = cover_tree(block["vec_id"].to_numpy(), _matrix(block["vector"]))
        return pa.table({**{name: block[name][:1] for name in ("size", "cell", "block")},
                         "tree": pa.array([pickle.dumps(tree)], pa.binary())})

    cuts = rows.sparkSession.createDataFrame(
        [(size, cell, n) for size, own in cells.items() for cell, n in enumerate(own.blocks.tolist())],
        "size int, cell long, blocks long")
    trees = (celled.join(F.broadcast(cuts), ["size", "cell"])
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")))
             .groupBy("size", "cell", "block").applyInArrow(build, "size int, cell long, block long, tree binary"))
    return cells, trees


_PLACE = ["size", "cell", "block", "share"]
_ASKED = "size int, cell long, block long, share long, search binary"
_FIELDS = [("size", pa.int32()), ("cell", pa.int64()), ("block", pa.int64()), ("share", pa.int64()), ("search", pa.binary())]


def _home(search: Search, cells: Cells) -> int:
    """The cell that a group of queries searches first."""
    return int(np.argmax(cells.pivots @ search.queries.vectors[0]))


def _first_searches(trees: DataFrame, cells: dict[int, Cells], k: int, shares: int) -> DataFrame:
    """A search for each tree of queries, sent to one block of its home cell."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, cell, block, tree in zip(*(batch[name].to_pylist() for name in ("size", "cell", "block", "tree"))):
                if size in cells:
                    search = Search(pickle.loads(tree), k)
                    yield pa.RecordBatch.from_pylist([{
                        "size": size, "cell": _home(search, cells[size]), "block": 0, "share": (cell + block) % shares,
                        "search": pickle.dumps(search)}], pa.schema(_FIELDS))

    return trees.mapInArrow(ask, _ASKED)


def further_searches(searched: DataFrame, cells: dict[int, Cells]) -> DataFrame:
    """Each search again for every other block that may hold a vector for its queries, given what it has found."""
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                search, own = pickle.loads(row["search"]), cells[row["size"]]
                search.forget()
                row["search"] = pickle.dumps(search)
                for cell in np.flatnonzero(search.limits(0, own.pivots, own.radius) >= search.worst()).tolist():
                    places = [row | {"cell": cell, "block": block} for block in range(own.blocks[cell])
                              if (cell, block) != (row["cell"], row["block"])]
                    for place in places:
                        yield pa.RecordBatch.from_pylist([place], pa.schema(_FIELDS))

    return searched.mapInArrow(ask, _ASKED)


def _search(asked: DataFrame, trees: DataFrame) -> DataFrame:
    """The searches of ``asked`` after each has met the tree at its place."""
    def meet(searches: pa.Table, tree: pa.Table) -> pa.Table:
        if not len(searches) or not len(tree):  # a small cell may leave a block empty
            return searches
        data, after = pickle.loads(tree["tree"][0].as_py()), []
        for one in searches["search"]:
            search = pickle.loads(one.as_py())
            search.meet(data)
            after.append(pickle.dumps(search))
        return searches.set_column(searches.schema.get_field_index("search"), "search", pa.array(after, pa.binary()))

    return asked.groupBy(*_PLACE).cogroup(trees.groupBy(*_PLACE)).applyInArrow(meet, _ASKED)


def _products(searched: DataFrame) -> DataFrame:
    """What searches have found: query_id, vec_id and score."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for one in batch["search"]:
                search = pickle.loads(one.as_py())
                query = np.repeat(search.queries.ids, [len(b) for b in search.best])
                found = np.concatenate(search.best)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (query, found[:, 1], found[:, 0])],
                                                 names=["query_id", "vec_id", "score"])

    return searched.mapInArrow(read, "query_id long, vec_id long, score long")


def nearest_by_product(data: DataFrame, queries: DataFrame, k: int, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """For each of ``queries`` the ``k`` vectors of ``data`` with the largest inner product.

    Both have vec_id (long) and vector (whole numbers as double, small enough
    that products stay below 2^53).  Near vectors are indexed together, queries
    like data.  A group of queries first searches the block that promises most,
    and then only those blocks where its k-th products can still be beaten.

    Vectors are only compared with those of equal length; empty vectors and
    rows without vec_id take no part.  Rows that share a vec_id are separate
    vectors, but never compared with each other.

    Returns query_id, rank (from 1), vec_id and score.
    """
    def sized(rows: DataFrame) -> DataFrame:
        return (rows.select("vec_id", "vector", F.size("vector").alias("size"))
                .where("vec_id is not null and size > 0"))

    cells, trees = _in_trees(sized(data), block_vectors)
    groups, asked = _in_trees(sized(queries), block_vectors)
    shares = max(1, -(-sum(int(own.blocks.sum()) for own in groups.values()) // SHARE_GROUPS))
    trees = materialize(trees).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shares - 1).cast("long"))))
    first = materialize(_search(_first_searches(asked, cells, k, shares), trees))
    found = _products(first).unionByName(_products(_search(further_searches(first, cells), trees)))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all embeddings.

    Components are scaled to whole numbers, floor(256 x), so that scores are
    exact.  Vectors with a missing or non-finite component are left out.
    """
    rows = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False))).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * 256).cast("double")).alias("vector"))
    return nearest_by_product(rows, rows.where("vec_id % 50 = 0"), k=5)
