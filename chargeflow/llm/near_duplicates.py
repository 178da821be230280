"""Near-duplicate texts by MinHash with tensored banding, verified on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chargeflow.llm.shingles import mixed, random_words, shingle_sets
from chargeflow.llm.tables import read_table, releasing, without
from chargeflow.operators.components import connected_components
from chargeflow.plans.common import materialize

# Two collections of PARTS keys, each key made of ROWS MinHash values.  Every
# pair of one key from either collection names a table: 64 tables of 6 values
# from 48 MinHash values, where plain banding would need 384.  Texts with a
# similarity of 0.85 share a table with a probability of 0.999, those with one
# of 0.8 with a probability of 0.994.
PARTS = 8
ROWS = 3

# Sets that are compared with each other in one task have about so many shingles
# on either side, where a set counts for SET_COST more than it has.
BLOCK_SHINGLES = 400_000
SET_COST = 400

_MINHASH = random_words(2 * PARTS * ROWS, 5)[:, None]
_FOLD = random_words(ROWS, 3)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """doc_id, number of shingles, a 128-bit hash of the set, and the 16 keys."""
    for batch in batches:
        n, one, two, keys = [], [], [], []
        for shingles in shingle_sets(batch["text"]):
            n.append(len(shingles))
            one.append(shingles.sum(dtype=np.uint64))
            two.append(mixed(shingles).sum(dtype=np.uint64))
            if len(shingles):
                least = np.array([(shingles * m).min() for m in _MINHASH[:, 0]]) if len(shingles) > 20_000 \
                    else (shingles[None, :] * _MINHASH).min(axis=1)
                keys.append(mixed((least.reshape(-1, ROWS) * _FOLD).sum(axis=1, dtype=np.uint64)))
            else:
                keys.append(np.zeros(2 * PARTS, np.uint64))
        flat = np.concatenate(keys).view(np.int64) if keys else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(n, pa.int64()), pa.array(np.array(one, np.uint64).view(np.int64)),
             pa.array(np.array(two, np.uint64).view(np.int64)),
             pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * 2 * PARTS, flat)],
            names=["doc_id", "n", "one", "two", "keys"])


def _tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per set and table: its key there, a finer key, and the set's document."""
    for batch in batches:
        for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
            keys = part["keys"].flatten().to_numpy().view(np.uint64).reshape(-1, 2 * PARTS)
            first, second = keys[:, :PARTS], keys[:, PARTS:]
            table = mixed(first[:, :, None] * np.uint64(3) + second[:, None, :])
            finer = mixed(table + np.roll(first, -1, axis=1)[:, :, None]).astype(np.uint32)
            ids = part["rep"].to_numpy().repeat(PARTS * PARTS)
            yield pa.RecordBatch.from_arrays([pa.array(table.ravel().view(np.int64)),
                                              pa.array(finer.ravel().view(np.int32)), pa.array(ids)],
                                             names=["key", "finer", "rep"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, shingles in enumerate(shingle_sets(batch["text"])):
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].slice(i, 1),
                 pa.ListArray.from_arrays(np.array([0, len(shingles)], np.int32), shingles.view(np.int64))],
                names=["doc_id", "shingles"])


def meetings(distinct: DataFrame) -> DataFrame:
    """The sets that meet others in a table: key, finer key and rep, with the group's smallest set and its size."""
    members = distinct.select("rep", "keys").mapInArrow(releasing(_tables), "key long, finer int, rep long")
    groups = (members.groupBy("key").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("size"))
              .where("size > 1"))
    return materialize(members.join(groups, "key"))


def candidate_pairs(grouped: DataFrame) -> DataFrame:
    """Pairs (a, b) of sets that meet in a table, a few per set instead of all pairs of a group.

    In every table a group's sets are compared with its smallest one.  Groups
    of three or more are also split by one more key, and the sets of each part
    are compared with its smallest and its largest one.  This links most of a
    group; ``remaining_links`` compares the members that are still apart.
    """
    parts = (grouped.where("size > 2").groupBy("key", "finer")
             .agg(F.min("rep").alias("low"), F.max("rep").alias("high")))
    by_first = grouped.select(F.col("first").alias("a"), F.col("rep").alias("b"))
    inside = grouped.join(parts, ["key", "finer"])
    by_low = inside.select(F.col("low").alias("a"), F.col("rep").alias("b"))
    by_high = inside.select(F.col("rep").alias("a"), F.col("high").alias("b"))
    return by_first.unionByName(by_low).unionByName(by_high).where("a < b").distinct()


def _sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """doc_id and shingles of the documents in the one column of ``ids``."""
    ids = ids.toDF("_id").distinct()
    return materialize(docs.select("doc_id", "text").join(ids, F.col("doc_id") == F.col("_id"), "left_semi")
                       .mapInArrow(releasing(_sets), "doc_id long, shingles array<long>"))


def verified(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    sets = _sets_of(docs, pairs.select(F.explode(F.array("a", "b"))))
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(right, "b").join(left, "a")
            .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b") - shared).alias("all"))
            .where(F.col("shared") * 100 >= F.col("all") * percent).select("a", "b"))


def _shared_shingles(sets: pa.ListArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many shingles each set of ``left`` shares with each of ``right``, both given as row numbers."""
    rows = np.repeat(np.arange(len(sets)), sets.value_lengths().to_numpy())
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles, kind="stable")
    shingles, rows = shingles[order], rows[order]
    starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1]))
    holders = np.diff(np.append(starts, len(shingles)))
    # Shingles that stand in the same sets make one column, weighted with their number.
    pattern = np.add.reduceat(random_words(len(sets), 13)[rows], starts)
    starts, holders, pattern = (x[holders > 1] for x in (starts, holders, pattern))
    _, first, weights = np.unique(pattern, return_index=True, return_counts=True)
    shared = np.zeros((len(left), len(right)))
    for at in range(0, len(first), 2048):
        columns = first[at:at + 2048]
        n = holders[columns]
        inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        holds = np.zeros((len(sets), len(columns)), np.float32)
        holds[rows[np.repeat(starts[columns], n) + inside], np.repeat(np.arange(len(columns)), n)] = 1
        shared += (holds[left] * weights[at:at + 2048].astype(np.float32)) @ holds[right].T
    return shared


def _joining(links: np.ndarray, component: np.ndarray) -> list[int]:
    """The places of those links (pairs of rows) that join components which the links before them left apart."""
    above: dict[int, int] = {}

    def root(node: int) -> int:
        while above.setdefault(node, node) != node:
            node = above[node]
        return node

    places = []
    for place, (a, b) in enumerate(component[links].tolist()):
        a, b = root(a), root(b)
        if a != b:
            above[max(a, b)] = min(a, b)
            places.append(place)
    return places


def remaining_links(grouped: DataFrame, distinct: DataFrame, groups: DataFrame, docs: DataFrame,
                    percent: int) -> DataFrame:
    """Links (a, b) between sets that meet in a table but are in different components of ``groups``.

    A group's smallest set has been compared with all others, so only groups
    with two other members that are apart are left.  Their members are grouped
    anew by the keys of the first collection, of which sets that meet share at
    least one; that makes 8 groups a set instead of 64.  In each group, all
    sets outside its largest component are compared with all others, in
    blocks of bounded size that are spread over the tasks.
    """
    named = distinct.select("rep", "n", "keys").join(groups, F.col("rep") == F.col("node"), "left").select(
        "rep", "n", "keys", F.coalesce("component", "rep").alias("component"))
    others = grouped.where("size > 2 and rep != first").select("key", "rep").join(named.drop("n", "keys"), "rep")
    apart = (others.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high").select("key"))
    open_sets = materialize(others.join(apart, "key", "left_semi").select("rep").distinct())
    members = materialize(named.join(open_sets, "rep", "left_semi").select(
        "rep", "component", (F.col("n") + SET_COST).alias("cost"),
        F.posexplode(F.slice("keys", 1, PARTS)).alias("place", "key")))

    by = ["place", "key"]
    sizes = (members.groupBy(*by, "component").agg(F.sum("cost").alias("cost"))
             .groupBy(*by).agg(F.max_by("component", F.struct("cost", "component")).alias("largest"),
                               F.max("cost").alias("most"), F.sum("cost").alias("cost"))
             .where("cost > most")
             .select(*by, "largest",
                     F.ceil((F.col("cost") - F.col("most")) / BLOCK_SHINGLES).cast("int").alias("small"),
                     F.ceil(F.col("most") / BLOCK_SHINGLES).cast("int").alias("large")))
    # Blocks 0 to small - 1 hold the smaller components, the ones after them the largest.
    inside, dealt = F.col("component") == F.col("largest"), F.xxhash64("rep")
    block = F.when(inside, F.col("small") + F.pmod(dealt, "large")).otherwise(F.pmod(dealt, "small")).cast("int")
    partners = F.sequence(F.lit(0), F.when(inside, F.col("small")).otherwise(F.col("small") + F.col("large")) - 1)
    placed = (members.join(sizes, by).select(*by, "rep", "component", block.alias("block"), partners.alias("partners"))
              .select(*by, "rep", "component", "block", F.explode("partners").alias("partner"))
              .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}))

    def compare(sets: pa.Table) -> pa.Table:
        sets = sets.combine_chunks()
        ids, component, block = (sets[name].to_numpy() for name in ("rep", "component", "block"))
        left, right = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
        shingles = sets["shingles"].chunk(0)
        n = shingles.value_lengths().to_numpy().astype(np.int64)
        shared = _shared_shingles(shingles, left, right)
        similar = shared * 100 >= (n[left][:, None] + n[right] - shared) * percent
        a, b = np.nonzero(similar & (component[left][:, None] != component[right]))
        links = np.stack([left[a], right[b]], axis=1)
        links = links[_joining(links, component)]
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    sets = _sets_of(docs, open_sets).withColumnRenamed("doc_id", "rep")
    return placed.join(sets, "rep").groupBy(*by, "low", "high").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, percent: int) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): its group of near-duplicate texts.

    Texts are linked when their sets of five-word shingles overlap by ``percent``
    or more; a group is all that can be reached over links.  Texts with equal
    sets are linked at once and go on as one set, so large groups of copies
    cost no more than one text.

    Returns doc_id, n_shingles, component_id (the group's smallest doc_id) and
    kept.  Null texts and texts without words have no shingles and no links.
    Rows sharing a doc_id are one document.  A row without doc_id joins the
    group of an equal text, but is linked with no other.
    """
    signed = materialize(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        releasing(_signatures), "doc_id long, n long, one long, two long, keys array<long>"))
    same = ["n", "one", "two"]
    distinct = (signed.where("n > 0 and doc_id is not null").groupBy(*same)
                .agg(F.min("doc_id").alias("rep"), F.first("keys").alias("keys")))
    distinct = materialize(distinct)
    grouped = meetings(distinct)
    groups = connected_components(verified(candidate_pairs(grouped), docs, percent))
    more = materialize(remaining_links(grouped, distinct, groups, docs, percent))
    if not more.isEmpty():
        groups = connected_components(groups.toDF("a", "b").unionByName(more))
    named = (distinct.select(*same, "rep").join(groups, F.col("rep") == F.col("node"), "left")
             .select(*same, F.coalesce("component", "rep").alias("group_id")))
    group = F.coalesce("group_id", "doc_id")
    return signed.drop("keys").join(named, same, "left").select(
        "doc_id", F.col("n").alias("n_shingles"), group.alias("component_id"),
        F.col("doc_id").eqNullSafe(group).alias("kept"))


def drop_near_duplicates(docs: DataFrame, percent: int) -> DataFrame:
    """``docs`` with one document left of every near-duplicate group, all columns kept."""
    return without(docs, near_duplicates(docs, percent).where(~F.col("kept")).select("doc_id"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of texts that are alike by 85 % or more, and whether it stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"), 85)
