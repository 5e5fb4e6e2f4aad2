"""Near-duplicate embeddings by NN-descent.

Every vector keeps a list of its nearest neighbours found so far.  The lists
start from the leaves of a few random-projection trees and are refined by
comparing neighbours of neighbours.  Neighbours at or above the threshold link
vectors into components.  Where duplicates are many a list fills up with them, so
it is enlarged by the nearest vectors outside the component found so far, until
the last of these is below the threshold.  Links are counted by comparing all
members of a component, in blocks of bounded size.  A sample of vectors compared
with all others audits the recall, and refinement goes on until it is high enough.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.components import connected_components
from fleetcast.session import cut_lineage

#: Vectors in a leaf of a projection tree, and compared at once.
LEAF, BLOCK = 128, 1024


def _unit(raw: list[bytes], dtype: str) -> np.ndarray:
    """Unit vectors, in double precision, of vectors of one length."""
    rows = np.frombuffer(b"".join(raw), dtype).reshape(len(raw), -1).astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(vectors: DataFrame, dtype: str) -> DataFrame:
    """``vec`` and ``raw``, the bytes of its components; null if it can link with nothing."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = []
            for value in batch.column(1):
                row = np.array(value.as_py() or [], dtype)  # a null component turns into nan
                with np.errstate(over="ignore"):
                    norm = np.linalg.norm(row.astype(np.float64))
                raw.append(row.tobytes() if np.isfinite(norm) and norm > 0 else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(raw, pa.binary())], names=["vec", "raw"])

    return vectors.mapInArrow(pack, "vec long, raw binary")


def _best(nodes: np.ndarray, roots: np.ndarray, sims: np.ndarray, size: int) -> list[tuple[np.ndarray, ...]]:
    """The ``size`` most similar members of a group for each member, within its component and outside."""
    np.fill_diagonal(sims, -np.inf)
    size, same, found = min(size, len(nodes) - 1), roots[:, None] == roots, []
    for own in (True, False):
        rows = np.flatnonzero((same == own).sum(axis=1) > own)
        if len(rows):
            part = np.where(same[rows] == own, sims[rows], -np.inf)
            near = np.argpartition(-part, size - 1, axis=1)[:, :size]
            best = np.take_along_axis(part, near, axis=1)
            row, at = np.nonzero(best > -np.inf)
            found.append((nodes[rows[row]], nodes[near[row, at]], best[row, at], np.full(len(row), own)))
    return found


def _compare_groups(groups: DataFrame, key: Column, buckets: int, dtype: str, size: int) -> DataFrame:
    """Neighbour candidates from groups of vectors; several groups share a Python call.

    ``groups`` has the columns ``group``, ``node``, ``raw`` and ``root``.  Returns
    ``a``, ``b``, their cosine ``sim`` and ``own``, whether they share a root.
    """

    def compare(table: pa.Table) -> pa.Table:
        order = np.lexsort((table["node"].to_numpy(), table["group"].to_numpy()))
        group, node = table["group"].to_numpy()[order], table["node"].to_numpy()[order]
        raw, root = np.array(table["raw"].to_pylist(), object)[order], table["root"].to_numpy()[order]
        ends = [*np.flatnonzero(np.diff(group)) + 1, len(group)]
        found = []
        for start, end in zip([0, *ends], ends):
            lengths = np.array([len(x) for x in raw[start:end]])
            for length in np.unique(lengths):
                part = start + np.flatnonzero(lengths == length)
                _, first = np.unique(node[part], return_index=True)
                part = part[first]
                if len(part) > 1:
                    unit = _unit(raw[part].tolist(), dtype)
                    found += _best(node[part], root[part], unit @ unit.T, size)
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.zeros(0, np.int64)] * 2 + [np.zeros(0), np.zeros(0, bool)]
        return pa.table(dict(zip(("a", "b", "sim", "own"), columns)))

    bucket = F.pmod(F.xxhash64(key), F.lit(max(1, buckets))).alias("bucket")
    return groups.withColumn("bucket", bucket).groupBy("bucket").applyInArrow(compare, "a long, b long, sim double, own boolean")


def _split(groups: DataFrame, keys: list[str], limit: int) -> DataFrame:
    """Column ``group``: the given keys, crowded groups dealt into parts of about ``limit``."""
    sizes = groups.groupBy(*keys).agg(F.ceil(F.count("*") / limit).alias("parts"))
    part = F.pmod(F.xxhash64("node", *keys), F.col("parts"))
    return groups.join(sizes, keys).withColumn("group", F.xxhash64(*keys, part)).drop("parts", *keys)


def _tree_leaves(nodes: DataFrame, sample: list[bytes], total: int, trees: int, dtype: str, seed: int) -> DataFrame:
    """Every vector with its leaf in each projection tree."""
    bits = max(0, int(np.ceil(np.log2(max(1, total) / LEAF))))
    planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for length in sorted({len(raw) for raw in sample}):
        unit = _unit([raw for raw in sample if len(raw) == length], dtype)
        normal = np.random.default_rng(seed).normal(size=(unit.shape[1], trees * bits))
        planes[length] = normal, np.median(unit @ normal, axis=0)  # even halves

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, raw = batch.column(0).to_numpy(), batch.column(1).to_pylist()
            codes = np.zeros((trees, len(node)), np.int64)
            lengths = np.array([len(x) for x in raw])
            for length in np.intersect1d(lengths, list(planes)):
                rows, (normal, middle) = np.flatnonzero(lengths == length), planes[length]
                above = (_unit([raw[i] for i in rows], dtype) @ normal > middle).reshape(len(rows), trees, bits)
                codes[:, rows] = (above @ (1 << np.arange(bits))).T + (int(length) << 40)
            for tree in range(trees):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(node), seed * trees + tree)), pa.array(codes[tree]), *batch.columns],
                    names=["tree", "leaf", "node", "raw", "root"],
                )

    return nodes.select("node", "raw", "root").mapInArrow(code, "tree long, leaf long, node long, raw binary, root long")


def _nearest(candidates: DataFrame, size: int) -> DataFrame:
    """Neighbour lists: the ``size`` best candidates of each vector, within its component and outside."""
    pairs = candidates.groupBy("a", "b", "own").agg(F.max("sim").alias("sim"))
    lists = pairs.groupBy("a", "own").agg(F.slice(F.sort_array(F.collect_list(F.struct("sim", "b")), asc=False), 1, size).alias("near"))
    return lists.select("a", "own", F.explode("near").alias("x")).select("a", "x.b", "x.sim", "own")


def _relabel(lists: DataFrame, roots: DataFrame) -> DataFrame:
    """Neighbour lists with ``own`` by the given components."""
    for end in ("a", "b"):
        lists = lists.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")), end, "left")
    return lists.select("a", "b", "sim", (F.coalesce("a_root", "a") == F.coalesce("b_root", "b")).alias("own"))


def _crowded(lists: DataFrame, threshold: float, size: int) -> bool:
    """Whether a list is full of links, which may hide links to further components."""
    outside = lists.where("not own").groupBy("a").agg(F.count("*").alias("n"), F.min("sim").alias("last"))
    return not outside.where((F.col("n") >= size) & (F.col("last") >= threshold)).isEmpty()


def _neighbours_of_neighbours(lists: DataFrame, nodes: DataFrame, total: int, dtype: str, size: int) -> DataFrame:
    """Compare vectors that share a neighbour, in either direction."""
    around = lists.select(F.col("a").alias("centre"), F.col("b").alias("node")).union(lists.select("b", "a"))
    around = around.union(nodes.select("node", "node")).distinct()
    members = _split(around, ["centre"], 64).join(nodes.select("node", "raw", "root"), "node")
    return _compare_groups(members, F.col("group"), total // 64, dtype, size)


def _count_links(nodes: DataFrame, roots: DataFrame, threshold: float, dtype: str) -> DataFrame:
    """``node`` and ``links``: vectors at or above the threshold in its component.

    Small components share blocks; a large one is cut into chunks, and each
    pair of chunks is a block.
    """
    linked = nodes.join(roots, "node", "left").join(roots.select(F.col("root").alias("node"), F.lit(True).alias("top")).distinct(), "node", "left")
    members = linked.where("root is not null or top").withColumn("root", F.coalesce("root", "node"))
    sizes = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks"))
    chunked = members.join(sizes, "root").withColumn("chunk", F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int"))
    blocks = chunked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))).select(
        "node", "raw", "n", "root", "chunk", F.least("chunk", "other").alias("low"), F.greatest("chunk", "other").alias("high"),
        F.when(F.col("chunks") > 1, F.col("root")).alias("large"),
    )
    packs = max(1, members.count() // BLOCK)
    pack = F.when(F.col("large").isNull(), F.pmod(F.xxhash64("root"), F.lit(packs)))

    def compare(table: pa.Table) -> pa.Table:
        node, n, root, chunk = (table[name].to_numpy() for name in ("node", "n", "root", "chunk"))
        raw, links = table["raw"].to_pylist(), np.zeros(len(node), np.int64)
        lengths = np.array([len(x) for x in raw])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            unit = _unit([raw[i] for i in rows], dtype)
            near = (unit @ unit.T >= threshold) & (root[rows][:, None] == root[rows])
            np.fill_diagonal(near, False)
            if table["low"][0].as_py() != table["high"][0].as_py():
                near &= chunk[rows][:, None] != chunk[rows]  # the rest belongs to other blocks
            links[rows] = near @ n[rows]
        return pa.table({"node": node, "links": links})

    grouped = blocks.withColumn("pack", pack).groupBy("large", "pack", "low", "high").applyInArrow(compare, "node long, links long")
    return grouped.groupBy("node").agg(F.sum("links").alias("links"))


def _true_links(nodes: DataFrame, sample: list[tuple[int, bytes]], threshold: float, dtype: str) -> dict[int, int]:
    """Links of the sampled vectors, from comparing them with all vectors."""
    shared = nodes.sparkSession.sparkContext.broadcast(sample)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, total = np.array([node for node, _ in shared.value]), np.zeros(len(shared.value), np.int64)
        sizes = np.array([len(raw) for _, raw in shared.value])
        for batch in batches:
            node, n, raw = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2).to_pylist()
            lengths = np.array([len(x) for x in raw])
            for length in np.intersect1d(sizes, lengths):
                rows, mine = np.flatnonzero(lengths == length), np.flatnonzero(sizes == length)
                sims = _unit([shared.value[i][1] for i in mine], dtype) @ _unit([raw[i] for i in rows], dtype).T
                total[mine] += ((sims >= threshold) & (asked[mine][:, None] != node[rows])) @ n[rows]
        yield pa.RecordBatch.from_arrays([pa.array(asked), pa.array(total)], names=["node", "links"])

    counted = nodes.select("node", "n", "raw").mapInArrow(compare, "node long, links long")
    return {row.node: row.links for row in counted.groupBy("node").agg(F.sum("links").alias("links")).collect()}


def near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    neighbours: int = 8,
    trees: int = 6,
    target_recall: float = 0.98,
    audit_size: int = 500,
    report: Callable[[int, float], None] | None = None,
) -> DataFrame:
    """Link embeddings whose cosine is at least ``threshold``.

    Returns one row per input row: the id column (an integer), ``n_links``
    (other vectors linked directly), ``component_id`` (the smallest id reachable
    by links) and ``kept`` (whether that is its own).  Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing, and
    neither do vectors of different lengths.  Rows without an id are kept and
    have no component.  The search ends when vectors with links have found
    ``target_recall`` of them on average, so that large groups do not hide missed
    pairs.  ``report`` receives the round and its audited recall; about
    ``audit_size`` vectors are drawn by hash for the audit.
    """
    dtype = "<f4" if vectors.schema[vector_col].dataType.elementType.typeName() == "float" else "<f8"
    usable = cut_lineage(_usable(vectors.select(F.col(id_col).cast("long").alias("vec"), F.col(vector_col).alias("value")), dtype))
    # equal vectors are one node, known by its smallest id
    nodes = cut_lineage(
        usable.where("raw is not null and vec is not null").groupBy("raw").agg(F.min("vec").alias("node"), F.count("*").alias("n"))
    )
    total = nodes.count()
    share = min(1.0, audit_size / max(1, total))
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share * 1_000_000).select("node", "raw").collect()
    sample = [(row.node, bytes(row.raw)) for row in drawn]
    # a link within rounding of the threshold may be none in another block
    truth = {node: links for node, links in _true_links(nodes, sample, threshold + 1e-9, dtype).items() if links}

    lists = roots = None
    for turn in count(1):  # new trees each time: every link is found sooner or later
        known = nodes.withColumn("root", F.col("node"))
        if lists is not None:
            known = nodes.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
            lists = _relabel(lists, roots)
        leaves = _split(_tree_leaves(known, [raw for _, raw in sample], total, trees, dtype, seed=turn), ["tree", "leaf"], 4 * LEAF)
        fresh = _compare_groups(leaves, F.col("group"), trees * total // (8 * LEAF), dtype, neighbours)
        lists = cut_lineage(_nearest(lists.union(fresh) if lists is not None else fresh, neighbours))
        better = _neighbours_of_neighbours(lists, known, total, dtype, neighbours)
        lists = cut_lineage(_nearest(lists.union(better), neighbours))
        edges = lists.where(F.col("sim") >= threshold).select("a", "b")
        roots = connected_components(edges.union(roots.select("node", "root")) if roots is not None else edges)
        links = cut_lineage(_count_links(nodes, roots, threshold, dtype))
        found = {row.node: row.links for row in links.where(F.col("node").isin(list(truth))).collect()}
        recall = float(np.mean([min(1.0, found.get(node, 0) / links) for node, links in truth.items()])) if truth else 1.0
        if report:
            report(turn, recall)
        if recall >= target_recall and not _crowded(lists, threshold, neighbours):
            break

    known = (
        nodes.join(links, "node", "left").join(roots, "node", "left")
        .select("raw", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.coalesce("root", "node").alias("root"))
    )
    result = usable.join(known, "raw", "left").withColumn("root", F.when(F.col("vec").isNotNull(), F.coalesce("root", "vec")))
    return result.select(
        F.col("vec").alias(id_col),
        F.when(F.col("vec").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.col("root").alias("component_id"),
        F.coalesce(F.col("root") == F.col("vec"), F.lit(True)).alias("kept"),
    )
