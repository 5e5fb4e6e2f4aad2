"""Near-duplicate documents by an LSH forest and an exact search.

Every document has a signature of MinHash values, read in several orders (trees).
Documents with the same first values in one order form a region.  Small regions are
leaves: all their members are compared.  Crowded ones compare every member with one
central document, and are then sorted by the whole signature: next to a document stand
those with the longest common prefixes, so the depth at which documents meet follows
from how crowded the region is.  Documents already in one component are not compared
again, so work grows with the number of documents, not of pairs.

Crowded regions that still hold several components then get an exact search:
every pair of different components whose rarest shingles allow a link.  Every
candidate pair is confirmed on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.components import connected_components
from fleetcast.llm.shingles import mix, shingle_set
from fleetcast.llm.small_tables import sized
from fleetcast.session import cut_lineage

#: Trees, and MinHash values in a tree's shallowest prefix.
TREES, DEPTH = 16, 4
_VALUES = TREES * DEPTH
#: Members up to which a region compares all pairs.
SMALL_REGION = 8
#: Following documents of a sorted order that each is compared with.
NEIGHBOURS = 4

_FACTORS = np.random.default_rng(30).integers(1, 1 << 63, _VALUES, np.uint64) * np.uint64(2) + np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """Least value of the set under each of the forest's hash functions."""
    least = np.full(_VALUES, np.iinfo(np.uint64).max, np.uint64)
    with np.errstate(over="ignore"):
        for start in range(0, len(shingles), 2048):
            part = shingles[start : start + 2048]
            np.minimum(least, (part[None, :] * _FACTORS[:, None]).min(axis=1), out=least)
    return (mix(least) >> np.uint64(32)).astype(np.uint32)


def _signatures(docs: DataFrame, words: int) -> DataFrame:
    """``doc``, set size, two hashes of the whole set, and the signature."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, one, two, signs = [], [], [], []
            for text in batch.column(1):
                found = shingle_set(text.as_py(), words)
                size.append(len(found))
                with np.errstate(over="ignore"):
                    one.append(found.sum(dtype=np.uint64).astype(np.int64))
                    two.append(mix(found + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64))
                signs.append(signature(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(one, pa.int64()), pa.array(two, pa.int64()), pa.array(signs, pa.binary())],
                names=["doc", "size", "one", "two", "sign"],
            )

    return docs.mapInArrow(sign, "doc long, size long, one long, two long, sign binary")


def _sets(docs: DataFrame, words: int) -> DataFrame:
    """``doc`` and its full shingle set."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                found = [shingle_set(text.as_py(), words).view(np.int64) for text in part.column(1)]
                ends = np.cumsum([0, *map(len, found)])
                values = np.concatenate([np.zeros(0, np.int64), *found])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))], names=["doc", "shingles"]
                )

    return docs.mapInArrow(collect, "doc long, shingles array<long>")


def _order() -> Column:
    """The signature in a tree's order: from the tree's own values on, around the end."""
    return F.substring(F.concat("sign", "sign"), F.col("tree") * (4 * DEPTH) + 1, F.lit(4 * _VALUES))


def _regions(members: DataFrame) -> DataFrame:
    """Members by region: the tree and the first values of its order."""
    return members.select("doc", "tree", F.xxhash64("tree", F.substring(_order(), 1, 4 * DEPTH)).alias("region"))


def _prefix_neighbours(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs of different components that stand close together in a tree's sorted order.

    The order is sorted over all executors, with the id last, so equal signatures spread
    too.  Pairs on both sides of a partition's end are left to the exact search.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
            doc, root, tree = (table.column(name).to_numpy() for name in ("doc", "root", "tree"))
            values = np.frombuffer(b"".join(table.column("order").to_pylist()), np.uint32).reshape(len(doc), _VALUES)
            seen = 0 if last is None else last.num_rows
            found = []
            for step in range(1, NEIGHBOURS + 1):
                near = (tree[step:] == tree[:-step]) & (root[step:] != root[:-step]) & (values[step:, :DEPTH] == values[:-step, :DEPTH]).all(axis=1)
                near[: max(0, seen - step)] = False  # both stood in the batch before
                at = np.flatnonzero(near)
                found.append(np.stack([doc[at], doc[at + step]]))
            one, two = np.concatenate(found, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], names=["a", "b"])
            last = table.slice(max(0, len(doc) - NEIGHBOURS)).to_batches()[0]

    rooted = members.join(roots.withColumnRenamed("node", "doc"), "doc", "left")
    rows = rooted.select("doc", F.coalesce("root", "doc").alias("root"), "tree", _order().alias("order"))
    place = ("tree", "order", "doc")
    return rows.repartitionByRange(*place).sortWithinPartitions(*place).mapInArrow(pairs, "a long, b long").distinct()


def _crowds(regions: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Members of regions that hold more than one component, with the region's size."""
    if roots is not None:
        regions = regions.join(roots.withColumnRenamed("node", "doc"), "doc", "left").withColumn("root", F.coalesce("root", "doc"))
    else:
        regions = regions.withColumn("root", F.col("doc"))
    sizes = regions.groupBy("region").agg(F.count("*").alias("members"), F.min("root").alias("low"), F.max("root").alias("high"))
    return cut_lineage(regions.join(sizes.where("low <> high").select("region", "members"), "region"))


def _central_pairs(crowds: DataFrame) -> DataFrame:
    """Each member with the central document of its region.

    Edited copies of one document resemble it more than each other.  The
    original shares the most crowded prefix in nearly every tree, so it is the
    member whose regions hold most documents.
    """
    weight = crowds.groupBy("doc").agg(F.sum("members").alias("weight"))
    centre = (
        crowds.join(weight, "doc").groupBy("region")
        .agg(F.max(F.struct("weight", -F.col("doc"), "root")).alias("centre"))
        .select("region", (-F.col("centre.col2")).alias("centre"), F.col("centre.root").alias("centre_root"))
    )
    return crowds.join(centre, "region").where("root <> centre_root").select(
        F.least("doc", "centre").alias("a"), F.greatest("doc", "centre").alias("b")
    )


def _small_region_pairs(crowds: DataFrame) -> DataFrame:
    """All pairs of different components in regions of bounded size."""
    groups = crowds.where(F.col("members") <= SMALL_REGION).groupBy("region").agg(F.collect_list(F.struct("doc", "root")).alias("docs"))
    return (
        groups.select("docs", F.explode("docs").alias("x")).select("x", F.explode("docs").alias("y"))
        .where("x.doc < y.doc and x.root <> y.root").select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b"))
    )


def _candidates(crowds: DataFrame) -> DataFrame:
    """Pairs to compare: all of small regions, those with the centre of others."""
    return _small_region_pairs(crowds).union(_central_pairs(crowds.where(F.col("members") > SMALL_REGION))).distinct()


def _remaining_pairs(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """All pairs of different components that can be similar enough.

    Shingles are put in one order, those of a single component first, then from
    rare to common.  The first shingle that two sets share bounds what they can
    share in all, so only the start of each set has to be joined.
    """
    shingles = members.join(sets, "doc").select("doc", "root", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    spread = shingles.groupBy("shingle").agg(F.count("*").alias("docs"), F.min("root").alias("low"), F.max("root").alias("high"))
    held = shingles.join(spread.where("low <> high").select("shingle", "docs"), "shingle")
    of_doc = Window.partitionBy("doc")
    # shingles from this one to the last; those of a single component come before
    left = F.count("*").over(of_doc) - F.row_number().over(of_doc.orderBy("docs", "shingle")) + 1
    starts = cut_lineage(held.select("doc", "root", "n", "shingle", left.alias("left")).where(100 * F.col("left") >= percent * F.col("n")))
    smaller = starts.where((100 + percent) * F.col("left") >= 2 * percent * F.col("n")).alias("x")
    ordered = F.struct("x.n", "x.doc") < F.struct("y.n", "y.doc")
    enough = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))
    same = F.col("x.shingle") == F.col("y.shingle")
    pairs = smaller.join(starts.alias("y"), same & ordered & (F.col("x.root") != F.col("y.root")) & enough)
    return pairs.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    left = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("doc").alias("b"), F.col("shingles").alias("set_b"))
    # sizes alone rule many pairs out before the sets are compared
    fits = 100 * F.least(F.size("set_a"), F.size("set_b")) >= percent * F.greatest(F.size("set_a"), F.size("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    similar = 100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)
    return pairs.join(left, "a").join(right, "b").where(F.when(fits, similar)).select("a", "b")


def _joined(roots: DataFrame, links: DataFrame) -> DataFrame:
    """Components after more links were found."""
    links = cut_lineage(links)
    if links.isEmpty():
        return roots
    return connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).union(links))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles are similar.

    Two documents are linked if their sets of ``words``-word shingles have a
    Jaccard similarity of at least ``percent`` hundredths.  Returns one row per
    input row: the id column (an integer), ``n_shingles``, ``component_id`` (the
    smallest id reachable by links) and ``kept`` (whether that is its own).
    Texts that are null or have no words are linked with nothing.  Rows that
    share an id count as one document.  A null id cannot be linked: its
    component is null and it is kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"))
    signed = cut_lineage(_signatures(texts, words))

    # documents with equal sets are one class, known by its smallest id
    same = ["size", "one", "two"]
    classes = signed.where("size > 0 and doc is not null").groupBy(*same).agg(F.min("doc").alias("first"))
    firsts = signed.join(classes.select(F.col("first").alias("doc")), "doc", "left_semi").where("size > 0").dropDuplicates(["doc", *same])

    trees = F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree")
    crowds = _crowds(_regions(firsts.select("doc", "sign", trees)), None)
    sets = cut_lineage(_sets(texts.join(sized(crowds.select("doc").distinct()), "doc", "left_semi"), words))
    links = cut_lineage(_confirmed(_candidates(crowds), sets, percent))
    roots = connected_components(links)

    crowded = crowds.where(F.col("members") > SMALL_REGION).select("doc", "tree")
    if not crowded.isEmpty():
        members = cut_lineage(crowded.join(firsts.select("doc", "sign"), "doc"))
        roots = _joined(roots, _confirmed(_prefix_neighbours(members, roots), sets, percent))
        apart = _crowds(_regions(members), roots).select("doc", "root").distinct()
        roots = _joined(roots, _confirmed(_remaining_pairs(apart, sets, percent), sets, percent))

    named = classes.join(roots.select(F.col("node").alias("first"), "root"), "first", "left").select(
        *same, F.coalesce("root", "first").alias("root")
    )
    grouped = signed.join(named, same, "left")
    return grouped.select(
        F.col("doc").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("root", "doc")).alias("component_id"),
        F.coalesce(F.coalesce("root", "doc") == F.col("doc"), F.lit(True)).alias("kept"),
    )
