"""Tell which sources of a language write unlike the others, and by which words.

The terms that enough documents of a language use make its vocabulary.  Sorted, they
become a minimal acyclic transducer, which gives each term its position.  All texts
are then streamed through it to count every term of every source, and positions,
being alphabetical, also break ties.  Sources are compared by smoothed shares of the
vocabulary in integer arithmetic, so that results do not depend on the order of sums.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.transducer import Transducer, build
from fleetcast.session import cut_lineage

#: Runs of ASCII letters and of characters outside ASCII, in lower-cased UTF-8.
_TERM = re.compile(rb"[a-z\x80-\xff]+")
_IN_TERM = np.isin(np.arange(256), [*range(97, 123), *range(128, 256)])

#: Bytes of sorted terms in one transducer; texts are read once for each.
SLICE_BYTES = 32_000_000
#: Entries that a task collects before it passes them on.
_HELD = 400_000
#: Text that is streamed through the transducer at once.
_PIECE_BYTES = 4_000_000
#: Sources times terms that one task compares at once.
_CELLS = 1 << 20
_SCALE = 1_000_000_000


def _term_documents(texts: DataFrame) -> DataFrame:
    """Documents of each language that use each term, pre-added in every task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, Counter] = defaultdict(Counter)

        def rows() -> pa.RecordBatch:
            langs = [lang for lang, terms in counts.items() for _ in terms]
            terms = [term.decode() for found in counts.values() for term in found]
            docs = [n for found in counts.values() for n in found.values()]
            counts.clear()
            return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(terms, pa.string()), pa.array(docs, pa.int64())], names=["lang", "term", "docs"])

        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(2)):
                counts[lang.as_py()].update(set(_TERM.findall(text.as_py().encode().lower())))
                if len(counts[lang.as_py()]) > _HELD:
                    yield rows()
        yield rows()

    return texts.mapInArrow(count, "lang string, term string, docs long").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def _vocabulary(texts: DataFrame, min_docs: int, slice_bytes: int) -> DataFrame:
    """Kept terms in order of language and term: ``key``, ``ordinal``, and the ``slice`` of bounded size each is in."""
    kept = _term_documents(texts).where(F.col("docs") >= min_docs)
    key = F.concat("lang", F.lit("\0"), "term")
    ordered = cut_lineage(
        kept.select("lang", "term", key.alias("key")).orderBy("key")
        .select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at"))
    )
    size = F.octet_length("key")
    before = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.count("*").alias("n"), F.sum(size).alias("size"), F.min("at").alias("first"))
    # one row for each partition of the sorted terms
    parts = parts.select("part", "first", *(F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"{x}_before") for x in ("n", "size")))
    upto = F.sum(size).over(Window.partitionBy("part").orderBy("at"))
    return cut_lineage(
        ordered.join(F.broadcast(parts), "part").select(
            "lang", "term", "key", (F.col("n_before") + F.col("at") - F.col("first")).alias("ordinal"),
            F.floor((F.col("size_before") + upto) / slice_bytes).alias("slice"),
        )
    )


@dataclass
class _Slice:
    first: int
    terms: Transducer
    entries: dict[str, tuple[int, int]] = field(default_factory=dict)

    def enter(self, lang: str) -> tuple[int, int]:
        if lang not in self.entries:
            self.entries[lang] = self.terms.enter(lang.encode() + b"\0")
        return self.entries[lang]


def _slices(vocabulary: DataFrame) -> Iterator[_Slice]:
    """One transducer at a time, built in a task from the sorted terms of its slice."""
    parts = ["arcs", "targets", "adds", "finals"]

    def make(table: pa.Table) -> pa.Table:
        table = table.sort_by("ordinal")
        made = build(key.as_py().encode() for key in table["key"])
        return pa.table({"first": [table["ordinal"][0].as_py()], "start": [made.start], **{part: [getattr(made, part).tobytes()] for part in parts}})

    made = vocabulary.select("slice", "key", "ordinal").groupBy("slice").applyInArrow(
        make, "first long, start long, arcs binary, targets binary, adds binary, finals binary"
    )
    for row in cut_lineage(made).toLocalIterator():
        arrays = [np.frombuffer(row[part], bool if part == "finals" else np.int64) for part in parts]
        yield _Slice(row.first, Transducer(*arrays, row.start))


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[list[str], list[str], list[bytes]]]:
    """Documents of a batch in pieces of bounded text."""
    start = size = 0
    texts = [text.as_py().encode().lower() for text in batch.column(2)]
    langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
    for at, text in enumerate(texts):
        size += len(text)
        if size >= _PIECE_BYTES or at + 1 == len(texts):
            yield langs[start : at + 1], sources[start : at + 1], texts[start : at + 1]
            start, size = at + 1, 0


def _term_counts(texts: DataFrame, part: _Slice) -> DataFrame:
    """Occurrences of the slice's terms in each language and source."""
    shared = texts.sparkSession.sparkContext.broadcast(part)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = shared.value
        groups: dict[tuple[str, str], int] = {}
        held: list[np.ndarray] = []

        def rows() -> pa.RecordBatch:
            keys, counts = (np.concatenate([x[i] for x in held] or [np.zeros(0, np.int64)]) for i in (0, 1))
            keys, where = np.unique(keys, return_inverse=True)
            names, of = list(groups), keys >> 40
            held.clear()
            return pa.RecordBatch.from_arrays(
                [
                    *(pa.array([name[i] for name in names], pa.string()).take(pa.array(of)) for i in (0, 1)),
                    pa.array((keys & ((1 << 40) - 1)) + part.first),
                    pa.array(np.bincount(where, counts, len(keys)).astype(np.int64)),
                ],
                names=["lang", "source", "ordinal", "n"],
            )

        for batch in batches:
            for langs, sources, found in _pieces(batch):
                data = np.frombuffer(b" ".join(found) + b" ", np.uint8)
                edges = np.flatnonzero(np.diff(_IN_TERM[data].astype(np.int8), prepend=0))
                begins, ends = edges[::2], edges[1::2]
                doc = np.searchsorted(np.cumsum([len(text) + 1 for text in found]), begins, "right")
                states, sums = np.array([part.enter(lang) for lang in langs]).T
                group = np.array([groups.setdefault(name, len(groups)) for name in zip(langs, sources)])
                ordinal = part.terms.follow(data, begins, ends, states[doc], sums[doc])
                keys = group[doc] << 40 | ordinal
                held.append(np.unique(keys[ordinal >= 0], return_counts=True))
            if sum(len(keys) for keys, _ in held) > _HELD:
                yield rows()
        yield rows()

    return texts.mapInArrow(count, "lang string, source string, ordinal long, n long")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in parts of a thousand million, in whole numbers."""
    above = F.lit(_SCALE) * (n + 2).cast("decimal(28,0)")
    return F.call_function("div", above, (total + 2 * terms).cast("decimal(28,0)")) + 1


def _differences(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    return (one - other) ** 2 // (one + other)


def _source_pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """Difference of every two sources of a language over its whole vocabulary.

    The vocabulary is cut into tiles of so many terms that a table of all sources fits
    into a task.  ``unused`` is the share of a term that a source does not use.
    """
    unused = F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    wide = groups.withColumn("width", F.greatest(F.lit(1), F.floor(_CELLS / F.col("sources")).cast("long")))
    tiles = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(F.col("terms") / F.col("width")) - 1, F.lit(0))))
    marks = wide.select("lang", "source", tiles.alias("tile"), F.lit(None).cast("long").alias("at"), unused.alias("share"), F.least("width", F.col("terms")).alias("width"), "terms")
    place = F.col("ordinal") - F.col("first")
    used = counts.join(wide.select("lang", "source", "width", "first"), ["lang", "source"]).select(
        "lang", "source", F.floor(place / F.col("width")).alias("tile"), (place % F.col("width")).alias("at"), "share", "width", F.lit(0).cast("long").alias("terms")
    )

    def compare(table: pa.Table) -> pa.Table:
        at = table["at"].to_numpy()
        mark = np.isnan(at) if at.dtype.kind == "f" else np.zeros(len(at), bool)
        sources = table["source"].to_numpy()
        share = table["share"].to_numpy()
        names, row = np.unique(sources, return_inverse=True)
        tile, width = table["tile"][0].as_py(), int(table["width"].to_numpy()[mark][0])
        width = max(0, min(width, int(table["terms"].to_numpy()[mark][0]) - tile * width))
        shares = np.zeros((len(names), width), np.int64)
        shares[row[mark]] = share[mark][:, None]
        shares[row[~mark], at[~mark].astype(np.int64)] = share[~mark]
        value = np.zeros((len(names), len(names)), np.int64)
        for i in range(len(names)):
            value[i, i + 1 :] = _differences(shares[i + 1 :], shares[i]).sum(axis=1)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table(
            {
                "lang": pa.array([table["lang"][0].as_py()] * len(one), pa.string()), "source": pa.array(names[one], pa.string()),
                "item": pa.array(names[other], pa.string()), "value": (value + value.T)[one, other],
            }
        )

    tiled = marks.union(used).groupBy("lang", "tile").applyInArrow(compare, "lang string, source string, item string, value long")
    return tiled.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(
    docs: DataFrame,
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
    min_docs: int = 10,
    top: int = 10,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Compare the sources of each language by the words they use.

    Terms are runs of letters (ASCII, in lower case) and of characters outside ASCII.
    A language keeps those in at least ``min_docs`` of its documents; every row is a
    document.  Nulls in any of the three columns count as empty text, other columns
    are ignored, and an empty table gives an empty result.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.  In part
    ``pair`` the item is each other source of the language and the value their
    difference over all kept terms; in part ``term`` it is one of the ``top`` terms
    that the source uses more than its language does.  Ranks start at 1, largest value
    first, ties in byte order of the item.
    """
    texts = docs.select(*(F.coalesce(F.col(name), F.lit("")).alias(to) for name, to in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    vocabulary = _vocabulary(texts, min_docs, slice_bytes)
    counted = [_term_counts(texts, part) for part in _slices(vocabulary)]
    empty = texts.sparkSession.createDataFrame([], "lang string, source string, ordinal long, n long")
    counts = cut_lineage(reduce(DataFrame.union, counted, empty).groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")))

    terms = vocabulary.groupBy("lang").agg(F.count("*").alias("terms"), F.min("ordinal").alias("first"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(terms, "lang", "left")
    of_lang = Window.partitionBy("lang")
    groups = cut_lineage(
        groups.fillna(0, ["total", "terms", "first"])
        .select("*", F.count("*").over(of_lang).alias("sources"), F.sum("total").over(of_lang).alias("lang_total"))
    )

    shares = counts.join(groups, ["lang", "source"]).select("lang", "source", "ordinal", _share(F.col("n"), F.col("total"), F.col("terms")).alias("share"))
    pairs = _source_pairs(groups, shares).select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.col("item").alias("tie"))

    langs = groups.select("lang", "lang_total", "terms").distinct()
    usual = counts.groupBy("lang", "ordinal").agg(F.sum("n").alias("n")).join(langs, "lang").select(
        "ordinal", _share(F.col("n"), F.col("lang_total"), F.col("terms")).alias("usual")
    )
    more = shares.join(usual, "ordinal").where("share > usual")
    value = F.call_function("div", (F.col("share") - F.col("usual")) * (F.col("share") - F.col("usual")), F.col("share") + F.col("usual"))
    of_source = Window.partitionBy("lang", "source")
    best = more.select("lang", "source", "ordinal", value.alias("value")).withColumn(
        "rank", F.row_number().over(of_source.orderBy(F.desc("value"), "ordinal"))
    )
    named = best.where(F.col("rank") <= top).join(vocabulary.select("ordinal", F.col("term").alias("item")), "ordinal")
    ranked = pairs.withColumn("rank", F.row_number().over(of_source.orderBy(F.desc("value"), "tie")))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return ranked.select(columns).union(named.withColumn("part", F.lit("term")).select(columns))
