"""Find benchmark questions and answers inside documents.

All windows of the benchmark's normalised words go into one Aho-Corasick
automaton, which reads each normalised document once.  Match positions are
mapped back to words and to offsets of the original text.

A benchmark too large for one automaton is dealt into blocks.  Each block reads all
documents in a pass of its own, and the hits are merged by document, so that the driver
and the workers hold one block at a time.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.session import cut_lineage

#: Words are runs of ASCII digits, ASCII letters and characters outside ASCII.
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
#: For UTF-8 bytes: lower-cases A-Z and turns all other separators into spaces.
_FOLD = bytes(code if chr(code).isalnum() or code > 127 else 32 for code in range(256)).lower()

#: Benchmark text that one automaton holds; a larger benchmark is dealt into blocks of about this size.
BLOCK_BYTES = 4_000_000


def words_of(text: str) -> list[bytes]:
    return text.encode("utf-8", "replace").translate(_FOLD).split()


def normalise(words: list[bytes]) -> str:
    """Words between single spaces, one character for each byte."""
    return f" {b' '.join(words).decode('latin-1')} " if words else ""


class PassageFinder:
    """Automaton over the word windows of benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        owners: dict[str, set[str]] = defaultdict(set)
        for item, text in items:
            words = words_of(text)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                owners[normalise(words[start : start + window])].add(item)
        self._automaton = ahocorasick.Automaton()
        for passage, names in owners.items():
            self._automaton.add_word(passage, (len(passage), frozenset(names)))
        self._any = bool(owners)
        if owners:
            self._automaton.make_automaton()

    def find(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, runs of hit words (first, last + 1), and items found."""
        words = words_of(text)
        plain, n_words = normalise(words), len(words)
        runs: list[list[int]] = []
        items: set[str] = set()
        if not self._any or not plain:
            return n_words, [], items
        spaces: list[int] | None = None
        for end, (length, names) in self._automaton.iter(plain):
            if spaces is None:
                spaces = [match.start() for match in re.finditer(" ", plain)]
            first, last = bisect_left(spaces, end + 1 - length), bisect_left(spaces, end)
            items |= names
            while runs and first <= runs[-1][1]:  # a longer window may start before the last run
                first = min(first, runs.pop()[0])
            runs.append([first, last])
        return n_words, [(first, last) for first, last in runs], items


def original_offsets(text: str, runs: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Character offsets in ``text`` of runs of words."""
    if not runs:
        return []
    words = [match.span() for match in _WORD.finditer(text)]
    return [{"start": words[first][0], "end": words[last - 1][1]} for first, last in runs]


@lru_cache(maxsize=1)
def _finder(items: tuple[tuple[str, str], ...], window: int) -> PassageFinder:
    return PassageFinder(list(items), window)


def _hits(rows: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """Runs of hit words and the items found, for each row (``row``, ``text``) that has any."""
    shared = rows.sparkSession.sparkContext.broadcast(tuple(sorted((item.item, item.text) for item in items.collect())))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(shared.value, window)
        for batch in batches:
            found = [(row, *finder.find(text or "")[1:]) for row, text in zip(*(column.to_pylist() for column in batch.columns))]
            hits = [{"row": row, "runs": [{"first": a, "last": b} for a, b in runs], "items": sorted(names)} for row, runs, names in found if runs]
            yield from pa.Table.from_pylist(hits, schema=_HITS).to_batches()

    return rows.mapInArrow(scan, f"row long, {_FOUND}")


def _all_hits(rows: DataFrame, items: DataFrame, window: int, blocks: int) -> DataFrame:
    """Hits of every block of the benchmark, merged by row."""
    items = cut_lineage(items.withColumn("block", F.pmod(F.xxhash64("item", "text"), F.lit(blocks))))
    hits = [cut_lineage(_hits(rows, items.where(F.col("block") == block), window)) for block in range(blocks)]
    merged = reduce(DataFrame.union, hits).groupBy("row")
    return merged.agg(*(F.flatten(F.collect_list(name)).alias(name) for name in ("runs", "items")))


def find_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    text_col: str = "text",
    keep: tuple[str, ...] = ("doc_id",),
    item_col: str = "item_id",
    item_text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Mark the words of each document that repeat a benchmark passage.

    A passage is ``window`` consecutive words of an item, or the whole item if
    it has fewer.  Returns one row per input row: the ``keep`` columns,
    ``n_words``, ``n_hit`` (words inside any passage), ``n_items``,
    ``items_sha256`` (of the item ids, sorted as strings and joined by commas),
    ``spans`` (start and end offsets in the original text) and
    ``contaminated``.  Null texts have no words, null items are ignored, and an
    empty benchmark leaves all documents clean.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).dropna().distinct()
    blocks = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // block_bytes)
    sent = keep if text_col in keep else (*keep, text_col)
    picked = docs.select(*[F.col(name).alias(f"k{i}") for i, name in enumerate(sent)])
    text_at = sent.index(text_col)
    if blocks > 1:
        picked = cut_lineage(picked.withColumn("row", F.monotonically_increasing_id()))
        hits = _all_hits(picked.select("row", F.col(f"k{text_at}").alias("text")), items, window, blocks)
        picked = picked.join(hits, "row", "left").drop("row")
        shared = None
    else:
        shared = docs.sparkSession.sparkContext.broadcast(tuple(sorted((item.item, item.text) for item in items.collect())))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _finder(shared.value, window) if shared else None
        for batch in batches:
            rows = []
            for at, value in enumerate(batch.column(text_at)):
                text = value.as_py() or ""
                if finder:
                    n_words, runs, found = finder.find(text)
                else:
                    merged, names = (batch.column(name)[at].as_py() or [] for name in ("runs", "items"))
                    n_words, runs, found = len(words_of(text)), _joined([(run["first"], run["last"]) for run in merged]), set(names)
                names = ",".join(sorted(found))
                rows.append(
                    (n_words, sum(b - a for a, b in runs), len(found), hashlib.sha256(names.encode()).hexdigest(), original_offsets(text, runs))
                )
            made = pa.Table.from_pylist([dict(zip(_RESULT.names, row)) for row in rows], schema=_RESULT)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[: len(keep)], *(column.combine_chunks() for column in made.columns)],
                names=[*batch.schema.names[: len(keep)], *_RESULT.names],
            )

    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in picked.schema[: len(keep)])
    result = picked.mapInArrow(
        scan,
        f"{kept}, n_words long, n_hit long, n_items long, items_sha256 string, spans array<struct<start: int, end: int>>",
    )
    return result.withColumn("contaminated", F.col("n_hit") > 0).withColumnsRenamed({f"k{i}": name for i, name in enumerate(keep)})


_FOUND = "runs array<struct<first: int, last: int>>, items array<string>"
_HITS = pa.schema(
    [
        ("row", pa.int64()),
        ("runs", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ]
)
_RESULT = pa.schema(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("n_items", pa.int64()),
        ("items_sha256", pa.string()),
        ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ]
)


def _joined(runs: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for first, last in sorted(runs):
        if joined and first <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(last, joined[-1][1]))
        else:
            joined.append((first, last))
    return joined
