"""Remove passages that an earlier document already holds, to the byte.

Texts are parsed into phrases at the triggers of a rolling hash.  The trigger of a
passage is its least hash, so that equal passages have equal triggers wherever they
stand, and a phrase is a run of passages with one trigger.  The dictionary of distinct
phrases is much smaller than a repetitive corpus: a phrase that an earlier document has
too is settled as a whole, and one whose trigger no other phrase shares is unique.  Only
the phrases left, which share a trigger but differ, have their passages put in order
one by one, so that equal ones meet.

The order is that of hashes, not of the alphabet.  Equal passages are neighbours in
either, and hashes of 8 bytes are all that is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.llm.shingles import mix
from fleetcast.session import cut_lineage

#: Bytes of a trigger.
_TRIGGER = 24
#: Text whose phrases a task compares before it passes them on.
_HELD_BYTES = 32_000_000
#: Text that is hashed at once.
_PIECE_BYTES = 4_000_000
_BASE = 0x9E3779B97F4A7C15  # odd
_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, np.uint64)

_ROWS = "trigger long, item long, doc long, state byte"
#: To be compared with other tasks' rows; found in an earlier document; shares its
#: trigger with others; to be compared, and known to share its trigger.
_ASKED, _REPEATED, _SHARED, _ASKED_SHARED = range(4)


def _rolling(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """Hashes of all strings of the given lengths, put together from powers of two."""
    found: list[np.ndarray | None] = [None] * len(lengths)
    done = [0] * len(lengths)
    power, size = _VALUES[data], 1
    with np.errstate(over="ignore"):
        while size <= max(lengths):
            factor = np.uint64(pow(_BASE, size, 1 << 64))
            for i, length in enumerate(lengths):
                if length & size:
                    n = len(data) - done[i] - size + 1
                    found[i] = power if found[i] is None else found[i][:n] * factor + power[done[i] : done[i] + n]
                    done[i] += size
            power = power[:-size] * factor + power[size:]
            size *= 2
    return [mix(x) for x in found]


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Least of every ``width`` neighbours."""
    size = 1
    least = values
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - size : width - size + n])


def parse(text: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every passage of ``length`` bytes, and of each phrase its start, trigger and checksum.

    Huge texts are parsed in pieces, where phrases end too.
    """
    data = np.frombuffer(text, np.uint8)
    if len(data) < length:
        none = np.zeros(0, np.uint64)
        return none, np.zeros(0, np.int64), none, none
    begins = range(0, len(data) - length + 1, _PIECE_BYTES)
    parts = [_parsed(data[begin : begin + _PIECE_BYTES + length - 1], length) for begin in begins]
    passages, starts, triggers, checksums = (np.concatenate(x) if len(parts) > 1 else x[0] for x in zip(*parts))
    if len(parts) > 1:
        starts += np.repeat(begins, [len(part[1]) for part in parts])
    return passages, starts, triggers, checksums


def _parsed(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    triggers, passages = _rolling(data, min(_TRIGGER, length), length)
    least = _least(triggers, length - min(_TRIGGER, length) + 1)
    starts = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    with np.errstate(over="ignore"):
        return passages, starts, least[starts], np.add.reduceat(mix(passages), starts)


def _compared(trigger: np.ndarray, item: np.ndarray, doc: np.ndarray) -> pa.RecordBatch:
    """Rows of one task, of which each trigger leaves one for each item to compare with other tasks.

    A passage in thousands of documents is found again here.  What is settled gets a
    trigger of its own, which spreads it over all tasks.
    """
    order = np.lexsort((doc, item, trigger))
    trigger, item, doc = trigger[order], item[order], doc[order]
    new_trigger = np.concatenate([[True], trigger[1:] != trigger[:-1]])[: len(doc)]
    new_item = new_trigger | np.concatenate([[True], item[1:] != item[:-1]])[: len(doc)]
    firsts = np.flatnonzero(new_item)
    repeated = doc > doc[firsts][np.cumsum(new_item) - 1] if len(doc) else new_item
    repeated &= np.concatenate([[True], (doc[1:] != doc[:-1]) | new_item[1:]])[: len(doc)]
    of_trigger = np.cumsum(new_trigger) - 1
    shared = np.bincount(of_trigger[firsts], minlength=1)[of_trigger] > 1
    state = np.where(repeated, _REPEATED, np.where(shared, np.where(new_trigger, _ASKED_SHARED, _SHARED), _ASKED)).astype(np.int8)
    settled = (state == _REPEATED) | (state == _SHARED)
    with np.errstate(over="ignore"):
        trigger = np.where(settled, mix(item + doc.astype(np.uint64) * np.uint64(_BASE)), trigger)
    kept = repeated | new_item
    columns = (trigger.view(np.int64), item.view(np.int64), doc, state)
    return pa.RecordBatch.from_arrays([pa.array(column[kept]) for column in columns], names=["trigger", "item", "doc", "state"])


def _rows(texts: DataFrame, find: Callable[[dict], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Triggers and items that ``find`` gets from each document, compared within each task."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        size = 0
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: column[at] for name, column in zip(batch.schema.names, batch.columns)}
                trigger, item = find(row)
                held.append((trigger, item, np.full(len(item), row["doc"].as_py(), np.int64)))
                size += len(row["text"].as_buffer()) + 100
                if size > _HELD_BYTES:
                    yield _compared(*(np.concatenate(x) for x in zip(*held)))
                    held, size = [], 0
        if held:
            yield _compared(*(np.concatenate(x) for x in zip(*held)))

    return texts.mapInArrow(collect, _ROWS)


def _judged(rows: DataFrame) -> DataFrame:
    """``doc`` and ``item`` of items that an earlier document has (``repeated``) or that share their trigger."""
    of_trigger, of_item = Window.partitionBy("trigger"), Window.partitionBy("trigger", "item")
    asked = F.col("state").isin(_ASKED, _ASKED_SHARED)
    return (
        rows.repartition("trigger")
        .withColumn("first", F.min("doc").over(of_item))
        .withColumn("shared", (F.min("item").over(of_trigger) != F.max("item").over(of_trigger)) | (F.max("state").over(of_trigger) >= _SHARED))
        .select("doc", "item", ((F.col("state") == _REPEATED) | (asked & (F.col("doc") > F.col("first")))).alias("repeated"), "shared")
        .where("repeated or shared")
    )


def _by_document(items: DataFrame, name: str) -> DataFrame:
    return items.groupBy("doc").agg(F.collect_list("item").alias(name))


def _hashes(value: pa.Scalar) -> np.ndarray:
    return value.values.to_numpy().view(np.uint64) if value.is_valid else np.zeros(0, np.uint64)


def _inside(starts: np.ndarray, chosen: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` passages belong to the chosen phrases."""
    return np.repeat(chosen, np.diff(starts, append=size))


def remove_repeated_passages(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte that lies in a passage of ``length`` bytes found in a document with a smaller id.

    Passages are taken from the texts as they come in, may overlap, and never cross
    documents.  Returns one row per input row: the id column, ``n_bytes`` (UTF-8),
    ``spans`` (start and end of each cut, in bytes) and ``kept`` (the bytes left, which
    may end inside a character).  Null texts are empty.  Rows that share an id do not
    count as earlier than each other, and rows without one are neither cut nor searched.
    Other columns are ignored, and an empty table gives no rows.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    known = texts.where("doc is not null")

    def phrases(row: dict) -> tuple[np.ndarray, np.ndarray]:
        _, _, triggers, checksums = parse(row["text"].as_py(), length)
        return triggers, checksums

    judged = cut_lineage(_judged(_rows(known, phrases)))
    repeated = judged.where("repeated").select("doc", "item")

    def passages(row: dict) -> tuple[np.ndarray, np.ndarray]:
        found, starts, _, checksums = parse(row["text"].as_py(), length)
        found = np.unique(found[_inside(starts, np.isin(checksums, _hashes(row["items"])), len(found))])
        return found, found

    unsettled = known.join(_by_document(judged.where("not repeated"), "items"), "doc")
    again = _judged(_rows(unsettled, passages)).where("repeated").select("doc", "item")
    marks = repeated.select("doc", F.lit(True).alias("phrase"), "item").union(again.select("doc", F.lit(False).alias("phrase"), "item"))
    cuts = marks.groupBy("doc").agg(*(F.collect_list(F.when(F.col("phrase") == kind, F.col("item"))).alias(name) for name, kind in (("phrases", True), ("passages", False))))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for text, repeated, single in zip(*(batch[name] for name in ("text", "phrases", "passages"))):
                text, repeated, single = text.as_py(), _hashes(repeated), _hashes(single)
                if not len(repeated) + len(single):
                    spans.append([])
                    kept.append(text)
                    continue
                found, starts, _, checksums = parse(text, length)
                hit = np.flatnonzero(_inside(starts, np.isin(checksums, repeated), len(found)) | np.isin(found, single))
                edge = np.zeros(len(text) + 1, np.int64)
                np.add.at(edge, hit, 1)
                np.add.at(edge, hit + length, -1)
                gone = np.cumsum(edge)[:-1] > 0
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
                spans.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc"], pa.array([len(text.as_buffer()) for text in batch["text"]], pa.int64()),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
                ],
                names=["doc", "n_bytes", "spans", "kept"],
            )

    # the texts dealt out for the first join serve this one too
    joined = known.join(cuts, "doc", "left").select("doc", "text", "phrases", "passages")
    hashes = F.lit(None).cast("array<long>")
    nobody = texts.where("doc is null").select("doc", "text", hashes.alias("phrases"), hashes.alias("passages"))
    result = joined.union(nobody).mapInArrow(cut, "doc long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
    return result.withColumnRenamed("doc", id_col)
