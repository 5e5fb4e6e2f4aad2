"""Exact token counts of texts of any length under a tokenizer file.

A huge document is encoded in overlapping chunks with offsets.  Two chunks are
spliced inside their overlap at a boundary that is stable whatever surrounds
it: a token start right after a space, or between punctuation and a letter, at which
both encodings agree.  Where an overlap holds no such boundary it is widened.

Ordinary documents use the same fact at every space: no token spans one, so a
text has the tokens of its space-separated words, and each worker remembers the
counts of words it has encoded.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of one chunk, and from which a text counts as huge.
CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256
MEMO_SIZE = 700_000
#: Places that no token spans.  An apostrophe may belong to the letters after it.
_BOUNDARY = regex.compile(r"(?<=[ \n])|(?<=[\p{P}--'])(?=\p{L})", regex.V1)


class TokenCounter:
    """Counts tokens as ``encode(text, add_special_tokens=False)`` gives them.

    For tokenizers that drop white space before they merge, so that no token
    spans a space; the constructor refuses others.
    """

    def __init__(self, definition: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._chunk, self._overlap = chunk, overlap
        self._words: dict[str, int] = {"": 0}
        probe = self._encode("a  b\nc .")
        if len(probe.ids) != 4 or any(t.lstrip or t.rstrip for t in self._tokenizer.get_added_tokens_decoder().values()):
            raise ValueError("this tokenizer keeps white space in its tokens")

    def _encode(self, text: str):
        return self._tokenizer.encode(text, add_special_tokens=False)

    def count(self, text: str) -> int:
        return self.count_huge(text) if len(text) > self._chunk else self.count_words(text)

    def count_words(self, text: str) -> int:
        known, words = self._words, text.replace("\n", " ").split(" ")
        try:
            return sum(map(known.__getitem__, words))
        except KeyError:
            new = [word for word in set(words) if word not in known]
        if len(known) + len(new) > MEMO_SIZE:
            known.clear()
            known[""] = 0
            new = list(set(words) - {""})
        # one call for all new words; their tokens are told apart by offset
        starts = np.cumsum([0, *(len(word) + 1 for word in new)])
        tokens = np.array([start for start, _ in self._encode(" ".join(new)).offsets], np.int64)
        known.update(zip(new, np.diff(np.searchsorted(tokens, starts)).tolist()))
        return sum(map(known.__getitem__, words))

    def count_huge(self, text: str) -> int:
        """Splice the encodings of overlapping chunks."""
        total, begin, end = 0, 0, min(self._chunk, len(text))
        left = self._starts(text, begin, end)
        kept_from = 0  # tokens before it are counted already
        while end < len(text):
            overlap, cut = self._overlap, None
            while cut is None:
                start = max(begin, end - overlap)
                overlap *= 4
                safe = {at.start() for at in _BOUNDARY.finditer(text, max(start, kept_from) + 1, end)}
                if start > begin and not safe:
                    continue
                # a run without boundaries is encoded in chunks of twice the length each time
                right_end = min(len(text), end + max(self._chunk, end - start))
                right = self._starts(text, start, right_end)
                cut = min(safe.intersection(left, right), default=None)
                if start == begin:
                    break  # the overlap has grown to the whole left chunk
            if cut is not None:
                total += sum(kept_from <= at < cut for at in left)
                kept_from = cut
            # without a boundary the right chunk covers all of the left one
            begin, end, left = start, right_end, right
        return total + sum(at >= kept_from for at in left)

    def _starts(self, text: str, begin: int, end: int) -> list[int]:
        return [begin + start for start, _ in self._encode(text[begin:end]).offsets]


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Count bytes and tokens of every text.

    Returns one row per input row: the id column, ``n_bytes`` (UTF-8),
    ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).  A null text
    counts as empty; other columns are not read.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(shared.value)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"]
            )

    picked = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    kind = picked.schema["id"].dataType.simpleString()
    return (
        picked.mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
        .withColumnRenamed("id", id_col)
    )
