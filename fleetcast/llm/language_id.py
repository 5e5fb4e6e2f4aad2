"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1 bits, and one linear classifier over
hashed byte n-grams is fitted for each bit.  A text gets the language whose
codeword loses least against the classifiers' margins, each bit weighted by how
well its classifier separates the training texts.  A few wrong bits leave the
nearest codeword unchanged; a text about as near to two codewords is flagged as
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hash bins of each n-gram length; the features of a text are two such blocks.
BINS = 1024
UNDETERMINED = "und"
_LETTER = regex.compile(r"\p{L}")


def ngram_features(text: str) -> np.ndarray:
    """Unit vector of hashed byte pairs and triples of the whole lower-cased text."""
    data = np.frombuffer(text.lower().encode("utf-8", "replace"), np.uint8)
    counts = np.zeros(2 * BINS)
    for start in range(0, len(data), 1 << 20):  # bounds the memory of very long texts
        part = data[start : start + (1 << 20) + 2].astype(np.uint32)
        pairs = part[:-1] * np.uint32(256) + part[1:]
        for block, codes in enumerate((pairs, pairs[:-1] * np.uint32(256) + part[2:])):
            counts[block * BINS : (block + 1) * BINS] += np.bincount(
                codes * np.uint32(2654435761) >> np.uint32(22), minlength=BINS
            )
    counts = np.sqrt(counts)
    return (counts / max(np.linalg.norm(counts), 1e-12)).astype(np.float32)


def codewords(classes: int, seed: int = 3) -> np.ndarray:
    """One row of +1 and -1 for each class.

    All two-way splits for up to six classes; else the random code, out of 200,
    whose closest two rows differ most.
    """
    if classes <= 6:
        splits = range(1, max(2, 2 ** (classes - 1)))
        return np.array([[1 if split >> row & 1 else -1 for split in splits] for row in range(classes)])
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))
    codes = (rng.choice([-1, 1], (classes, bits)) for _ in range(200))
    return max(codes, key=lambda code: -(code @ code.T - np.eye(classes) * 2 * bits).max())


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score from 0 to 1, and lead over the second language."""
        known = np.array([bool(text) and bool(self.languages) and bool(_LETTER.search(text)) for text in texts], bool)
        labels, score, lead = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        if known.any():
            features = np.array([ngram_features(text) for text, ok in zip(texts, known) if ok])
            margins = features @ self.weights
            loss = np.logaddexp(0, -4 * margins[:, None, :] * self.codes[None]) @ self.bit_weights
            share = np.exp(loss.min(axis=1, keepdims=True) - loss)
            share /= share.sum(axis=1, keepdims=True)
            ranked = np.sort(share, axis=1)
            score[known] = ranked[:, -1]
            lead[known] = ranked[:, -1] - (ranked[:, -2] if share.shape[1] > 1 else 0)
            for at, best in zip(np.flatnonzero(known), share.argmax(axis=1)):
                labels[at] = self.languages[best]
        return labels, score, lead


def fit(features: np.ndarray, labels: list[str], ridge: float = 1e-3) -> LanguageModel:
    """Least-squares classifier for each bit; all share one factorisation."""
    languages = tuple(sorted(set(labels)))
    codes = codewords(len(languages)) if languages else np.zeros((0, 1))
    if not languages:
        return LanguageModel((), codes, np.zeros((2 * BINS, 1), np.float32), np.ones(1))
    rows = np.array([languages.index(label) for label in labels])
    # every language weighs the same, however many samples it has
    weight = 1 / np.bincount(rows)[rows][:, None]
    target = codes[rows]
    blocks = [slice(start, start + 512) for start in range(0, len(rows), 512)]  # a few MB at a time in double precision
    gram, moment = ridge * np.eye(features.shape[1]), np.zeros((features.shape[1], codes.shape[1]))
    for block in blocks:
        x = features[block].astype(np.float64)
        gram += x.T @ (x * weight[block])
        moment += x.T @ (target[block] * weight[block])
    weights = np.linalg.solve(gram, moment)
    right = sum(((np.sign(features[block] @ weights) == target[block]) * weight[block]).sum(axis=0) for block in blocks) / len(languages)
    bit_weights = np.log(np.clip(right, 0.51, 0.999) / (1 - np.clip(right, 0.51, 0.999)))
    return LanguageModel(languages, codes, weights.astype(np.float32), bit_weights / bit_weights.sum() * codes.shape[1])


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 1000) -> LanguageModel:
    """Fit on about ``per_language`` labelled texts of each language.

    The sample is drawn by a hash of the text and bounds what reaches the
    Spark driver: 8 KB of features for each sampled text.  Rows without text,
    letters or label are not used.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        r"lang is not null and text rlike '\\p{L}'"
    )
    sizes = {row.lang: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not sizes:
        return fit(np.zeros((0, 2 * BINS), np.float32), [])
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, per_language / n))])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [ngram_features(text.as_py()).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(vectors, pa.binary())], names=["lang", "vector"])

    # one text repeated over many rows is one sample
    got = sample.dropDuplicates(["text"]).mapInArrow(features, "lang string, vector binary").collect()
    got.sort(key=lambda row: (row.lang, bytes(row.vector)))
    labels, vectors = [row.lang for row in got], np.frombuffer(b"".join(row.vector for row in got), np.float32).reshape(-1, 2 * BINS)
    del got
    return fit(vectors, labels)


def identify(
    docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",), min_lead: float = 0.02
) -> DataFrame:
    """Predict the language of every whole text.

    Returns one row per input row: the ``keep`` columns, ``lang_pred``,
    ``score`` and ``ambiguous`` (the best language leads by less than
    ``min_lead``).  A text that is null or has no letters is ``und`` with score
    0 and not ambiguous; so is every text under a model without languages.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    sent = keep if text_col in keep else (*keep, text_col)
    picked = docs.select(*[F.col(name).alias(f"k{i}") for i, name in enumerate(sent)])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                labels, score, lead = shared.value.predict(part.column(sent.index(text_col)).to_pylist())
                ambiguous = [label != UNDETERMINED and bool(x < min_lead) for label, x in zip(labels, lead)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[: len(keep)], pa.array(labels, pa.string()), pa.array(score, pa.float64()), pa.array(ambiguous, pa.bool_())],
                    names=[*part.schema.names[: len(keep)], "lang_pred", "score", "ambiguous"],
                )

    kept = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in picked.schema[: len(keep)])
    result = picked.mapInArrow(predict, f"{kept}, lang_pred string, score double, ambiguous boolean")
    return result.withColumnsRenamed({f"k{i}": name for i, name in enumerate(keep)})
