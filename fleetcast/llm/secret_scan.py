"""Find credentials in texts: fixed patterns plus character Markov models.

The patterns find assignments to secret-looking names, access key ids and long
hexadecimal runs.  Other long tokens are scored by two first-order character
models, one of random strings and one of ordinary identifiers; a token is
reported when the log-likelihood ratio speaks for random characters.  All of it
is SQL functions; only the models' character-pair counts reach the driver.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.session import cut_lineage

#: Kind, pattern, group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Long tokens that the Markov models judge.
TOKEN = ("random", r"[A-Za-z0-9+/_=-]{20,}", 0, 20)
#: Words of ordinary text that the identifier model learns from.
IDENTIFIER = r"[A-Za-z0-9+/_=-]{6,}"
_KINDS = [kind for kind, *_ in (*PATTERNS, TOKEN)]
_CODES = 128
#: Part of the identifier model kept for character pairs that no identifier has.
_LACKING = 1e-4


def _matches(text: Column, pattern: str, group: int) -> Column:
    """For each match: characters between it and the one before, text, and group."""
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    found = F.arrays_zip(
        F.slice(gaps, 1, F.size(whole)).alias("gap"), whole.alias("whole"), value.alias("value")
    )
    return F.when(text.rlike(pattern), found)


def pair_counts(values: DataFrame) -> dict[tuple[int, int], int]:
    """Neighbouring ASCII characters in the strings of column ``value``, counted for each different string."""
    values = values.groupBy("value").agg(F.count("*").alias("n"))
    chars = F.transform(F.split("value", ""), lambda c: F.ascii(c))
    pairs = F.zip_with(
        F.slice(chars, 1, F.greatest(F.size(chars) - 1, F.lit(0))),
        F.slice(chars, 2, F.greatest(F.size(chars) - 1, F.lit(0))),
        lambda a, b: a * _CODES + b,
    )
    counted = values.select("n", F.explode(pairs).alias("pair")).groupBy("pair").agg(F.sum("n").alias("n"))
    return {divmod(row.pair, _CODES): row.n for row in counted.where(f"pair < {_CODES * _CODES}").collect()}


def log_ratios(random: dict[tuple[int, int], int], ordinary: dict[tuple[int, int], int]) -> list[float]:
    """log P(next | char, random) - log P(next | char, ordinary) for all pairs.

    Half of the random model is the even distribution, so that samples in one
    notation, such as hexadecimal, do not define randomness.  A small part of the
    ordinary model is each character's overall share, for pairs that ordinary
    identifiers lack.  Being a part and not a count, it is the same for any size of table.
    A pair seen once counts as lacking, as it may come from an unlabelled secret.
    """
    ordinary = {pair: n - 1 for pair, n in ordinary.items()}
    alphabet = [code for code in range(_CODES) if chr(code).isalnum() or chr(code) in "+/_=-"]
    overall = dict.fromkeys(alphabet, 0.1)
    for (_, b), n in ordinary.items():
        overall[b] = overall.get(b, 0.1) + n
    seen = sum(overall.values())
    table = [0.0] * (_CODES * _CODES)
    for a in alphabet:
        drawn = sum(random.get((a, b), 0) for b in alphabet)
        used = sum(ordinary.get((a, b), 0) for b in alphabet)
        for b in alphabet:
            even = 1 / len(alphabet)
            one = (even + random.get((a, b), 0) / drawn) / 2 if drawn else even
            lacking = overall[b] / seen
            two = (1 - _LACKING) * ordinary.get((a, b), 0) / used + _LACKING * lacking if used else lacking
            table[a * _CODES + b] = math.log(one) - math.log(two)
    return table


def likelihood_ratio(value: Column, table: list[float]) -> Column:
    """Log-likelihood ratio of a string, from its neighbouring characters."""
    ratios = F.from_json(F.lit(json.dumps([round(x, 5) for x in table])), "array<double>")
    chars = F.transform(F.split(value, ""), lambda c: F.ascii(c))
    rest = F.greatest(F.size(chars) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(chars, 1, rest), F.slice(chars, 2, rest), lambda a, b: F.get(ratios, a * _CODES + b))
    return F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x)


def train(found: DataFrame, docs: DataFrame, text_col: str) -> list[float]:
    """Fit both models on labelled strings.

    Secrets are the values that the fixed patterns found, in all documents.
    Ordinary identifiers are the words of all texts, with everything that the
    patterns match removed.
    """
    text = F.col(text_col)
    for _, pattern, _, _ in PATTERNS:
        text = F.regexp_replace(text, pattern, " ")
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(IDENTIFIER), F.lit(0))).alias("value"))
    secrets = found.where(F.col("kind") != TOKEN[0]).select("value")
    return log_ratios(pair_counts(secrets), pair_counts(words))


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_ratio: float = 12.0
) -> DataFrame:
    """Find credentials in every whole text.

    Returns one row per input row: the id column, ``n_assign``, ``n_access``
    and ``n_hex``, ``base_sha256`` (of the patterns' spans), ``n_random`` and
    ``spans``.  Spans read ``kind:start:end`` in code points with the end
    excluded, ordered by start and kind and joined by commas.  Spans of the
    Markov models (``random``) never overlap those of the patterns.  A null
    text counts as empty and has no spans.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            F.monotonically_increasing_id().alias("row"),
            *[_matches(text, pattern, group).alias(kind) for kind, pattern, group, _ in (*PATTERNS, TOKEN)],
        )
    )
    # character offsets of matches: running sums over one text and kind
    parts = [
        rows.where(F.col(kind).isNotNull())
        .select("row", F.lit(at).alias("order"), F.lit(kind).alias("kind"), F.lit(least).alias("least"), F.posexplode(kind))
        .select("row", "order", "kind", "least", "pos", "col.*")
        for at, (kind, _, _, least) in enumerate((*PATTERNS, TOKEN))
    ]
    every = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    upto = Window.partitionBy("row", "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = cut_lineage(
        every.withColumn("end", F.sum(F.col("gap") + F.length("whole")).over(upto))
        .withColumn("start", F.col("end") - F.length("whole"))
        .where(F.length("value") >= F.col("least"))
        .select("row", "order", "kind", "start", "end", "value")
    )
    table = train(found, docs, text_col)

    # of the long tokens, keep random ones that no pattern span overlaps
    by_start = Window.partitionBy("row").orderBy("start", "order")
    base = F.col("kind") != TOKEN[0]
    kept = (
        found.where(base | (likelihood_ratio(F.col("value"), table) >= min_ratio))
        .withColumn("before", F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("after", F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(0, Window.unboundedFollowing)))
        .where(base | ((F.coalesce("before", F.lit(0)) <= F.col("start")) & F.coalesce(F.col("after") >= F.col("end"), F.lit(True))))
        .withColumn("span", F.concat_ws(":", "kind", "start", "end"))
    )

    def joined(which: Column) -> Column:
        spans = F.array_sort(F.collect_list(F.when(which, F.struct("start", "order", "span"))))
        return F.concat_ws(",", F.transform(spans, lambda x: x["span"]))

    summary = kept.groupBy("row").agg(
        *[F.sum((F.col("kind") == kind).cast("long")).alias(f"n_{kind}") for kind in _KINDS],
        joined(base).alias("base"),
        joined(F.lit(True)).alias("spans"),
    )
    return rows.select("id", "row").join(summary, "row", "left").select(
        F.col("id").alias(id_col),
        *[F.coalesce(f"n_{kind}", F.lit(0)).cast("long").alias(f"n_{kind}") for kind in _KINDS],
        F.sha2(F.coalesce("base", F.lit("")).cast("binary"), 256).alias("base_sha256"),
        F.coalesce("spans", F.lit("")).alias("spans"),
    )
