"""Drop lines that recur across documents, whatever their variable fields hold.

Lines are parsed with a fixed-depth template tree, as log messages are: the
first level is the number of tokens, the next ones are the leading tokens, and
what follows the first digit of a token is variable.  Lines of one template differ
in few tokens, so that they agree in at least one of a few segments: lines of a leaf
that share a segment form a cluster.  Within a cluster a token that a good part of
the documents has at the same position belongs to the template; the others are
variable.  A line that is mostly template is known by it, any other by itself.

Copies of a whole document repeat all their lines, but that makes no boilerplate
of them: documents with little content of their own are grouped by similarity, and
each group of copies counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.near_text import near_duplicates
from fleetcast.llm.small_tables import BROADCAST_ROWS, sized
from fleetcast.session import cut_lineage

VARIABLE = "<*>"
#: Share of a cluster's documents that must have a token for it to be constant.
_COMMON_SHARE = 0.2


def _lines(docs: DataFrame, min_tokens: int, depth: int) -> DataFrame:
    """Lines that are not blank, with their leaf in the tree."""
    split = docs.select(
        "doc", F.xxhash64("text").alias("version"), F.octet_length("text").alias("chars"), F.posexplode(F.split("text", "\n")).alias("pos", "raw")
    )
    line = F.trim("raw")
    size = F.octet_length(line) - F.octet_length(F.replace(line, F.lit(" "), F.lit(""))) + 1
    # a short line may be a whole sentence without spaces: only its digits vary
    masked = F.when(size >= min_tokens, F.regexp_replace(line, r"[0-9][^ ]*+", VARIABLE)).otherwise(F.regexp_replace(line, r"[0-9]++", VARIABLE))
    return (
        split.where(F.btrim("raw", F.lit(" \t\r")) != "")
        .select("*", size.alias("size"), masked.alias("tokens"))
        .select(
            "doc", "version", "chars", "pos", "size", F.octet_length("raw").alias("length"), "tokens",
            F.xxhash64("size", F.substring_index("tokens", " ", depth)).alias("leaf"), F.xxhash64("tokens").alias("line"),
        )
    )


def _document_counts(lines: DataFrame, *keys: str) -> DataFrame:
    """Documents in which each key occurs; repeats within one count once."""
    return lines.select(*keys, "doc").distinct().groupBy(*keys).agg(F.count("*").alias("docs"))


def _words(tokens: str) -> Column:
    """A number for each token and its place: odd for plain text, even for variable fields."""
    return F.transform(
        F.split(tokens, " "), lambda token, at: F.xxhash64(at, token).bitwiseAND(F.lit(-2)) + (~token.endswith(VARIABLE)).cast("long")
    )


def _clusters(distinct: DataFrame, min_docs: int, min_constant: float, depth: int) -> DataFrame:
    """Clusters of each line, with their documents; one more segment than tokens that may vary."""
    varied = F.floor(F.size("words") * (1 - min_constant) + 1e-9).cast("int")
    cut = distinct.select("*", (varied + 1).alias("parts"), F.greatest(F.size("words") - depth, F.lit(0)).alias("rest"))

    def segment(part: Column) -> Column:
        start, end = (F.floor(at * F.col("rest") / F.col("parts")).cast("int") for at in (part, part + 1))
        return F.xxhash64("leaf", part, F.slice("words", start + depth + 1, end - start))

    segments = cut.select("leaf", "line", "docs", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), segment)).alias("segment"))
    shared = segments.groupBy("segment").agg(
        F.sum("docs").alias("cluster_docs"), F.count("*").alias("lines"), F.bit_xor(F.xxhash64("leaf", "line")).alias("cluster")
    )
    # segments shared by the same lines are one cluster
    several = shared.where((F.col("cluster_docs") >= min_docs) & (F.col("lines") > 1)).select("segment", "cluster", "cluster_docs")
    return segments.join(several, "segment").select("leaf", "line", "cluster", "cluster_docs").distinct()


def _templates(lines: DataFrame, counts: DataFrame, min_docs: int, min_constant: float, depth: int) -> DataFrame:
    """Template of each line (``leaf``, ``line``) that is mostly constant in a cluster; the most frequent one if it has several."""
    leaves = counts.groupBy("leaf").agg(F.sum("docs").alias("docs"), F.count("*").alias("lines"))
    varied = sized(leaves.where((F.col("docs") >= min_docs) & (F.col("lines") > 1)).select("leaf"))
    # each different line once, weighted by its documents
    known = lines.join(varied, "leaf", "left_semi").select("leaf", "line", "tokens").distinct()
    distinct = cut_lineage(known.select("leaf", "line", _words("tokens").alias("words")).join(counts, ["leaf", "line"]))
    placed = cut_lineage(distinct.join(_clusters(distinct, min_docs, min_constant, depth), ["leaf", "line"]))
    common = F.greatest(F.lit(min_docs), F.col("cluster_docs") * _COMMON_SHARE)
    seen = placed.select("cluster", "cluster_docs", "docs", F.explode("words").alias("word")).groupBy("cluster", "cluster_docs", "word").agg(F.sum("docs").alias("seen"))
    # few tokens can be common at one place, so that a cluster's list is a few lines long
    constant = seen.where(F.col("seen") >= common).groupBy("cluster").agg(F.collect_list("word").alias("constant"))
    parsed = placed.join(constant, "cluster").withColumn("template", F.array_intersect("words", "constant"))
    plain = F.size(F.filter("template", lambda word: word.bitwiseAND(F.lit(1)) == 1))
    found = cut_lineage(
        parsed.where(plain >= min_constant * F.size("words")).select("leaf", "line", "docs", F.xxhash64("template").alias("template")).distinct()
    )
    sizes = found.groupBy("leaf", "template").agg(F.sum("docs").alias("size"))
    return found.join(sizes, ["leaf", "template"]).groupBy("leaf", "line").agg(F.max_by("template", F.struct("size", "template")).alias("template"))


def _voters(texts: DataFrame, recurring: DataFrame, min_own: float) -> DataFrame:
    """``voter`` of each document: itself, or its group of copies if little of its text is its own."""
    repeated = recurring.where("doc is not null").groupBy("doc", "version").agg(F.sum("length").alias("repeated"), F.max("chars").alias("chars"))
    judged = cut_lineage(repeated.select("doc", "version", (F.col("repeated") <= (1 - min_own) * F.col("chars")).alias("own")))
    versions = texts.select(F.xxhash64("text").alias("version"), "text")
    copies = versions.join(sized(judged.where("not own").select("version").distinct()), "version", "left_semi")
    groups = near_duplicates(copies, id_col="version").select("version", "component_id").distinct()
    return judged.join(groups, "version", "left").select(
        "doc", "version", F.when(F.col("own"), F.xxhash64("doc")).otherwise(F.coalesce("component_id", "version")).alias("voter")
    )


def drop_recurring_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    count_col: str = "dropped_lines",
    min_docs: int = 3,
    depth: int = 3,
    min_tokens: int = 3,
    min_constant: float = 0.8,
    min_varied_tokens: int = 8,
    min_own: float = 1 / 3,
) -> DataFrame:
    """Remove lines whose template recurs in at least ``min_docs`` documents.

    The first line of each template, by document id and position, stays.
    Documents of which less than ``min_own`` does not recur count once for each
    group of near-equal texts.  Lines
    under ``min_tokens`` tokens must agree in all but their digits, those under
    ``min_varied_tokens`` in all tokens without digits.  Blank lines stay.

    Returns all rows and columns, the text without the dropped lines, and their
    number in ``count_col`` (replaced if it exists).  Null texts stay null.
    Rows that share an id count as one document; those without an id are cleaned
    but neither count nor hold a template's first line.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text")).where("text is not null")
    long = F.col("size") >= min_varied_tokens
    lines = cut_lineage(_lines(texts, min_tokens, depth).withColumn("tokens", F.when(long, F.col("tokens"))))
    found = lines.drop("tokens")
    counts = _document_counts(found.where(long & F.col("doc").isNotNull()), "leaf", "line")
    templates = sized(_templates(lines.where(long), counts, min_docs, min_constant, depth))

    named = found.join(templates, ["leaf", "line"], "left").withColumn("template", F.coalesce("template", "line")).drop("line")
    keys = ["leaf", "template"]
    often = _document_counts(named.where("doc is not null"), *keys).where(F.col("docs") >= min_docs).select(*keys)
    recurring = cut_lineage(named.join(often, keys))
    voters = _voters(texts, recurring, min_own)
    votes = recurring.join(voters, ["doc", "version"]).select(*keys, F.col("voter").alias("doc"))
    boilerplate = _document_counts(votes, *keys).where(F.col("docs") >= min_docs)
    first = recurring.where("doc is not null").groupBy(*keys).agg(F.min(F.struct("doc", "version", "pos")).alias("first"))
    lost = recurring.join(boilerplate.join(first, keys), keys).where(~F.struct("doc", "version", "pos").eqNullSafe(F.col("first")))
    dropped = cut_lineage(
        lost.groupBy(F.col("doc").alias("gone_doc"), F.col("version").alias("gone_version")).agg(F.collect_set("pos").alias("gone"))
    )
    if (dropped.agg(F.sum(F.size("gone"))).first()[0] or 0) <= BROADCAST_ROWS:
        dropped = F.broadcast(dropped)

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("version"))
    joined = rows.join(dropped, F.col("doc").eqNullSafe(F.col("gone_doc")) & (F.col("version") == F.col("gone_version")), "left")
    text = F.col("row").getField(text_col)
    kept = F.filter(F.split(text, "\n", -1), lambda line, pos: ~F.array_contains(F.col("gone"), pos))
    cleaned = F.when(F.col("gone").isNull(), text).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        F.col("row").withField(text_col, cleaned).withField(count_col, F.coalesce(F.size("gone"), F.lit(0))).alias("row")
    ).select("row.*")
