"""Uniform shuffle of a corpus into shards of exact size.

The plan follows a communication matrix: how many rows of each input partition
go to each shard.  Its entries are drawn from the hypergeometric law that a
uniform shuffle of all rows would give.  Each partition then permutes its own
rows and deals them out by those counts, and each shard permutes what it got.
Only one number for each partition and shard passes through the Spark driver.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcast.session import cut_lineage


def hypergeometric(rng: np.random.Generator, wanted: int, others: int, draws: int) -> int:
    """How many of ``draws`` rows taken from ``wanted + others`` are wanted ones.

    Inverts the distribution around its mode, so any population size works.
    """
    low, high = max(0, draws - others), min(draws, wanted)
    total = wanted + others
    if low == high:
        return low
    share = wanted / total
    spread = int(12 * np.sqrt(draws * share * (1 - share) * (total - draws) / max(1, total - 1))) + 40
    mode = min(high, max(low, (draws + 1) * (wanted + 1) // (total + 2)))
    first, last = max(low, mode - spread), min(high, mode + spread)
    k = np.arange(first, last, dtype=np.float64)
    steps = np.log(wanted - k) + np.log(draws - k) - np.log(k + 1) - np.log(others - draws + k + 1)
    logs = np.concatenate(([0.0], np.cumsum(steps)))
    law = np.exp(logs - logs.max())
    return first + int(np.searchsorted(np.cumsum(law), rng.random() * law.sum(), side="right").clip(0, len(law) - 1))


def communication_matrix(rows: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each partition sends to each shard.

    Line sums are the partitions' sizes; column sums differ by one at most.
    """
    rng, total = np.random.default_rng(seed), sum(rows)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    matrix = []
    for size in rows:
        line, left, others = [], size, sum(room)
        for shard in range(shards):
            others -= room[shard]
            line.append(hypergeometric(rng, room[shard], others, left))
            left -= line[-1]
        room = [free - sent for free, sent in zip(room, line)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(
    docs: DataFrame, shards: int = 16, seed: int = 11, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Assign every row a shard and a slot in it, uniformly at random.

    Returns one row per input row: the id column, ``size`` (UTF-8 bytes plus
    one), ``text_crc32``, ``shard`` (0 to ``shards - 1``) and ``slot`` (0, 1,
    2, ... in each shard).  Row counts of shards differ by one at most.  A null
    text has no bytes and checksum 0; null and repeated ids are rows like any
    other; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"),
            (F.coalesce(F.octet_length(text_col), F.lit(0)) + F.lit(1)).cast("long").alias("size"),
            F.coalesce(F.crc32(F.col(text_col).cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    counts = sorted((r.part, r["count"]) for r in rows.groupBy("part").count().collect())
    matrix = communication_matrix([n for _, n in counts], shards, seed)
    plan = [{"part": part, "upto": np.cumsum(line).tolist()} for (part, _), line in zip(counts, matrix)]
    upto = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(plan)), "array<struct<part int, upto array<bigint>>>"))
    )

    # permute locally, then deal out by the matrix
    local = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), "row"), "row")
    dealt = (
        rows.withColumn("place", F.row_number().over(local))
        .join(upto, "part")
        .withColumn("shard", F.size(F.filter("upto", lambda end: end < F.col("place"))))
        .drop("upto", "place", "part")
    )

    # permute again: random keys fall into cells, small enough for one task each
    cells = max(1, len(counts))
    keyed = dealt.withColumn("key", F.xxhash64(F.lit(seed + 1), "row")).withColumn("cell", F.pmod("key", F.lit(cells)))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        keyed.groupBy("shard", "cell").count()
        .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("shard", "cell").orderBy("key", "row")
    return (
        keyed.withColumn("rank", F.row_number().over(inside) - 1)
        .join(offsets, ["shard", "cell"])
        .select(F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("offset") + F.col("rank")).alias("slot"))
    )
