"""Rider allocation: place every active rider of a market in one zone.

1. Active riders and their preferred regions become ordered preference lists
   of zones; each rider gets a score per zone (preference plus last week's
   worked slots there) and per allocation cluster.
2. Market rider-hours are split over clusters, then zones, by share of
   riders needed.
3. Greedy passes, cluster by cluster in configured order: the best-scoring
   unplaced riders are admitted within the cluster budget, then placed zone
   by zone within each zone budget.  Every rider costs the same hours, so a
   pass takes a known number of the best riders, found by counting scores.
4. Riders left over go to their preferred zone with the largest staffing
   gap; riders placed outside both preferred regions are then moved.

Scores and budgets are computed once; only the passes iterate, and each round
is checkpointed to the shared folder.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetcast.functions import first_token
from fleetcast.operators.ranking import take_highest, top_k_per_group
from fleetcast.operators.relational import apply_changes
from fleetcast.plans.demand import by_cluster, market_demand, write_extracts
from fleetcast.plans.runs import PORT_SARVEL, MarketRun
from fleetcast.session import cut_lineage
from fleetcast.sources import read_table, stage_table

VIRTUAL_ZONE = "virtual_zone"
NOT_LISTED_SCORE = -1000
MISSING_PREFERENCE_SCORE = 1
TOP_PREFERENCE_SCORE = 100


def _hours_ratio(run: MarketRun) -> tuple[int, int]:
    """Hours per rider as an exact fraction (numerator, denominator)."""
    return Decimal(run.hours_per_rider).as_integer_ratio()


def hours_of(riders: Column, run: MarketRun) -> Column:
    """``riders x hours per rider`` as decimal(18,2)."""
    return (riders.cast("decimal(18,0)") * F.lit(Decimal(run.hours_per_rider))).cast("decimal(18,2)")


# --- roster and preferences ------------------------------------------------


def active_riders(roster: DataFrame, run: MarketRun) -> DataFrame:
    """Roster rows of the contracted agencies with a real rider id."""
    return roster.where(F.col("agency").isin(*run.agencies) & (F.col("rider_id") > 0))


def build_fleet_capacity(roster: DataFrame, run: MarketRun) -> DataFrame:
    riders = active_riders(roster, run).groupBy("market").agg(F.count_distinct("rider_id").alias("riders"))
    return riders.select("market", "riders", hours_of(F.col("riders"), run).alias("total_hours"))


def region_zone_lists(zone_regions: DataFrame) -> DataFrame:
    """Sorted distinct zone codes of each region."""
    return zone_regions.groupBy("region").agg(F.array_sort(F.collect_set("zone_code")).alias("zones"))


def build_rider_preferences(roster: DataFrame, zone_regions: DataFrame, run: MarketRun) -> DataFrame:
    """One row per active rider of the market with preferred regions and zone lists.

    Of several roster rows of a rider, the smallest (first_pref, second_pref)
    with NULLs last counts.
    """
    rows = active_riders(roster, run).where(F.col("market") == run.market)
    key = F.struct(
        F.col("first_pref").isNull(), F.col("first_pref"), F.col("second_pref").isNull(), F.col("second_pref")
    )
    picked = rows.groupBy("rider_id").agg(F.min_by(F.struct("first_pref", "second_pref"), key).alias("_p"))
    riders = picked.select(
        "rider_id",
        first_token("_p.first_pref").alias("first_region"),
        first_token("_p.second_pref").alias("second_region"),
    )
    lists = region_zone_lists(zone_regions)
    first = lists.select(F.col("region").alias("first_region"), F.col("zones").alias("first_zones"))
    second = lists.select(F.col("region").alias("second_region"), F.col("zones").alias("second_zones"))
    out = riders.join(first, "first_region", "left").join(second, "second_region", "left")
    prefs = F.when(
        F.col("first_zones").isNull() & F.col("second_zones").isNull(), F.lit(None)
    ).otherwise(
        F.concat(
            F.coalesce("first_zones", F.array().cast("array<string>")),
            F.coalesce("second_zones", F.array().cast("array<string>")),
        )
    )
    return out.select(
        "rider_id", "first_region", "second_region", "first_zones", "second_zones", prefs.alias("preference_zones")
    )


def market_zones(topology: DataFrame, market: str) -> DataFrame:
    return topology.where(F.col("market") == market).select("cluster", "cluster_pos", "zone_code", "zone_pos")


def build_preference_scores(preferences: DataFrame, topology: DataFrame, run: MarketRun) -> DataFrame:
    """Score of every rider for every zone of the market.

    The market's zone list (bounded by the topology) is attached to each
    rider and exploded: a fan-out of zones per rider, not a product of two
    fact tables.
    """
    zone_list = (
        market_zones(topology, run.market)
        .groupBy(F.lit(run.market).alias("_m"))
        .agg(F.array_sort(F.collect_set("zone_code")).alias("_zones"))
    )
    # one row per market: broadcast, so the riders are not gathered on one key
    riders = preferences.withColumn("_m", F.lit(run.market)).join(F.broadcast(zone_list), "_m")
    pairs = riders.select("rider_id", "first_zones", "second_zones", "preference_zones", F.explode("_zones").alias("zone_code"))
    pos = F.array_position("preference_zones", F.col("zone_code"))
    score = (
        F.when(F.col("first_zones").isNull() | F.col("second_zones").isNull(), F.lit(MISSING_PREFERENCE_SCORE))
        .when(pos > 0, F.lit(TOP_PREFERENCE_SCORE + 1) - pos)
        .otherwise(F.lit(NOT_LISTED_SCORE))
    )
    if not run.use_preferences:
        score = F.lit(0)
    return pairs.select("rider_id", "zone_code", score.cast("int").alias("score"))


def build_shifts_with_new_riders(past_shifts: DataFrame, preferences: DataFrame, run: MarketRun) -> DataFrame:
    """Last week's slots of the active riders, plus a virtual-zone row for riders without any."""
    riders = preferences.select("rider_id")
    shifts = past_shifts.where(F.col("city_name") == run.market).join(riders, "rider_id", "left_semi")
    shifts = shifts.select("rider_id", "zone_code", "starts_at", "slot_id", "hod", "dow")
    new = riders.join(shifts.select("rider_id"), "rider_id", "left_anti").select(
        "rider_id",
        F.lit(VIRTUAL_ZONE).alias("zone_code"),
        F.lit(None).cast("timestamp_ntz").alias("starts_at"),
        F.lit(0).cast("bigint").alias("slot_id"),
        F.lit(0).cast("int").alias("hod"),
        F.lit(None).cast("int").alias("dow"),
    )
    return shifts.unionByName(new)


def _worked_rows(shifts: DataFrame) -> DataFrame:
    return shifts.where(F.col("hod").isNotNull()).groupBy("rider_id", "zone_code").agg(
        F.count(F.lit(1)).alias("shift_rows")
    )


def build_zone_candidate_scores(pref_scores: DataFrame, shifts: DataFrame) -> DataFrame:
    out = pref_scores.withColumnRenamed("score", "pref_score").join(_worked_rows(shifts), ["rider_id", "zone_code"], "left")
    out = out.fillna({"shift_rows": 0})
    return out.select(
        "rider_id", "zone_code", "pref_score", "shift_rows",
        (F.col("pref_score") + F.col("shift_rows")).cast("bigint").alias("score"),
    )


def build_cluster_candidate_scores(
    pref_scores: DataFrame, shifts: DataFrame, topology: DataFrame, run: MarketRun
) -> DataFrame:
    zones = market_zones(topology, run.market)
    heads = zones.where(F.col("zone_pos") == 0).select("cluster", "cluster_pos", "zone_code")
    pref = pref_scores.join(heads, "zone_code").select("rider_id", "cluster", "cluster_pos", F.col("score").alias("pref_score"))
    worked = _worked_rows(shifts).join(zones.select("zone_code", "cluster"), "zone_code").groupBy(
        "rider_id", "cluster"
    ).agg(F.sum("shift_rows").alias("shift_rows"))
    out = pref.join(worked, ["rider_id", "cluster"], "left").fillna({"shift_rows": 0})
    return out.select(
        "rider_id", "cluster", "cluster_pos", "pref_score", F.col("shift_rows").cast("bigint").alias("shift_rows"),
        (F.col("pref_score") + F.col("shift_rows")).cast("bigint").alias("score"),
    )


# --- budgets -----------------------------------------------------------------


def build_cluster_budgets(needed_by_cluster: DataFrame, capacity: DataFrame, topology: DataFrame, run: MarketRun) -> DataFrame:
    """Market hours split over clusters by share of riders needed, floored, in exact arithmetic.

    ``floor(riders x h x needed / all_needed)`` with ``h = p / q`` is computed
    as an integer division of ``riders x p x needed`` by ``q x all_needed``.
    """
    p, q = _hours_ratio(run)
    clusters = market_zones(topology, run.market).select("cluster", "cluster_pos").distinct()
    needed = needed_by_cluster.groupBy("cluster").agg(F.sum("riders_needed").alias("needed"))
    out = clusters.join(needed, "cluster", "left").fillna({"needed": 0})
    out = out.withColumn("_market", F.lit(run.market))
    out = out.withColumn("_all", F.sum("needed").over(Window.partitionBy("_market")))
    riders = capacity.where(F.col("market") == run.market).select(F.col("riders").alias("_riders"))
    out = out.join(F.broadcast(riders.withColumn("_market", F.lit(run.market))), "_market", "left").fillna({"_riders": 0})
    num = F.col("_riders").cast("decimal(38,0)") * F.lit(p) * F.col("needed").cast("decimal(38,0)")
    den = F.lit(q) * F.col("_all").cast("decimal(38,0)")
    budget = F.when(F.col("_all") > 0, F.call_function("div", num, den)).otherwise(F.lit(0))
    return out.select("cluster", "cluster_pos", F.col("needed").cast("bigint"), budget.cast("bigint").alias("cluster_budget"))


def build_zone_budgets(needed_by_cluster: DataFrame, cluster_budgets: DataFrame, topology: DataFrame, run: MarketRun) -> DataFrame:
    zones = market_zones(topology, run.market).select("cluster", "zone_code", "zone_pos")
    needed = needed_by_cluster.groupBy("zone_code").agg(F.sum("riders_needed").alias("needed"))
    out = zones.join(needed, "zone_code", "left").fillna({"needed": 0})
    out = out.join(cluster_budgets.select("cluster", "cluster_budget", F.col("needed").alias("_cluster_needed")), "cluster", "left")
    budget = F.when(F.col("_cluster_needed") > 0, F.col("cluster_budget") * F.col("needed") / F.col("_cluster_needed"))
    return out.select(
        "cluster", "zone_code", "zone_pos", F.col("needed").cast("bigint"),
        F.coalesce(budget, F.lit(0.0)).cast("double").alias("zone_budget"),
    )


# --- the passes --------------------------------------------------------------


class AllocationInputs:
    """Everything the passes read, built once per run and written to the shared folder."""

    def __init__(
        self,
        roster: DataFrame,
        zone_regions: DataFrame,
        topology: DataFrame,
        past_shifts: DataFrame,
        demand: DataFrame,
        run: MarketRun = PORT_SARVEL,
        source: str = "",
    ):
        self.run = run
        self.source = source
        self.topology = topology
        self.zone_regions = zone_regions
        self.preferences = cut_lineage(build_rider_preferences(roster, zone_regions, run))
        self.capacity = cut_lineage(build_fleet_capacity(roster, run))
        self.demand = cut_lineage(demand)
        self.needed_by_cluster = by_cluster(self.demand, topology, run.market)
        self.pref_scores = build_preference_scores(self.preferences, topology, run)
        self.shifts = build_shifts_with_new_riders(past_shifts, self.preferences, run)
        self.zone_scores = cut_lineage(build_zone_candidate_scores(self.pref_scores, self.shifts))
        self.cluster_scores = cut_lineage(build_cluster_candidate_scores(self.pref_scores, self.shifts, topology, run))
        self.cluster_budgets = cut_lineage(build_cluster_budgets(self.needed_by_cluster, self.capacity, topology, run))
        self.zone_budgets = cut_lineage(build_zone_budgets(self.needed_by_cluster, self.cluster_budgets, topology, run))

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> "AllocationInputs":
        """Inputs from the tables of ``data_dir``, with the market's demand built from them."""
        return cls(
            read_table(spark, data_dir, "roster"),
            read_table(spark, data_dir, "zone_regions"),
            read_table(spark, data_dir, "topology"),
            read_table(spark, data_dir, "past_shifts"),
            market_demand(spark, data_dir, run),
            run,
            data_dir,
        )


def _riders_within(budget: Column, run: MarketRun) -> Column:
    """Largest n with ``n x hours per rider <= budget``, in exact arithmetic."""
    p, q = _hours_ratio(run)
    exact = F.call_function("div", budget.cast("decimal(28,6)") * F.lit(q), F.lit(p).cast("decimal(10,0)"))
    return F.greatest(exact, F.lit(0)).cast("bigint")


def greedy_passes(inputs: AllocationInputs) -> DataFrame:
    """Cluster then zone passes; returns placed riders (rider_id, cluster, zone_code).

    Clusters run in ``cluster_pos`` order and zones in ``zone_pos`` order;
    every round takes the best-scoring riders that fit by counting, not sorting
    them, from offers written to the shared folder.
    """
    run = inputs.run
    spark = inputs.preferences.sparkSession
    p, q = _hours_ratio(run)
    budgets = inputs.cluster_budgets.select("cluster", "cluster_pos", _riders_within(F.col("cluster_budget"), run).alias("_k"))
    # exact zone capacity: floor(cluster_budget x needed x q / (cluster_needed x p))
    zone_k = inputs.zone_budgets.join(
        inputs.cluster_budgets.select("cluster", "cluster_pos", F.col("needed").alias("_cn"), "cluster_budget"), "cluster"
    ).withColumn(
        "_k",
        F.when(
            F.col("_cn") > 0,
            F.call_function(
                "div",
                F.col("cluster_budget").cast("decimal(38,0)") * F.col("needed").cast("decimal(38,0)") * F.lit(q),
                F.col("_cn").cast("decimal(38,0)") * F.lit(p),
            ),
        ).otherwise(F.lit(0)).cast("bigint"),
    )
    # the clusters and zones of a market, as configured, and the riders that fit each
    clusters = sorted((row.cluster_pos, row.cluster, row._k) for row in budgets.collect())
    zones = sorted((row.cluster_pos, row.zone_pos, row.zone_code, row._k) for row in zone_k.collect())

    placed = spark.createDataFrame([], "rider_id bigint, cluster string, zone_code string")
    riders = inputs.preferences.select("rider_id")
    zone_scores = inputs.zone_scores.select("rider_id", "zone_code", "score")
    for cluster_pos, cluster, fits in clusters:
        pool = riders.join(placed.select("rider_id"), "rider_id", "left_anti")
        scores = inputs.cluster_scores.where(F.col("cluster") == cluster).select("rider_id", "score")
        admitted = take_highest(cut_lineage(pool.join(scores, "rider_id")), "score", "rider_id", fits).select("rider_id")
        for _, _, zone, fits in (zone for zone in zones if zone[0] == cluster_pos):
            if fits > 0:
                free = admitted.join(placed.select("rider_id"), "rider_id", "left_anti")
                offers = cut_lineage(free.join(zone_scores.where(F.col("zone_code") == zone), "rider_id"))
                new = take_highest(offers, "score", "rider_id", fits)
                placed = placed.unionByName(new.select("rider_id", F.lit(cluster).alias("cluster"), "zone_code"))
    return placed


def gap_ranks(demand: DataFrame, assigned: DataFrame, market: str) -> DataFrame:
    """Staffing gap per demand zone: max expected riders minus riders assigned; rank 1 is largest."""
    expected = demand.groupBy("zone_code").agg(F.max("expected_rider_count").alias("expected"))
    counts = assigned.where(F.col("zone_code").isNotNull()).groupBy("zone_code").agg(F.count(F.lit(1)).alias("assigned"))
    out = expected.join(counts, "zone_code", "left").fillna({"assigned": 0})
    out = out.withColumn("gap", F.col("expected") - F.col("assigned")).withColumn("_market", F.lit(market))
    w = Window.partitionBy("_market").orderBy(F.col("gap").desc(), F.col("zone_code").asc())
    return out.select(
        "zone_code", F.col("expected").cast("bigint"), F.col("assigned").cast("bigint"),
        F.col("gap").cast("bigint"), F.row_number().over(w).alias("gap_rank"),
    )


def best_ranked_zone(riders: DataFrame, ranks: DataFrame) -> DataFrame:
    """Each rider's listed zone with the smallest gap rank (unranked last, ties by list position)."""
    listed = riders.select("rider_id", F.posexplode("preference_zones").alias("_pos", "zone_code"))
    listed = listed.join(ranks.select("zone_code", "gap_rank"), "zone_code", "left")
    key = F.struct(F.coalesce(F.col("gap_rank"), F.lit(2**31 - 1)), F.col("_pos"))
    best = listed.groupBy("rider_id").agg(F.min_by("zone_code", key).alias("best_zone"))
    return riders.select("rider_id").join(best, "rider_id", "left")


def assign_leftovers(inputs: AllocationInputs, placed: DataFrame) -> DataFrame:
    ranks = gap_ranks(inputs.demand, placed, inputs.run.market)
    unplaced = inputs.preferences.join(placed.select("rider_id"), "rider_id", "left_anti")
    leftovers = best_ranked_zone(unplaced, ranks).select(
        "rider_id", F.col("best_zone").alias("zone_code"), F.lit("leftover").alias("stage")
    )
    passed = placed.select("rider_id", "zone_code", F.lit("pass").alias("stage"))
    return passed.unionByName(leftovers)


def zone_region(zone_regions: DataFrame) -> DataFrame:
    return zone_regions.select("zone_code", "region").distinct()


def outside_preferences(region: Column) -> Column:
    """True when ``region`` equals neither preferred region; NULL never matches."""
    return ~F.coalesce(region == F.col("first_region"), F.lit(False)) & ~F.coalesce(
        region == F.col("second_region"), F.lit(False)
    )


def repair(inputs: AllocationInputs, assignment: DataFrame) -> DataFrame:
    ranks = gap_ranks(inputs.demand, assignment, inputs.run.market)
    rows = assignment.select("rider_id", F.col("zone_code").alias("previous_zone")).join(
        inputs.preferences, "rider_id"
    )
    rows = rows.join(zone_region(inputs.zone_regions).withColumnRenamed("zone_code", "previous_zone"), "previous_zone", "left")
    rows = rows.withColumn("flagged", outside_preferences(F.col("region")))
    movers = rows.where(F.col("flagged") & F.col("preference_zones").isNotNull())
    moves = best_ranked_zone(movers, ranks).select("rider_id", F.col("best_zone").alias("zone_code"))
    out = apply_changes(rows.withColumn("zone_code", F.col("previous_zone")), moves, "rider_id", "zone_code")
    return out.select("rider_id", "previous_zone", "zone_code", "flagged")


# --- jobs ----------------------------------------------------------------------


def fleet_capacity(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Active riders and schedulable hours per market."""
    return build_fleet_capacity(read_table(spark, data_dir, "roster"), run)


def roster_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Riders entered in more than one roster row."""
    roster = read_table(spark, data_dir, "roster")
    every = F.struct("rider_id", "agency", "first_pref", "second_pref", "market")
    out = roster.groupBy("rider_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(every).alias("distinct_rows"),
        F.count_distinct("market").alias("markets"),
    )
    return out.where(F.col("row_count") > 1)


def build_roster_issues(roster: DataFrame, zone_regions: DataFrame) -> DataFrame:
    """Placeholder riders, missing entries and preferences that name no region."""
    issue = "struct<field: string, problem: string, value: string>"
    none = F.lit(None).cast("string")

    def found(when: Column, field: str, problem: str | Column, value: Column = none) -> Column:
        problem = F.lit(problem) if isinstance(problem, str) else problem
        return F.when(when, F.struct(F.lit(field).alias("field"), problem.alias("problem"), value.alias("value")).cast(issue))

    def preference(field: str) -> Column:
        word = F.nullif(F.regexp_extract(field, r"(\S+)", 1), F.lit(""))
        missing = word.isNull() | (F.lower(word) == "nan")
        return found(F.lit(True), field, F.when(missing, "missing").otherwise("unknown region"), word)

    checks = F.array(
        found(F.col("rider_id") <= 0, "rider_id", "placeholder"),
        found(F.col("agency").isNull() | (F.trim("agency") == ""), "agency", "missing"),
        preference("first_pref"), preference("second_pref"),
    )
    rows = roster.select("market", "rider_id", F.explode(F.array_compact(checks)).alias("_i")).select("market", "rider_id", "_i.*").distinct()
    regions = zone_regions.where(F.col("region").isNotNull()).select("region").distinct()
    unknown = F.col("problem") == "unknown region"
    rows = rows.join(regions, unknown & (F.col("value") == F.col("region")), "left_anti")
    alike = regions.groupBy(F.lower("region").alias("_lower")).agg(F.min("region").alias("suggestion"))
    return rows.join(alike, F.when(unknown, F.lower("value")) == F.col("_lower"), "left").drop("_lower")


def roster_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to mend in the roster before an allocation, with the region that a preference likely means."""
    return build_roster_issues(read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "zone_regions"))


def sample_riders(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL, n: int = 50, seed: int = 42) -> DataFrame:
    """A seeded uniform sample of ``n`` active riders per market, without replacement.

    Riders are ordered by a seeded 64-bit hash of their id; the first ``n``
    per market form the sample (an exact distributed top-k).
    """
    riders = active_riders(read_table(spark, data_dir, "roster"), run).select("market", "rider_id").distinct()
    key = F.xxhash64(F.lit(seed), F.col("rider_id"))
    ranked = top_k_per_group(riders.withColumn("_key", key), ["market"], [F.col("_key"), F.col("rider_id")], F.lit(n))
    return ranked.select("market", "rider_id")


def rider_preferences(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Preferred regions and the ordered zone list of each active rider."""
    return build_rider_preferences(read_table(spark, data_dir, "roster"), read_table(spark, data_dir, "zone_regions"), run)


def preference_scores(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Preference score of each active rider for each zone of the market."""
    prefs = rider_preferences(spark, data_dir, run)
    return build_preference_scores(prefs, read_table(spark, data_dir, "topology"), run)


def shifts_with_new_riders(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Last week's slots of active riders, with a virtual-zone row for riders without history."""
    prefs = rider_preferences(spark, data_dir, run)
    return build_shifts_with_new_riders(read_table(spark, data_dir, "past_shifts"), prefs, run)


def zone_candidate_scores(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Score of each active rider for each zone: preference plus worked slots."""
    prefs = rider_preferences(spark, data_dir, run)
    scores = build_preference_scores(prefs, read_table(spark, data_dir, "topology"), run)
    shifts = build_shifts_with_new_riders(read_table(spark, data_dir, "past_shifts"), prefs, run)
    return build_zone_candidate_scores(scores, shifts)


def cluster_candidate_scores(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Score of each active rider for each allocation cluster."""
    prefs = rider_preferences(spark, data_dir, run)
    topology = read_table(spark, data_dir, "topology")
    scores = build_preference_scores(prefs, topology, run)
    shifts = build_shifts_with_new_riders(read_table(spark, data_dir, "past_shifts"), prefs, run)
    return build_cluster_candidate_scores(scores, shifts, topology, run)


def cluster_hour_budgets(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Market rider hours split over allocation clusters, truncated to whole hours."""
    topology = read_table(spark, data_dir, "topology")
    needed = by_cluster(market_demand(spark, data_dir, run), topology, run.market)
    capacity = build_fleet_capacity(read_table(spark, data_dir, "roster"), run)
    return build_cluster_budgets(needed, capacity, topology, run)


def zone_hour_budgets(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Cluster hour budgets split over their zones by share of riders needed."""
    topology = read_table(spark, data_dir, "topology")
    needed = by_cluster(market_demand(spark, data_dir, run), topology, run.market)
    capacity = build_fleet_capacity(read_table(spark, data_dir, "roster"), run)
    clusters = build_cluster_budgets(needed, capacity, topology, run)
    return build_zone_budgets(needed, clusters, topology, run)


def allocation_greedy_passes(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Riders placed by the cluster and zone passes."""
    return greedy_passes(AllocationInputs.read(spark, data_dir, run))


def leftover_assignment(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Pass placements plus leftovers sent to their preferred zone with the largest gap."""
    inputs = AllocationInputs.read(spark, data_dir, run)
    return assign_leftovers(inputs, greedy_passes(inputs))


def allocation_repair(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Moves of riders placed outside both preferred regions."""
    inputs = AllocationInputs.read(spark, data_dir, run)
    assignment = cut_lineage(assign_leftovers(inputs, greedy_passes(inputs)))
    return repair(inputs, assignment)


def check_unique_riders(allocation: DataFrame) -> None:
    """Raise if any rider is assigned more than once."""
    repeated = allocation.groupBy("rider_id").count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        raise ValueError(f"riders assigned more than once: {[r['rider_id'] for r in repeated]}")


def final_allocation(inputs: AllocationInputs) -> DataFrame:
    """Passes, leftovers and repair; stores no table, so reports can use it."""
    assignment = cut_lineage(assign_leftovers(inputs, greedy_passes(inputs)))
    return cut_lineage(repair(inputs, assignment).select("rider_id", "zone_code"))


def allocate(inputs: AllocationInputs, mode: str = "overwrite") -> DataFrame:
    write_extracts(inputs.needed_by_cluster, inputs.run.market, inputs.source)
    final = final_allocation(inputs)
    name = "allocation_" + inputs.run.market.replace(" ", "_").lower()
    table = stage_table(final, name, mode, inputs.source)
    check_unique_riders(table)
    stage_table(build_allocation_summary(inputs, table), name + "_summary", mode, inputs.source)
    return table


def allocate_riders(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Whole allocation job: final rider-to-zone table of the market."""
    return allocate(AllocationInputs.read(spark, data_dir, run))


def build_allocation_summary(inputs: AllocationInputs, allocation: DataFrame) -> DataFrame:
    """Riders and hours per zone, cluster and market against budgets."""
    run = inputs.run
    placed = allocation.where(F.col("zone_code").isNotNull())
    zones = market_zones(inputs.topology, run.market).select("zone_code", "cluster")
    per_zone = placed.join(zones, "zone_code").groupBy("zone_code").agg(F.count(F.lit(1)).alias("riders"))
    per_cluster = placed.join(zones, "zone_code").groupBy("cluster").agg(F.count(F.lit(1)).alias("riders"))
    total = placed.agg(F.count(F.lit(1)).alias("riders")).withColumn("name", F.lit(run.market))

    zone_rows = inputs.zone_budgets.select(F.col("zone_code").alias("name"), F.col("zone_budget").alias("budget")).join(
        per_zone.withColumnRenamed("zone_code", "name"), "name", "left"
    ).withColumn("level", F.lit("zone"))
    cluster_rows = inputs.cluster_budgets.select(F.col("cluster").alias("name"), F.col("cluster_budget").cast("double").alias("budget")).join(
        per_cluster.withColumnRenamed("cluster", "name"), "name", "left"
    ).withColumn("level", F.lit("cluster"))
    market_rows = inputs.capacity.where(F.col("market") == run.market).select(
        F.col("market").alias("name"), F.col("total_hours").cast("double").alias("budget")
    )
    market_rows = total.join(market_rows, "name", "left").withColumn("level", F.lit("market"))

    rows = zone_rows.unionByName(cluster_rows).unionByName(market_rows).fillna({"riders": 0})
    hours = hours_of(F.col("riders"), run)
    pct = F.when(F.col("budget") != 0, (100.0 * (hours.cast("double") - F.col("budget")) / F.col("budget")).cast("int"))
    return rows.select(
        "level", "name", F.col("riders").cast("bigint"), hours.alias("hours"),
        F.col("budget").cast("double"), pct.alias("pct_error"),
    )


def allocation_summary(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Riders and hours against budgets for the final allocation (the report ``allocate`` writes)."""
    inputs = AllocationInputs.read(spark, data_dir, run)
    return build_allocation_summary(inputs, final_allocation(inputs))


# --- audits of the current schedule ---------------------------------------------


def current_main_zones(past_shifts: DataFrame, preferences: DataFrame, run: MarketRun) -> DataFrame:
    """Each active rider's zone with the most of last week's slots (ties: smallest code)."""
    rows = past_shifts.where(F.col("city_name") == run.market).join(preferences.select("rider_id"), "rider_id", "left_semi")
    counts = rows.groupBy("rider_id", "zone_code").agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy("rider_id").agg(F.min_by("zone_code", F.struct(-F.col("_n"), F.col("zone_code"))).alias("zone_code"))


def current_schedule_preference_audit(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Flag active riders whose main zone last week lies outside both preferred regions."""
    zone_regions = read_table(spark, data_dir, "zone_regions")
    prefs = build_rider_preferences(read_table(spark, data_dir, "roster"), zone_regions, run)
    main = current_main_zones(read_table(spark, data_dir, "past_shifts"), prefs, run)
    out = main.join(prefs, "rider_id").join(zone_region(zone_regions), "zone_code", "left")
    return out.select(
        "rider_id", "zone_code", "region", "first_region", "second_region",
        outside_preferences(F.col("region")).alias("flagged"),
    )


def current_zone_gaps(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Staffing gap per demand zone against last week's main zones."""
    prefs = rider_preferences(spark, data_dir, run)
    main = current_main_zones(read_table(spark, data_dir, "past_shifts"), prefs, run)
    return gap_ranks(market_demand(spark, data_dir, run), main, run.market)


def allocation_zone_gaps(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Staffing gap per demand zone after the final allocation, largest first.

    The same ranking the leftover and repair steps use, measured on the
    allocation they produce, to show where riders are still missing.
    """
    inputs = AllocationInputs.read(spark, data_dir, run)
    return gap_ranks(inputs.demand, final_allocation(inputs), run.market)


def allocation_preference_audit(spark: SparkSession, data_dir: str, run: MarketRun = PORT_SARVEL) -> DataFrame:
    """Check every rider's final zone against both preferred regions.

    Only riders without a list of preferred zones may be flagged; any other
    flagged rider is an error of the repair.
    """
    inputs = AllocationInputs.read(spark, data_dir, run)
    audited = final_allocation(inputs).join(inputs.preferences, "rider_id").join(zone_region(inputs.zone_regions), "zone_code", "left")
    return audited.select(
        "rider_id", "zone_code", "region", "first_region", "second_region",
        F.col("preference_zones").isNotNull().alias("has_preference_zones"),
        outside_preferences(F.col("region")).alias("flagged"),
    )


def zone_regions_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones of the topology without a region, which can never match a preference."""
    mapped = read_table(spark, data_dir, "zone_regions").where(F.trim("region") != "").select("zone_code")
    zones = read_table(spark, data_dir, "topology").join(mapped, "zone_code", "left_anti")
    return zones.select("market", "cluster", "cluster_pos", "zone_code", "zone_pos")
