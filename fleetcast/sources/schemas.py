"""Declared schemas of the input tables.

Reading with a declared schema avoids inference, keeps types stable when a
file is missing a column, and lets the Parquet reader prune to the columns a
job needs.  Timestamps are local wall-clock times without a zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_TS, _DT, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DELIVERIES = _schema(
    ("order_id", _L),
    ("zone_code", _S),
    ("city_name", _S),
    ("country_name", _S),
    ("cluster_name", _S),
    ("status", _S),
    ("order_type", _S),
    ("fulfillment_type", _S),
    ("order_fulfillment", _S),
    ("order_date", _DT),
    ("created_at", _TS),
    ("prep_for", _TS),
    ("acknowledged_at", _TS),
    ("confirmed_at", _TS),
    ("submitted_at", _TS),
    ("target_ready_at", _TS),
    ("received_at", _TS),
    ("delivered_at", _TS),
    ("aod", _D),
    ("eod", _D),
    ("wait_at_customer", _D),
    ("lateness", _D),
    ("temperature", _D),
    ("erat", _D),
)

ZONE_HOURLY = _schema(
    ("zone_id", _L),
    ("zone_code", _S),
    ("city_name", _S),
    ("country_name", _S),
    ("cluster_name", _S),
    ("period_start", _TS),
    ("is_within_zone_hours", _B),
    ("cnt_erat", _L),
    ("orders_delivered", _L),
    ("orders_asap", _L),
    ("ret_mins_sum", _D),
    ("ret_mins_cnt", _L),
    ("aod_mins_sum", _D),
    ("aod_mins_cnt", _L),
    ("riders_available", _D),
    ("rider_hours_on_orders", _D),
    ("rider_hours_worked", _D),
    ("zone_order_hours", _D),
    ("zone_total_hours", _D),
    ("v_hat", _D),
    ("r_star", _D),
)

RIDER_CONTRACTS = _schema(
    ("contract_id", _L),
    ("rider_id", _L),
    ("zone_code", _S),
    ("country_name", _S),
    ("agency", _S),
    ("starts_at", _TS),
    ("worked_mins", _D),
    ("booked_mins", _D),
    ("is_cancelled", _B),
)

ROSTER = _schema(
    ("rider_id", _L),
    ("agency", _S),
    ("first_pref", _S),
    ("second_pref", _S),
    ("market", _S),
)

PAST_SHIFTS = _schema(
    ("row_index", _L),
    ("city_name", _S),
    ("country_name", _S),
    ("rider_id", _L),
    ("zone_code", _S),
    ("starts_at", _TS),
    ("slot_id", _L),
    ("hod", _I),
    ("dow", _I),
)

ZONE_REGIONS = _schema(
    ("zone_name", _S),
    ("region", _S),
    ("zone_code", _S),
    ("open_hours", _S),
    ("close_hours", _S),
    ("open_hours_weekend", _S),
    ("close_hours_weekend", _S),
)

TOPOLOGY = _schema(
    ("market", _S),
    ("cluster", _S),
    ("zone_code", _S),
    ("cluster_pos", _I),
    ("zone_pos", _I),
)

ZONE_CLUSTERS = _schema(("zone_code", _S), ("cluster", _S))

BLACKOUTS = _schema(("country_name", _S), ("start_date", _DT), ("end_date", _DT))

TABLES: dict[str, T.StructType] = {
    "deliveries": DELIVERIES,
    "zone_hourly": ZONE_HOURLY,
    "rider_contracts": RIDER_CONTRACTS,
    "roster": ROSTER,
    "past_shifts": PAST_SHIFTS,
    "zone_regions": ZONE_REGIONS,
    "topology": TOPOLOGY,
    "zone_clusters": ZONE_CLUSTERS,
    "blackouts": BLACKOUTS,
}
