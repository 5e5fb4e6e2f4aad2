"""Result keys of the jobs that have restated SQL (rows are compared by key)."""

KEYS = {
    "eligible_orders": None,
    "dedupe_deliveries": None,
    "training_set": ["zone_code", "city", "order_month", "hour_of_day", "week_of_day"],
    "oot_set": ["zone_code", "city", "hour_of_day", "week_of_day"],
    "scoring_set": ["zone_code", "city", "hour_of_day", "week_of_day"],
    "utilisation_history": ["country_name", "city", "cluster", "dt", "shift"],
    "utilisation_models": ["cluster"],
    "utilisation_what_if": ["cluster", "aod"],
    "actual_vs_fitted": ["cluster", "shift"],
    "zone_shift_aod": ["zone_code", "city", "cluster", "shift"],
    "zone_utilisation": ["zone_code", "city", "cluster", "shift"],
    "baseline_targets": ["zone_id", "zone_code", "country_name", "city_name", "hour_of_day", "day_of_week"],
    "targets_with_overrides": ["zone_id", "zone_code", "country_name", "city_name", "hour_of_day", "day_of_week"],
    "target_drift_report": ["city_name", "shift"],
    "target_drift_by_weekday": ["city_name", "day_of_week"],
    "weighted_target_summary": ["city_name", "shift"],
    "attendance_profile": ["zone_code", "weekday", "hour"],
    "order_volume_profile": ["zone_code", "weekday", "hour"],
    "rider_demand": ["zone_code", "day", "hour"],
    "riders_needed_by_cluster": ["zone_code", "day", "hour"],
    "top_zone_hours": ["slot_rank"],
    "fleet_capacity": ["market"],
    "roster_duplicates": ["rider_id"],
    "rider_preferences": ["rider_id"],
    "preference_scores": ["rider_id", "zone_code"],
    "shifts_with_new_riders": None,
    "zone_candidate_scores": ["rider_id", "zone_code"],
    "cluster_candidate_scores": ["rider_id", "cluster"],
    "cluster_hour_budgets": ["cluster"],
    "zone_hour_budgets": ["zone_code"],
    "current_schedule_preference_audit": ["rider_id"],
    "current_zone_gaps": ["zone_code"],
    "deliveries_null_profile": ["column_name"],
    "zone_hourly_control_totals": ["month"],
}
