-- The target_drift_by_weekday job restated in plain SQL; tests compare the Spark job with it.
WITH old_t AS (
  SELECT zone_id, zone_code, country_name, city_name,
         CAST(hour(period_start) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(period_start) + 1 AS INTEGER) AS day_of_week,
         CAST(round(CAST(sum(v_hat) / nullif(sum(r_star), 0) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS throughput_target,
         CAST(sum(orders_delivered) AS BIGINT) AS orders_delivered
  FROM (SELECT DISTINCT * FROM zone_hourly
        WHERE is_within_zone_hours AND CAST(period_start AS DATE) BETWEEN DATE '2024-07-18' AND DATE '2024-08-17')
  GROUP BY zone_id, zone_code, country_name, city_name, hour(period_start), dayofweek(period_start)
),
new_t AS (
  SELECT zone_id, zone_code, country_name, city_name,
         CAST(hour(period_start) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(period_start) + 1 AS INTEGER) AS day_of_week,
         CAST(round(CAST(sum(v_hat) / nullif(sum(r_star), 0) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS throughput_target,
         CAST(sum(orders_delivered) AS BIGINT) AS orders_delivered
  FROM (SELECT DISTINCT * FROM zone_hourly
        WHERE is_within_zone_hours AND CAST(period_start AS DATE) BETWEEN DATE '2024-08-17' AND DATE '2024-09-16')
  GROUP BY zone_id, zone_code, country_name, city_name, hour(period_start), dayofweek(period_start)
),
aligned AS (
  SELECT o.city_name, o.day_of_week, o.hour_of_day, o.throughput_target AS old_target,
         n.throughput_target AS new_target, o.orders_delivered AS w,
         CASE WHEN o.hour_of_day IN (12, 13) AND o.day_of_week IN (2, 3, 4, 5, 6) THEN 'Peak Lunch' WHEN o.hour_of_day IN (19, 20) AND o.day_of_week IN (2, 3, 4, 5) THEN 'Peak Dinner' WHEN o.hour_of_day IN (19, 20) AND o.day_of_week IN (6, 7, 1) THEN 'Super Peak Dinner' ELSE 'Other' END AS shift
  FROM old_t AS o LEFT JOIN new_t AS n
    ON n.zone_id = o.zone_id AND n.day_of_week = o.day_of_week AND n.hour_of_day = o.hour_of_day
),
g AS (
  SELECT city_name, day_of_week, avg(old_target) AS old_mean, avg(new_target) AS new_mean, count(*) AS n_rows
  FROM aligned GROUP BY city_name, day_of_week
),
p AS (
  SELECT *, CASE WHEN old_mean IS NULL OR old_mean = 0 THEN NULL ELSE 100 * (new_mean - old_mean) / old_mean END AS pct_change FROM g
)
SELECT city_name, day_of_week, old_mean, new_mean, pct_change,
       coalesce(pct_change > 15 OR pct_change < -15, false) AS flagged, CAST(n_rows AS BIGINT) AS n_rows
FROM p
