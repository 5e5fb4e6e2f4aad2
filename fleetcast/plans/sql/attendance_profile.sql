-- The attendance_profile job restated in plain SQL; tests compare the Spark job with it.
WITH ov_rows AS (
  SELECT zone_code, order_id, order_date AS d,
         hour(coalesce(target_ready_at, delivered_at, created_at)) AS h
  FROM deliveries
  WHERE upper(trim(country_name)) = 'VELMORA' AND upper(trim(city_name)) = 'PORT SARVEL'
    AND fulfillment_type = 'own_fleet' AND status = 'DELIVERED' AND zone_code IS NOT NULL
    AND order_date BETWEEN DATE '2024-09-01' AND DATE '2024-09-15'
),
ov_slots AS (
  SELECT zone_code, CASE WHEN h <= 6 THEN d - 1 ELSE d END AS bd, CASE WHEN h <= 6 THEN h + 24 ELSE h END AS bh,
         count(DISTINCT order_id) AS ov
  FROM ov_rows GROUP BY 1, 2, 3
),
volume AS (
  SELECT zone_code, CAST(dayofweek(bd) + 1 AS INTEGER) AS weekday, CAST(bh AS INTEGER) AS hour,
         avg(ov) AS avg_ov, CAST(sum(ov) AS BIGINT) AS total_ov
  FROM ov_slots GROUP BY 1, 2, 3
),
att_rows AS (
  SELECT DISTINCT * FROM rider_contracts
  WHERE upper(trim(country_name)) = 'VELMORA' AND is_cancelled = false AND agency IN ('Tarvo Co_FL', 'Zephyrine_FL')
    AND CAST(starts_at AS DATE) BETWEEN DATE '2024-09-01' AND DATE '2024-09-15'
),
att_slots AS (
  SELECT zone_code, CAST(starts_at AS DATE) AS d, hour(starts_at) AS h,
         sum(worked_mins) / nullif(sum(booked_mins), 0) AS ratio, count(DISTINCT rider_id) AS riders
  FROM att_rows GROUP BY 1, 2, 3
),
attendance AS (
  SELECT zone_code,
         CAST(dayofweek(CASE WHEN h <= 6 THEN d - 1 ELSE d END) + 1 AS INTEGER) AS weekday,
         CAST(CASE WHEN h <= 6 THEN h + 24 ELSE h END AS INTEGER) AS hour,
         avg(coalesce(ratio, 0)) AS avg_worked_pct, CAST(avg(riders) AS DOUBLE) AS avg_rider_count,
         avg(coalesce(ratio * riders, 0)) AS attended_riders
  FROM att_slots GROUP BY 1, 2, 3
),
grid AS (
  SELECT z.zone_code, d.weekday, h.hour
  FROM (SELECT DISTINCT zone_code FROM volume) AS z
  CROSS JOIN (SELECT DISTINCT weekday FROM volume) AS d
  CROSS JOIN (SELECT DISTINCT hour FROM volume) AS h
),
zone_share AS (
  SELECT zone_code, sum(total_ov) AS zov, sum(sum(total_ov)) OVER () AS allov FROM volume GROUP BY zone_code
),
expected AS (
  SELECT zone_code, CAST(round(378.0 * zov / allov) AS BIGINT) AS expected_rider_count FROM zone_share
),
demand AS (
  SELECT g.zone_code, g.weekday AS day, g.hour, CAST(coalesce(v.total_ov, 0) AS BIGINT) AS total_ov,
         coalesce(a.avg_worked_pct, 0.0) AS avg_worked_pct, e.expected_rider_count,
         CAST(round(CAST(coalesce(a.avg_worked_pct, 0.0) * e.expected_rider_count AS DECIMAL(38, 12))) AS BIGINT) AS riders_needed
  FROM grid AS g
  LEFT JOIN volume AS v ON v.zone_code = g.zone_code AND v.weekday = g.weekday AND v.hour = g.hour
  LEFT JOIN attendance AS a ON a.zone_code = g.zone_code AND a.weekday = g.weekday AND a.hour = g.hour
  LEFT JOIN expected AS e ON e.zone_code = g.zone_code
)
SELECT * FROM attendance
