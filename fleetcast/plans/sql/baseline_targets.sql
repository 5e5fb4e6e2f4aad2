-- The baseline_targets job restated in plain SQL; tests compare the Spark job with it.
WITH b AS (
  SELECT zone_id, zone_code, country_name, city_name,
         CAST(hour(period_start) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(period_start) + 1 AS INTEGER) AS day_of_week,
         CAST(round(CAST(sum(v_hat) / nullif(sum(r_star), 0) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS throughput_target,
         CAST(sum(orders_delivered) AS BIGINT) AS orders_delivered
  FROM (SELECT DISTINCT * FROM zone_hourly
        WHERE is_within_zone_hours AND CAST(period_start AS DATE) BETWEEN DATE '2024-08-17' AND DATE '2024-09-16')
  GROUP BY zone_id, zone_code, country_name, city_name, hour(period_start), dayofweek(period_start)
)
SELECT * FROM b
