-- The targets_with_overrides job restated in plain SQL; tests compare the Spark job with it.
WITH b AS (
  SELECT zone_id, zone_code, country_name, city_name,
         CAST(hour(period_start) AS INTEGER) AS hour_of_day,
         CAST(dayofweek(period_start) + 1 AS INTEGER) AS day_of_week,
         CAST(round(CAST(sum(v_hat) / nullif(sum(r_star), 0) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS throughput_target,
         CAST(sum(orders_delivered) AS BIGINT) AS orders_delivered
  FROM (SELECT DISTINCT * FROM zone_hourly
        WHERE is_within_zone_hours AND CAST(period_start AS DATE) BETWEEN DATE '2024-08-17' AND DATE '2024-09-16')
  GROUP BY zone_id, zone_code, country_name, city_name, hour(period_start), dayofweek(period_start)
),
s AS (SELECT *, CASE WHEN hour_of_day IN (12, 13) AND day_of_week IN (2, 3, 4, 5, 6) THEN 'Peak Lunch' WHEN hour_of_day IN (19, 20) AND day_of_week IN (2, 3, 4, 5) THEN 'Peak Dinner' WHEN hour_of_day IN (19, 20) AND day_of_week IN (6, 7, 1) THEN 'Super Peak Dinner' ELSE 'Other' END AS shift FROM b),
dinner AS (
  SELECT zone_id, day_of_week, avg(throughput_target) AS t FROM s
  WHERE city_name = 'Port Sarvel' AND shift = 'Peak Dinner' GROUP BY 1, 2
),
s1 AS (
  SELECT s.zone_id, s.zone_code, s.country_name, s.city_name, s.hour_of_day, s.day_of_week,
         CASE WHEN s.city_name = 'Port Sarvel' AND s.shift = 'Peak Lunch' AND d.zone_id IS NOT NULL THEN d.t
              ELSE s.throughput_target END AS throughput_target,
         s.orders_delivered, s.shift
  FROM s LEFT JOIN dinner AS d ON d.zone_id = s.zone_id AND d.day_of_week = s.day_of_week
),
thursday AS (
  SELECT zone_id, hour_of_day, max(throughput_target) AS t FROM s1
  WHERE city_name = 'Port Sarvel' AND shift = 'Peak Lunch' AND day_of_week = 5 GROUP BY 1, 2
)
SELECT s1.zone_id, s1.zone_code, s1.country_name, s1.city_name, s1.hour_of_day, s1.day_of_week,
       CASE WHEN s1.city_name = 'Port Sarvel' AND s1.shift = 'Peak Lunch' AND s1.day_of_week = 6 AND th.zone_id IS NOT NULL
            THEN th.t ELSE s1.throughput_target END AS throughput_target,
       s1.orders_delivered, s1.shift
FROM s1 LEFT JOIN thursday AS th ON th.zone_id = s1.zone_id AND th.hour_of_day = s1.hour_of_day
