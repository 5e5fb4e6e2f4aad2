-- The zone_shift_aod job restated in plain SQL; tests compare the Spark job with it.
WITH aod_rows AS (
  SELECT zh.zone_code, lower(zh.city_name) AS city, coalesce(zc.cluster, zh.city_name) AS cluster,
         CASE WHEN hour(zh.period_start) IN (12, 13) AND (dayofweek(zh.period_start) + 1) IN (2, 3, 4, 5, 6) THEN 'Peak Lunch' WHEN hour(zh.period_start) IN (19, 20) AND (dayofweek(zh.period_start) + 1) IN (2, 3, 4, 5) THEN 'Peak Dinner' WHEN hour(zh.period_start) IN (19, 20) AND (dayofweek(zh.period_start) + 1) IN (6, 7, 1) THEN 'Super Peak Dinner' ELSE 'Other' END AS shift, zh.aod_mins_sum, zh.aod_mins_cnt
  FROM (SELECT DISTINCT * FROM zone_hourly
        WHERE CAST(period_start AS DATE) BETWEEN DATE '2024-08-01' AND DATE '2024-08-31' AND is_within_zone_hours) AS zh
  LEFT JOIN zone_clusters AS zc ON zc.zone_code = zh.zone_code
),
aod_groups AS (
  SELECT city, cluster, shift, CAST(round(CAST(coalesce(sum(aod_mins_sum), 0) / nullif(sum(aod_mins_cnt), 0) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS aod_avg
  FROM aod_rows GROUP BY city, cluster, shift
),
zone_aod AS (
  SELECT DISTINCT r.zone_code, r.city, r.cluster, r.shift, g.aod_avg
  FROM aod_rows AS r JOIN aod_groups AS g ON g.city = r.city AND g.cluster = r.cluster AND g.shift = r.shift
)
SELECT * FROM zone_aod
