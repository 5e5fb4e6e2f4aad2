-- The utilisation_history job restated in plain SQL; tests compare the Spark job with it.
WITH hist_rows AS (
  SELECT zh.*, CAST(zh.period_start AS DATE) AS dt
  FROM (SELECT DISTINCT * FROM zone_hourly
        WHERE CAST(period_start AS DATE) BETWEEN DATE '2023-09-01' AND DATE '2024-05-30' AND cnt_erat > 0) AS zh
  WHERE NOT EXISTS (SELECT 1 FROM blackouts AS b
                    WHERE upper(trim(b.country_name)) = upper(trim(zh.country_name))
                      AND CAST(zh.period_start AS DATE) BETWEEN b.start_date AND b.end_date)
),
hist_lab AS (
  SELECT h.*, lower(h.city_name) AS city, coalesce(zc.cluster, h.city_name) AS cluster, CASE WHEN hour(period_start) IN (12, 13) AND (dayofweek(period_start) + 1) IN (2, 3, 4, 5, 6) THEN 'Peak Lunch' WHEN hour(period_start) IN (19, 20) AND (dayofweek(period_start) + 1) IN (2, 3, 4, 5) THEN 'Peak Dinner' WHEN hour(period_start) IN (19, 20) AND (dayofweek(period_start) + 1) IN (6, 7, 1) THEN 'Super Peak Dinner' ELSE 'Other' END AS shift
  FROM hist_rows AS h LEFT JOIN zone_clusters AS zc ON zc.zone_code = h.zone_code
),
hist_agg AS (
  SELECT country_name, city, cluster, dt, shift,
         CAST(coalesce(sum(orders_delivered), 0) AS BIGINT) AS orders_delivered,
         coalesce(sum(ret_mins_sum), 0) / nullif(sum(ret_mins_cnt), 0) AS ret_avg,
         coalesce(sum(aod_mins_sum), 0) / nullif(sum(aod_mins_cnt), 0) AS aod_avg,
         nullif(sum(orders_asap), 0) / nullif(sum(riders_available), 0) AS tp_1,
         nullif(sum(rider_hours_on_orders), 0) / nullif(sum(rider_hours_worked), 0) AS utilisation_rate_1,
         coalesce(sum(zone_order_hours), 0) / nullif(sum(zone_total_hours), 0) AS ur_zone_corrected
  FROM hist_lab GROUP BY country_name, city, cluster, dt, shift
),
history AS (
  SELECT *, coalesce(ur_zone_corrected * 60 / nullif(ret_avg, 0), tp_1) AS tp_zone_corrected FROM hist_agg
)
SELECT * FROM history
