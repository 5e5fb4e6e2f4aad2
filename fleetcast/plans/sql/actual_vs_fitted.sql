-- The actual_vs_fitted job restated in plain SQL; tests compare the Spark job with it.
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
),
fit_rows AS (
  SELECT *, upper(trim(country_name)) = 'DRENHOLT' AS small
  FROM history WHERE aod_avg IS NOT NULL AND ur_zone_corrected IS NOT NULL
),
bounds AS (
  SELECT cluster, small,
         quantile_cont(aod_avg, [0.01, 0.9999, 0.05, 0.95]) AS qx,
         quantile_cont(ur_zone_corrected, [0.01, 0.9999, 0.05, 0.95]) AS qy
  FROM fit_rows GROUP BY cluster, small
),
clipped AS (
  SELECT f.*,
         least(greatest(f.aod_avg, CASE WHEN f.small THEN b.qx[1] ELSE b.qx[3] END), CASE WHEN f.small THEN b.qx[2] ELSE b.qx[4] END) AS x,
         least(greatest(f.ur_zone_corrected, CASE WHEN f.small THEN b.qy[1] ELSE b.qy[3] END), CASE WHEN f.small THEN b.qy[2] ELSE b.qy[4] END) AS y
  FROM fit_rows AS f JOIN bounds AS b ON b.cluster = f.cluster AND b.small = f.small
),
lines AS (
  SELECT cluster, small,
         CASE WHEN var_pop(x) = 0 THEN avg(y) ELSE regr_intercept(y, x) END AS a,
         CASE WHEN var_pop(x) = 0 THEN 0.0 ELSE regr_slope(y, x) END AS b,
         avg(y) AS my, count(*) AS n_rows
  FROM clipped GROUP BY cluster, small
),
scored AS (
  SELECT c.*, l.a + l.b * c.x AS p, l.my FROM clipped AS c JOIN lines AS l ON l.cluster = c.cluster AND l.small = c.small
),
metrics AS (
  SELECT cluster, small,
         avg(abs(y - p)) AS mae,
         avg(abs(y - p) / greatest(abs(y), 2.220446049250313e-16)) AS mape,
         sum((y - p) * (y - p)) AS sse, sum((y - my) * (y - my)) AS sst,
         sqrt(avg((y - p) * (y - p))) AS rmse,
         100.0 * avg(CASE WHEN p >= y THEN 1.0 ELSE 0.0 END) AS over_pct,
         100.0 * avg(CASE WHEN p < y THEN 1.0 ELSE 0.0 END) AS under_pct
  FROM scored GROUP BY cluster, small
),
models AS (
  SELECT l.cluster,
         printf('UR_ZONE_CORRECTED = %.4f + %.4f * AOD_AVG', CAST(round(CAST(l.a AS DECIMAL(38, 12)), 4) AS DOUBLE), CAST(round(CAST(l.b AS DECIMAL(38, 12)), 4) AS DOUBLE)) AS equation,
         CAST(round(CAST(l.a AS DECIMAL(38, 12)), 4) AS DOUBLE) AS constant, CAST(round(CAST(l.b AS DECIMAL(38, 12)), 4) AS DOUBLE) AS coefficient, l.a, l.b, l.n_rows,
         m.mae, m.mape, CASE WHEN m.sst = 0 THEN CASE WHEN m.sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - m.sse / m.sst END AS r2,
         m.rmse, m.over_pct, m.under_pct
  FROM lines AS l JOIN metrics AS m ON m.cluster = l.cluster AND m.small = l.small
)
SELECT s.cluster, s.shift, avg(s.ur_zone_corrected) AS mean_actual, avg(s.p) AS mean_fitted, CAST(count(*) AS BIGINT) AS n_rows
FROM scored AS s GROUP BY s.cluster, s.shift
