-- The zone_hourly_control_totals job restated in plain SQL; tests compare the Spark job with it.
WITH stored AS (
  SELECT CAST(date_trunc('month', period_start) AS DATE) AS month, count(*) AS row_count,
         count(DISTINCT (zone_id, period_start)) AS key_count
  FROM zone_hourly GROUP BY 1
),
sums AS (
  SELECT CAST(date_trunc('month', period_start) AS DATE) AS month,
         CAST(coalesce(sum(orders_delivered), 0) AS BIGINT) AS orders_delivered,
         CAST(coalesce(sum(ret_mins_cnt), 0) AS BIGINT) AS ret_mins_cnt,
         CAST(coalesce(sum(aod_mins_cnt), 0) AS BIGINT) AS aod_mins_cnt,
         coalesce(sum(ret_mins_sum), 0.0) AS ret_mins_sum,
         coalesce(sum(v_hat), 0.0) AS v_hat,
         coalesce(sum(r_star), 0.0) AS r_star
  FROM (SELECT DISTINCT * FROM zone_hourly) GROUP BY 1
)
SELECT s.month, CAST(s.row_count AS BIGINT) AS row_count, CAST(s.key_count AS BIGINT) AS key_count,
       t.orders_delivered, t.ret_mins_cnt, t.aod_mins_cnt, t.ret_mins_sum, t.v_hat, t.r_star
FROM stored AS s JOIN sums AS t ON t.month = s.month
