-- The oot_set job restated in plain SQL; tests compare the Spark job with it.
WITH daily AS (
WITH o AS (
  SELECT order_id, upper(trim(city_name)) AS city, zone_code,
         CAST(created_at AS DATE) AS order_dt,
         CAST(date_trunc('month', created_at) AS DATE) AS order_month,
         CAST(hour(coalesce(target_ready_at, delivered_at, created_at)) AS INTEGER) AS delivered_hour_of_day,
         strftime(created_at, '%a') AS week_of_day,
         date_diff('minute', acknowledged_at, confirmed_at) AS rider_to_restaurant_mins,
         date_diff('minute', submitted_at, target_ready_at) AS fpt,
         date_diff('minute', received_at, delivered_at) AS resto_customer_mins,
         aod, eod, wait_at_customer, lateness, temperature, erat,
         CASE WHEN lateness >= 5 THEN 1 ELSE 0 END AS late_by_5_mins,
         CASE WHEN lateness >= 10 THEN 1 ELSE 0 END AS late_by_10_mins
  FROM (SELECT DISTINCT * FROM deliveries) AS d
  WHERE status = 'DELIVERED' AND order_type <> 'REDELIVERY'
    AND fulfillment_type = 'own_fleet' AND order_fulfillment = 'fleet_rider'
    AND zone_code IS NOT NULL AND city_name IS NOT NULL
    AND order_date BETWEEN DATE '2024-03-01' AND DATE '2024-06-01'
    AND CAST(prep_for AS DATE) BETWEEN DATE '2024-03-01' AND DATE '2024-06-01'
),
zm AS (
  SELECT DISTINCT city, zone_code, order_month FROM o
  WHERE order_month BETWEEN DATE '2024-06-01' AND DATE '2024-06-01'
), s AS (SELECT * FROM zm)
SELECT s.city, s.zone_code, s.order_month,
  (SELECT sum(late_by_10_mins) / nullif(count(DISTINCT order_id), 0) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.order_dt BETWEEN s.order_month - 3 AND s.order_month - 1) AS late_by_10_mins_perc_last_3_dys,
  (SELECT avg(erat) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.order_dt BETWEEN s.order_month - 5 AND s.order_month - 1) AS avg_erat_last_5_dys,
  (SELECT sum(late_by_5_mins) / nullif(count(DISTINCT order_id), 0) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.order_dt BETWEEN s.order_month - 14 AND s.order_month - 1) AS late_by_5_mins_perc_last_14_dys,
  (SELECT avg(fpt) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.order_dt BETWEEN s.order_month - 21 AND s.order_month - 1) AS avg_fpt_last_21_dys,
  (SELECT quantile_cont(rider_to_restaurant_mins, 0.1) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.order_dt BETWEEN s.order_month - 30 AND s.order_month - 1) AS p10_rider_to_restaurant_mins_last_30_dys,
  (SELECT quantile_cont(resto_customer_mins, 0.5) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.order_dt BETWEEN s.order_month - 90 AND s.order_month - 1) AS p50_resto_customer_mins_last_90_dys,
  (SELECT avg(wait_at_customer) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.order_dt BETWEEN s.order_month - 90 AND s.order_month - 1) AS avg_wait_at_customer_last_90_dys,
  (SELECT avg(rider_to_restaurant_mins) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.order_dt BETWEEN s.order_month - 90 AND s.order_month - 1) AS avg_rider_to_restaurant_mins_last_90_dys,
  (SELECT avg(temperature) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.order_dt BETWEEN s.order_month - 90 AND s.order_month - 1) AS avg_temperature_last_90_dys
FROM s
),
hourly AS (
WITH o AS (
  SELECT order_id, upper(trim(city_name)) AS city, zone_code,
         CAST(created_at AS DATE) AS order_dt,
         CAST(date_trunc('month', created_at) AS DATE) AS order_month,
         CAST(hour(coalesce(target_ready_at, delivered_at, created_at)) AS INTEGER) AS delivered_hour_of_day,
         strftime(created_at, '%a') AS week_of_day,
         date_diff('minute', acknowledged_at, confirmed_at) AS rider_to_restaurant_mins,
         date_diff('minute', submitted_at, target_ready_at) AS fpt,
         date_diff('minute', received_at, delivered_at) AS resto_customer_mins,
         aod, eod, wait_at_customer, lateness, temperature, erat,
         CASE WHEN lateness >= 5 THEN 1 ELSE 0 END AS late_by_5_mins,
         CASE WHEN lateness >= 10 THEN 1 ELSE 0 END AS late_by_10_mins
  FROM (SELECT DISTINCT * FROM deliveries) AS d
  WHERE status = 'DELIVERED' AND order_type <> 'REDELIVERY'
    AND fulfillment_type = 'own_fleet' AND order_fulfillment = 'fleet_rider'
    AND zone_code IS NOT NULL AND city_name IS NOT NULL
    AND order_date BETWEEN DATE '2023-12-01' AND DATE '2024-06-01'
    AND CAST(prep_for AS DATE) BETWEEN DATE '2023-12-01' AND DATE '2024-06-01'
),
zm AS (
  SELECT DISTINCT city, zone_code, order_month FROM o
  WHERE order_month BETWEEN DATE '2024-06-01' AND DATE '2024-06-01'
), s AS (SELECT zm.*, h.delivered_hour_of_day FROM zm CROSS JOIN (SELECT DISTINCT delivered_hour_of_day FROM o) AS h)
SELECT s.city, s.zone_code, s.order_month, s.delivered_hour_of_day,
  (SELECT avg(wait_at_customer) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.order_dt BETWEEN s.order_month - 3 AND s.order_month - 1) AS avg_wait_at_customer_last_3_dys_same_hr,
  (SELECT avg(temperature) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.order_dt BETWEEN s.order_month - 5 AND s.order_month - 1) AS avg_temperature_last_5_dys_same_hr,
  (SELECT quantile_cont(aod, 0.5) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.order_dt BETWEEN s.order_month - 14 AND s.order_month - 1) AS p50_aod_last_14_dys_same_hr,
  (SELECT avg(erat) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.order_dt BETWEEN s.order_month - 14 AND s.order_month - 1) AS avg_erat_last_14_dys_same_hr,
  (SELECT quantile_cont(resto_customer_mins, 0.7) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.order_dt BETWEEN s.order_month - 14 AND s.order_month - 1) AS p70_resto_customer_mins_last_14_dys_same_hr,
  (SELECT avg(temperature) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.order_dt BETWEEN s.order_month - 14 AND s.order_month - 1) AS avg_temperature_last_14_dys_same_hr,
  (SELECT avg(erat) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.order_dt BETWEEN s.order_month - 21 AND s.order_month - 1) AS avg_erat_last_21_dys_same_hr,
  (SELECT avg(erat) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.order_dt BETWEEN s.order_month - 90 AND s.order_month - 1) AS avg_erat_last_90_dys_same_hr,
  (SELECT quantile_cont(rider_to_restaurant_mins, 0.7) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.order_dt BETWEEN s.order_month - 90 AND s.order_month - 1) AS p70_rider_to_restaurant_mins_last_90_dys_same_hr,
  (SELECT quantile_cont(aod, 0.9) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.order_dt BETWEEN s.order_month - 180 AND s.order_month - 1) AS p90_aod_last_180_dys_same_hr
FROM s
),
weekday AS (
WITH o AS (
  SELECT order_id, upper(trim(city_name)) AS city, zone_code,
         CAST(created_at AS DATE) AS order_dt,
         CAST(date_trunc('month', created_at) AS DATE) AS order_month,
         CAST(hour(coalesce(target_ready_at, delivered_at, created_at)) AS INTEGER) AS delivered_hour_of_day,
         strftime(created_at, '%a') AS week_of_day,
         date_diff('minute', acknowledged_at, confirmed_at) AS rider_to_restaurant_mins,
         date_diff('minute', submitted_at, target_ready_at) AS fpt,
         date_diff('minute', received_at, delivered_at) AS resto_customer_mins,
         aod, eod, wait_at_customer, lateness, temperature, erat,
         CASE WHEN lateness >= 5 THEN 1 ELSE 0 END AS late_by_5_mins,
         CASE WHEN lateness >= 10 THEN 1 ELSE 0 END AS late_by_10_mins
  FROM (SELECT DISTINCT * FROM deliveries) AS d
  WHERE status = 'DELIVERED' AND order_type <> 'REDELIVERY'
    AND fulfillment_type = 'own_fleet' AND order_fulfillment = 'fleet_rider'
    AND zone_code IS NOT NULL AND city_name IS NOT NULL
    AND order_date BETWEEN DATE '2023-12-01' AND DATE '2024-06-01'
    AND CAST(prep_for AS DATE) BETWEEN DATE '2023-12-01' AND DATE '2024-06-01'
),
zm AS (
  SELECT DISTINCT city, zone_code, order_month FROM o
  WHERE order_month BETWEEN DATE '2024-06-01' AND DATE '2024-06-01'
), s AS (SELECT zm.*, h.delivered_hour_of_day, h.week_of_day FROM zm CROSS JOIN (SELECT DISTINCT delivered_hour_of_day, week_of_day FROM o) AS h)
SELECT s.city, s.zone_code, s.order_month, s.delivered_hour_of_day, s.week_of_day,
  (SELECT quantile_cont(fpt, 0.1) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.week_of_day = s.week_of_day AND o.order_dt BETWEEN s.order_month - 5 AND s.order_month - 1) AS p10_fpt_last_5_dys_same_hr_wod,
  (SELECT quantile_cont(rider_to_restaurant_mins, 0.1) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.week_of_day = s.week_of_day AND o.order_dt BETWEEN s.order_month - 14 AND s.order_month - 1) AS p10_rider_to_restaurant_mins_last_14_dys_same_hr_wod,
  (SELECT quantile_cont(erat, 0.1) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.week_of_day = s.week_of_day AND o.order_dt BETWEEN s.order_month - 90 AND s.order_month - 1) AS p10_erat_last_90_dys_same_hr_wod,
  (SELECT quantile_cont(resto_customer_mins, 0.7) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.week_of_day = s.week_of_day AND o.order_dt BETWEEN s.order_month - 90 AND s.order_month - 1) AS p70_resto_customer_mins_last_90_dys_same_hr_wod,
  (SELECT quantile_cont(eod, 0.5) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.week_of_day = s.week_of_day AND o.order_dt BETWEEN s.order_month - 180 AND s.order_month - 1) AS p50_eod_last_180_dys_same_hr_wod,
  (SELECT quantile_cont(rider_to_restaurant_mins, 0.2) FROM o WHERE o.city = s.city AND o.zone_code = s.zone_code AND o.delivered_hour_of_day = s.delivered_hour_of_day AND o.week_of_day = s.week_of_day AND o.order_dt BETWEEN s.order_month - 180 AND s.order_month - 1) AS p20_rider_to_restaurant_mins_last_180_dys_same_hr_wod
FROM s
),
slots AS (
  SELECT zone_code, upper(trim(city_name)) AS city, 
         CAST(hour(period_start) AS INTEGER) AS hour_of_day, strftime(period_start, '%a') AS week_of_day,
         CAST(round(CAST(coalesce(sum(ret_mins_sum), 0) / nullif(sum(ret_mins_cnt), 0) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS ret_avg
  FROM (SELECT DISTINCT * FROM zone_hourly WHERE CAST(period_start AS DATE) BETWEEN DATE '2024-06-01' AND DATE '2024-06-30' AND is_within_zone_hours AND cnt_erat > 0)
  GROUP BY ALL
)
SELECT s.zone_code, s.city, s.hour_of_day, s.week_of_day, s.ret_avg,
  h.p50_aod_last_14_dys_same_hr,
  d.avg_fpt_last_21_dys,
  h.p70_rider_to_restaurant_mins_last_90_dys_same_hr,
  h.avg_erat_last_14_dys_same_hr,
  h.avg_erat_last_90_dys_same_hr,
  w.p50_eod_last_180_dys_same_hr_wod,
  h.avg_wait_at_customer_last_3_dys_same_hr,
  d.avg_erat_last_5_dys,
  d.p50_resto_customer_mins_last_90_dys,
  h.p90_aod_last_180_dys_same_hr,
  d.avg_wait_at_customer_last_90_dys,
  h.avg_erat_last_21_dys_same_hr,
  d.p10_rider_to_restaurant_mins_last_30_dys,
  d.late_by_5_mins_perc_last_14_dys,
  h.p70_resto_customer_mins_last_14_dys_same_hr,
  w.p10_rider_to_restaurant_mins_last_14_dys_same_hr_wod,
  w.p10_erat_last_90_dys_same_hr_wod,
  d.late_by_10_mins_perc_last_3_dys,
  d.avg_rider_to_restaurant_mins_last_90_dys,
  w.p70_resto_customer_mins_last_90_dys_same_hr_wod,
  w.p20_rider_to_restaurant_mins_last_180_dys_same_hr_wod,
  d.avg_temperature_last_90_dys,
  h.avg_temperature_last_14_dys_same_hr,
  h.avg_temperature_last_5_dys_same_hr,
  w.p10_fpt_last_5_dys_same_hr_wod
FROM slots AS s
LEFT JOIN daily AS d ON d.city = s.city AND d.zone_code = s.zone_code
LEFT JOIN hourly AS h ON h.city = s.city AND h.zone_code = s.zone_code AND h.delivered_hour_of_day = s.hour_of_day
LEFT JOIN weekday AS w ON w.city = s.city AND w.zone_code = s.zone_code AND w.delivered_hour_of_day = s.hour_of_day AND w.week_of_day = s.week_of_day
