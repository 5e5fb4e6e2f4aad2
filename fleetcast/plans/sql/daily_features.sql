-- Trailing-window features written as one correlated range query per window.
-- Placeholders: $read_start, $read_end (eligible order and prep dates),
-- $first_anchor, $last_anchor (spine months kept).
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
    AND order_date BETWEEN DATE '$read_start' AND DATE '$read_end'
    AND CAST(prep_for AS DATE) BETWEEN DATE '$read_start' AND DATE '$read_end'
),
zm AS (
  SELECT DISTINCT city, zone_code, order_month FROM o
  WHERE order_month BETWEEN DATE '$first_anchor' AND DATE '$last_anchor'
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
