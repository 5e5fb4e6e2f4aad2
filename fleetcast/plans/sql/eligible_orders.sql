-- The eligible_orders job restated in plain SQL; tests compare the Spark job with it.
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
    AND order_date BETWEEN DATE '2023-08-01' AND DATE '2024-05-01'
    AND CAST(prep_for AS DATE) BETWEEN DATE '2023-08-01' AND DATE '2024-05-01'
)
SELECT order_id, city, zone_code, order_dt, order_month, delivered_hour_of_day, week_of_day, rider_to_restaurant_mins, fpt, resto_customer_mins, aod, eod, wait_at_customer, lateness, late_by_5_mins, late_by_10_mins, temperature, erat FROM o
