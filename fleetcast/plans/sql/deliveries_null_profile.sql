-- The deliveries_null_profile job restated in plain SQL; tests compare the Spark job with it.
WITH counts AS (
  SELECT count(*) AS n_rows,
         count(*) - count(order_id) AS order_id,
         count(*) - count(zone_code) AS zone_code,
         count(*) - count(city_name) AS city_name,
         count(*) - count(country_name) AS country_name,
         count(*) - count(cluster_name) AS cluster_name,
         count(*) - count(status) AS status,
         count(*) - count(order_type) AS order_type,
         count(*) - count(fulfillment_type) AS fulfillment_type,
         count(*) - count(order_fulfillment) AS order_fulfillment,
         count(*) - count(order_date) AS order_date,
         count(*) - count(created_at) AS created_at,
         count(*) - count(prep_for) AS prep_for,
         count(*) - count(acknowledged_at) AS acknowledged_at,
         count(*) - count(confirmed_at) AS confirmed_at,
         count(*) - count(submitted_at) AS submitted_at,
         count(*) - count(target_ready_at) AS target_ready_at,
         count(*) - count(received_at) AS received_at,
         count(*) - count(delivered_at) AS delivered_at,
         count(*) - count(aod) AS aod,
         count(*) - count(eod) AS eod,
         count(*) - count(wait_at_customer) AS wait_at_customer,
         count(*) - count(lateness) AS lateness,
         count(*) - count(temperature) AS temperature,
         count(*) - count(erat) AS erat
  FROM deliveries
),
long AS (UNPIVOT (SELECT * EXCLUDE (n_rows) FROM counts) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
SELECT column_name, CAST(null_count AS BIGINT) AS null_count,
       100.0 * null_count / (SELECT n_rows FROM counts) AS null_pct,
       CAST(row_number() OVER (ORDER BY 100.0 * null_count / (SELECT n_rows FROM counts) DESC, column_name ASC) AS INTEGER) AS null_rank
FROM long
