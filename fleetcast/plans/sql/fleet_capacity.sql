-- The fleet_capacity job restated in plain SQL; tests compare the Spark job with it.
SELECT market, CAST(count(DISTINCT rider_id) AS BIGINT) AS riders,
       CAST(count(DISTINCT rider_id) * 47.04 AS DECIMAL(18, 2)) AS total_hours
FROM roster WHERE agency IN ('Tarvo Co_FL', 'Zephyrine_FL') AND rider_id > 0 GROUP BY market
