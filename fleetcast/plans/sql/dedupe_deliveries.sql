-- The dedupe_deliveries job restated in plain SQL; tests compare the Spark job with it.
SELECT DISTINCT * FROM deliveries
