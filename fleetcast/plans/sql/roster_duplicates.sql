-- The roster_duplicates job restated in plain SQL; tests compare the Spark job with it.
SELECT rider_id, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (rider_id, agency, first_pref, second_pref, market)) AS BIGINT) AS distinct_rows,
       CAST(count(DISTINCT market) AS BIGINT) AS markets
FROM roster GROUP BY rider_id HAVING count(*) > 1
