-- The cluster_candidate_scores job restated in plain SQL; tests compare the Spark job with it.
WITH active AS (
  SELECT * FROM roster WHERE agency IN ('Tarvo Co_FL', 'Zephyrine_FL') AND rider_id > 0 AND market = 'Port Sarvel'
),
picked AS (
  SELECT rider_id, first_pref, second_pref,
         row_number() OVER (PARTITION BY rider_id ORDER BY first_pref ASC NULLS LAST, second_pref ASC NULLS LAST) AS rn
  FROM active
),
regions AS (
  SELECT rider_id,
         nullif(regexp_extract(first_pref, '^\s*(\S+)', 1), '') AS first_region,
         nullif(regexp_extract(second_pref, '^\s*(\S+)', 1), '') AS second_region
  FROM picked WHERE rn = 1
),
region_lists AS (
  SELECT region, list_sort(list(DISTINCT zone_code)) AS zones FROM zone_regions GROUP BY region
),
prefs AS (
  SELECT r.rider_id, r.first_region, r.second_region, f.zones AS first_zones, s.zones AS second_zones,
         CASE WHEN f.zones IS NULL AND s.zones IS NULL THEN NULL
              ELSE list_concat(coalesce(f.zones, []::VARCHAR[]), coalesce(s.zones, []::VARCHAR[])) END AS preference_zones
  FROM regions AS r
  LEFT JOIN region_lists AS f ON f.region = r.first_region
  LEFT JOIN region_lists AS s ON s.region = r.second_region
),
market_zones AS (SELECT DISTINCT zone_code FROM topology WHERE market = 'Port Sarvel'),
pref_scores AS (
  SELECT p.rider_id, z.zone_code,
         CAST(CASE WHEN p.first_zones IS NULL OR p.second_zones IS NULL THEN 1
                   WHEN coalesce(list_position(p.preference_zones, z.zone_code), 0) > 0
                     THEN 101 - list_position(p.preference_zones, z.zone_code)
                   ELSE -1000 END AS INTEGER) AS score
  FROM prefs AS p CROSS JOIN market_zones AS z
),
shifts AS (
  SELECT rider_id, zone_code, starts_at, slot_id, hod, dow FROM past_shifts
  WHERE city_name = 'Port Sarvel' AND rider_id IN (SELECT rider_id FROM prefs)
  UNION ALL
  SELECT rider_id, 'virtual_zone', CAST(NULL AS TIMESTAMP), CAST(0 AS BIGINT), CAST(0 AS INTEGER), CAST(NULL AS INTEGER)
  FROM prefs WHERE rider_id NOT IN (SELECT rider_id FROM past_shifts WHERE city_name = 'Port Sarvel')
),
worked AS (
  SELECT rider_id, zone_code, count(*) AS shift_rows FROM shifts WHERE hod IS NOT NULL GROUP BY 1, 2
),
zones AS (SELECT cluster, cluster_pos, zone_code, zone_pos FROM topology WHERE market = 'Port Sarvel'),
cluster_worked AS (
  SELECT w.rider_id, z.cluster, sum(w.shift_rows) AS shift_rows FROM worked AS w JOIN zones AS z ON z.zone_code = w.zone_code GROUP BY 1, 2
)
SELECT s.rider_id, z.cluster, z.cluster_pos, s.score AS pref_score, CAST(coalesce(c.shift_rows, 0) AS BIGINT) AS shift_rows,
       CAST(s.score + coalesce(c.shift_rows, 0) AS BIGINT) AS score
FROM pref_scores AS s JOIN zones AS z ON z.zone_code = s.zone_code AND z.zone_pos = 0
LEFT JOIN cluster_worked AS c ON c.rider_id = s.rider_id AND c.cluster = z.cluster
