-- The current_schedule_preference_audit job restated in plain SQL; tests compare the Spark job with it.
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
counts AS (
  SELECT rider_id, zone_code, count(*) AS n FROM past_shifts
  WHERE city_name = 'Port Sarvel' AND rider_id IN (SELECT rider_id FROM prefs) GROUP BY 1, 2
),
main_zone AS (
  SELECT rider_id, zone_code FROM (
    SELECT *, row_number() OVER (PARTITION BY rider_id ORDER BY n DESC, zone_code ASC) AS rn FROM counts
  ) WHERE rn = 1
),
zone_region AS (SELECT DISTINCT zone_code, region FROM zone_regions)
SELECT m.rider_id, m.zone_code, zr.region, p.first_region, p.second_region,
       NOT coalesce(zr.region = p.first_region, false) AND NOT coalesce(zr.region = p.second_region, false) AS flagged
FROM main_zone AS m JOIN prefs AS p ON p.rider_id = m.rider_id LEFT JOIN zone_region AS zr ON zr.zone_code = m.zone_code
