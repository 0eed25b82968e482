"""Reference SQL for the reports on encounters, in DuckDB's dialect: plain joins of all rows with all."""

from __future__ import annotations

from tripline.plans.fleet_sql import _SEGMENTS, _VALID_AREAS, _with, AREA_VISITS, CURATE_FIXES

_DISTANCE = """2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians({b}.latitude - {a}.latitude) / 2), 2)
  + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * pow(sin(radians({b}.longitude - {a}.longitude) / 2), 2))))"""

DEVICE_MEETINGS = """
WITH f AS (
  SELECT DISTINCT lower(trim(device_id)) AS id, time // 1000 AS ts, latitude, longitude FROM gps_fixes
  WHERE device_id IS NOT NULL AND time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
contacts AS (
  SELECT a.id AS id_a, b.id AS id_b, greatest(a.ts, b.ts) AS t, """ + _DISTANCE.format(a="a", b="b") + """ AS d
  FROM f a JOIN f b ON a.ts BETWEEN b.ts - 60 AND b.ts + 60 AND a.id < b.id),
gaps AS (SELECT *, t - lag(t) OVER (PARTITION BY id_a, id_b ORDER BY t) AS gap FROM contacts WHERE d <= 200),
meetings AS (SELECT *, count(*) FILTER (gap >= 300) OVER (PARTITION BY id_a, id_b ORDER BY t) AS meeting FROM gaps)
SELECT id_a, id_b, min(t) AS start_ts, max(t) AS end_ts, min(d) AS min_distance_m FROM meetings GROUP BY id_a, id_b, meeting"""

# Box texts are judged before their numbers are read.
NEAREST_DEVICES = "WITH " + _VALID_AREAS.replace("AS (", "AS MATERIALIZED (", 1) + ", curated AS (" + CURATE_FIXES + """),
latest AS (
  SELECT device_id AS id, time, latitude, longitude FROM curated WHERE device_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY time DESC, longitude DESC, latitude DESC) = 1),
centres AS (
  SELECT area_id, (min_y + max_y) / 2 AS latitude, (min_x + max_x) / 2 AS longitude FROM valid_areas
  WHERE min_x <= max_x AND min_y <= max_y AND min_x >= -180 AND max_x <= 180 AND min_y >= -90 AND max_y <= 90),
pairs AS (SELECT c.area_id, l.id, l.time, """ + _DISTANCE.format(a="c", b="l") + """ AS distance_m FROM centres c CROSS JOIN latest l)
SELECT area_id, CAST(row_number() OVER (PARTITION BY area_id ORDER BY distance_m, id) AS INTEGER) AS rank, id, time, distance_m
FROM pairs QUALIFY rank <= 5"""

POSITIONS_AT_TIMES = "WITH curated AS (" + CURATE_FIXES + """),
steps AS (
  SELECT device_id AS id, time AS t, latitude AS y, longitude AS x, lead(time) OVER w AS t1, lead(latitude) OVER w AS y1, lead(longitude) OVER w AS x1
  FROM curated WHERE device_id IS NOT NULL WINDOW w AS (PARTITION BY device_id ORDER BY time, longitude, latitude)),
between_fixes AS (
  SELECT *, unnest(range(t - t % 60000 + 60000, t1, 60000)) AS g FROM steps WHERE t1 // 1000 - t // 1000 < 300)
SELECT id, t // 1000 AS ts, y AS latitude, x AS longitude FROM steps WHERE t % 60000 = 0 AND (t1 IS NULL OR t1 > t)
UNION ALL SELECT id, g // 1000, y + (y1 - y) * (g - t) / (t1 - t), x + (x1 - x) * (g - t) / (t1 - t) FROM between_fixes"""

AREA_PEAK_OCCUPANCY = "WITH visits AS (" + AREA_VISITS + """),
full_at AS (
  SELECT a.area_id, a.enter_ts AS ts, count(DISTINCT coalesce(b.id, chr(0) || 'null group')) AS n
  FROM (SELECT DISTINCT area_id, enter_ts FROM visits) a JOIN visits b ON a.area_id = b.area_id AND a.enter_ts BETWEEN b.enter_ts AND b.exit_ts
  GROUP BY ALL)
SELECT area_id, n AS peak_devices, ts AS peak_ts FROM full_at QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY n DESC, ts) = 1"""

TRAFFIC_SLOWDOWNS = """
WITH speeds AS (
  SELECT CAST(floor(longitude * 128) AS BIGINT) AS cell_x, CAST(floor(latitude * 128) AS BIGINT) AS cell_y,
         CAST(floor(time / 3600000) AS BIGINT) AS hour, lower(trim(device_id)) AS device, speed_kmh
  FROM gps_fixes
  WHERE time IS NOT NULL AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND speed_kmh >= 0 AND NOT isnan(speed_kmh)),
usual AS (SELECT cell_x, cell_y, median(speed_kmh) AS usual_kmh FROM speeds GROUP BY ALL)
SELECT cell_x, cell_y, hour, count(DISTINCT device) AS n_devices, avg(speed_kmh) AS mean_kmh, any_value(usual_kmh) AS usual_kmh
FROM speeds JOIN usual USING (cell_x, cell_y) GROUP BY cell_x, cell_y, hour
HAVING n_devices >= 2 AND mean_kmh < 0.5 * any_value(usual_kmh)"""

REPAIR_FIXES = """
WITH centres AS (
  SELECT lower(trim(device_id)) AS device, median(latitude) AS cy, median(longitude) AS cx FROM gps_fixes
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY 1),
timed AS (
  SELECT *, epoch_us(received_at)::HUGEINT AS us, [time::HUGEINT, time::HUGEINT * 1000, time // 1000, time // 1000000] AS options FROM gps_fixes),
judged AS (
  SELECT *, [o FOR o IN options IF abs(o * 1000 - us) <= 365 * 86400000000::HUGEINT] AS fitting,
         coalesce(longitude BETWEEN -90 AND 90 AND latitude BETWEEN -180 AND 180
                  AND sqrt(pow(longitude - cy, 2) + pow(latitude - cx, 2)) < sqrt(pow(latitude - cy, 2) + pow(longitude - cx, 2)), false) AS axes_swapped
  FROM timed LEFT JOIN centres ON lower(trim(device_id)) IS NOT DISTINCT FROM device)
SELECT device_id, CASE WHEN len(fitting) > 0 THEN fitting[1]::BIGINT ELSE time END AS time,
       CASE WHEN axes_swapped THEN longitude ELSE latitude END AS latitude, CASE WHEN axes_swapped THEN latitude ELSE longitude END AS longitude,
       received_at, coalesce(len(fitting) > 0 AND fitting[1] <> time, false) AS time_repaired, axes_swapped
FROM judged"""

SHAREABLE_TRIPS = _with(_SEGMENTS, """,
pts AS (
  SELECT id, segment, i, p."timestamp" AS ts, p.latitude AS lat, p.longitude AS lon,
         floor(p.longitude::DOUBLE * 128) AS cx, floor(p.latitude::DOUBLE * 128) AS cy
  FROM (SELECT id, segment, unnest(points) AS p, unnest(range(len(points))) AS i FROM segs WHERE n_points >= 2 AND NOT is_last) t),
open_cells AS (SELECT cx, cy FROM pts GROUP BY ALL HAVING count(DISTINCT lower(trim(id))) >= 3),
runs AS (SELECT *, i - row_number() OVER (PARTITION BY id, segment ORDER BY i) AS run FROM pts SEMI JOIN open_cells USING (cx, cy)),
stretches AS (SELECT *, min(ts) OVER (PARTITION BY id, segment, run) AS t0 FROM runs)
SELECT t0 // 3600 AS start_hour, list(struct_pack(latitude := lat, longitude := lon, offset_s := ts - t0) ORDER BY i) AS points
FROM stretches GROUP BY id, segment, run, t0 HAVING count(*) > 1""".replace("pts", "trip_pts"),
                        src="(SELECT * FROM gps_fixes WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90)")

SILENCES = """
WITH signs AS (SELECT DISTINCT lower(trim(device_id)) AS device_id, received_at FROM gps_fixes WHERE device_id IS NOT NULL),
spans AS (SELECT device_id, received_at AS last_received_at, lead(received_at) OVER (PARTITION BY device_id ORDER BY received_at) AS resumed_at FROM signs)
SELECT * FROM spans
WHERE epoch_us(coalesce(resumed_at, (SELECT max(received_at) FROM gps_fixes))) - epoch_us(last_received_at) >= 12 * 3600 * 1000000::BIGINT"""
