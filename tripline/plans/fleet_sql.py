"""Reference SQL for the fleet reports, in DuckDB's dialect.

Each constant states, as one brute-force statement over the tables
``gps_fixes``, ``areas``, ``devices`` and ``feed_lines``, what the report
of the same name returns.  Tests run them in DuckDB and compare.  They use
plain per-device windows with no skew handling, which is exactly why they
make a good independent check of the distributed plans.
"""

from __future__ import annotations

# Usable fixes as points, with the doubles that order ties.
_POINTS = """
pts AS (
  SELECT device_id AS id, time AS time_ms, time // 1000 AS ts,
         CAST(latitude AS FLOAT) AS lat_f, CAST(longitude AS FLOAT) AS lon_f,
         longitude AS lon_d, latitude AS lat_d
  FROM {src}
  WHERE time IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    AND NOT isnan(latitude) AND NOT isnan(longitude)
)"""

# Per-device order, gaps and segment numbers at a 300 s threshold.
_SEQUENCED = _POINTS + """,
ordered AS (
  SELECT *, row_number() OVER w AS seq, ts - lag(ts) OVER w AS gap_s,
         lead(ts) OVER w - ts AS next_gap_s
  FROM pts WINDOW w AS (PARTITION BY id ORDER BY time_ms, lon_d, lat_d)
),
seqd AS (
  SELECT *, sum(CASE WHEN gap_s >= {gap} THEN 1 ELSE 0 END)
              OVER (PARTITION BY id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS segment
  FROM ordered
)"""

# Every segment with its points and the device's last-segment flag.
_SEGMENTS = _SEQUENCED + """,
segs0 AS (
  SELECT id, segment, count(*) AS n_points, min(ts) AS start_ts, max(ts) AS end_ts,
         min(lat_f) AS min_lat, max(lat_f) AS max_lat, min(lon_f) AS min_lon, max(lon_f) AS max_lon,
         list(struct_pack(id := id, latitude := lat_f, longitude := lon_f, "timestamp" := ts)
              ORDER BY seq) AS points
  FROM seqd GROUP BY id, segment
),
segs AS (
  SELECT *, segment = max(segment) OVER (PARTITION BY id) AS is_last FROM segs0
)"""

_FIXES = "gps_fixes"
_IN_BOX = "(SELECT * FROM gps_fixes WHERE longitude BETWEEN 9.19 AND 12.5 AND latitude BETWEEN 41.9 AND 45.46)"


def _with(cte: str, body: str, src: str = _FIXES, gap: int = 300) -> str:
    return "WITH " + cte.replace("{src}", src).replace("{gap}", str(gap)) + "\n" + body


_NUMBER = r"-?[0-9]+(\.[0-9]*)?"
_BOX_REGEX = ",".join([_NUMBER] * 4)

_VALID_AREAS = (
    "valid_areas AS (\n"
    "  SELECT area_id, name, CAST(string_split(bbox, ',')[1] AS DOUBLE) AS min_x,\n"
    "         CAST(string_split(bbox, ',')[2] AS DOUBLE) AS min_y,\n"
    "         CAST(string_split(bbox, ',')[3] AS DOUBLE) AS max_x,\n"
    "         CAST(string_split(bbox, ',')[4] AS DOUBLE) AS max_y\n"
    f"  FROM areas WHERE coalesce(regexp_full_match(bbox, '{_BOX_REGEX}'), false)\n"
    ")"
)

_PAIRS = _VALID_AREAS + """,
pairs AS (
  SELECT a.area_id, f.device_id, f.time, f.latitude, f.longitude
  FROM gps_fixes f JOIN valid_areas a
    ON f.longitude >= a.min_x AND f.longitude <= a.max_x
   AND f.latitude >= a.min_y AND f.latitude <= a.max_y
)"""

BBOX_CONTAINS = """
SELECT device_id, time, latitude, longitude,
       coalesce(longitude >= 9.19 AND longitude <= 12.5 AND latitude >= 41.9 AND latitude <= 45.46, false)
         AS inside
FROM gps_fixes"""

BBOX_FILTER = "SELECT * FROM " + _IN_BOX + " t"

WGS84_FILTER = """
SELECT * FROM gps_fixes WHERE longitude >= -180 AND longitude <= 180 AND latitude >= -90 AND latitude <= 90"""

PROJECT_FIXES = "SELECT device_id, time, longitude, latitude FROM gps_fixes"

TO_POINTS = _with(_POINTS, "SELECT id, lat_f AS latitude, lon_f AS longitude, ts AS \"timestamp\", time_ms FROM pts")

EPOCH_SECONDS = "SELECT device_id, time, time // 1000 AS seconds FROM gps_fixes"

NARROW_COORDS = """
SELECT device_id, latitude, longitude, CAST(latitude AS FLOAT) AS latitude_f,
       CAST(longitude AS FLOAT) AS longitude_f FROM gps_fixes"""

VALIDATE_BBOXES = (
    f"SELECT area_id, bbox, coalesce(regexp_full_match(bbox, '{_BOX_REGEX}'), false) AS is_valid FROM areas"
)

PARSE_BBOXES = f"""
SELECT area_id,
       CASE WHEN v THEN CAST(p[1] AS DOUBLE) END AS min_x, CASE WHEN v THEN CAST(p[2] AS DOUBLE) END AS min_y,
       CASE WHEN v THEN CAST(p[3] AS DOUBLE) END AS max_x, CASE WHEN v THEN CAST(p[4] AS DOUBLE) END AS max_y
FROM (SELECT area_id, string_split(bbox, ',') AS p,
             coalesce(regexp_full_match(bbox, '{_BOX_REGEX}'), false) AS v FROM areas) t"""

AREA_BOX_QUARANTINE = (
    f"SELECT area_id, name, bbox FROM areas WHERE NOT coalesce(regexp_full_match(bbox, '{_BOX_REGEX}'), false)"
)

FIX_AREA_PAIRS = "WITH " + _PAIRS + "\nSELECT * FROM pairs"

AREA_FIX_COUNTS = "WITH " + _PAIRS + """
SELECT a.area_id, a.name, count(p.area_id) AS n_fixes, count(DISTINCT p.device_id) AS n_devices
FROM valid_areas a LEFT JOIN pairs p ON a.area_id = p.area_id GROUP BY a.area_id, a.name"""

ORDER_BY_TIME = _with(_SEQUENCED, """
SELECT id, seq, time_ms, ts AS "timestamp", lat_f AS latitude, lon_f AS longitude FROM seqd""")

TIME_GAPS = _with(_SEQUENCED, 'SELECT id, seq, ts AS "timestamp", gap_s FROM seqd')

SPLIT_ON_GAPS = _with(_SEQUENCED, 'SELECT id, seq, ts AS "timestamp", gap_s, segment FROM seqd')

GROUP_BY_DEVICE = _with(_POINTS, """
SELECT id, list(struct_pack(id := id, latitude := lat_f, longitude := lon_f, "timestamp" := ts)
                ORDER BY time_ms, lon_d, lat_d) AS points, count(*) AS n_points
FROM pts GROUP BY id""")

COLLECT_SEGMENTS = _with(_SEGMENTS, "SELECT id, segment, points, n_points, is_last FROM segs")

DROP_SHORT_SEGMENTS = _with(_SEGMENTS, "SELECT id, segment, points, n_points, is_last FROM segs WHERE n_points >= 2")

DROP_LAST_SEGMENT = _with(_SEGMENTS, "SELECT id, segment, points, n_points, is_last FROM segs WHERE NOT is_last")

BUILD_TRAJECTORIES = _with(_SEGMENTS, "SELECT id, points FROM segs WHERE n_points >= 2 AND NOT is_last")

BUILD_TRAJECTORIES_KEEP_LAST = _with(_SEGMENTS, "SELECT id, points FROM segs WHERE n_points >= 2")

TRAJECTORIES_IN_BOX = _with(_SEGMENTS, "SELECT id, points FROM segs WHERE n_points >= 2 AND NOT is_last",
                            src=_IN_BOX)

TRAJECTORY_POINTS_FLAT = _with(_SEGMENTS, """
SELECT id, start_ts, CAST(pos - 1 AS INTEGER) AS pos, p."timestamp" AS "timestamp",
       CAST(p.latitude AS DOUBLE) AS latitude, CAST(p.longitude AS DOUBLE) AS longitude
FROM (SELECT id, start_ts, unnest(points) AS p, unnest(range(1, len(points) + 1)) AS pos
      FROM segs WHERE n_points >= 2 AND NOT is_last) t""", src=_IN_BOX)

NARROWED_POINTS_OUTSIDE_BOX = "SELECT id, start_ts, pos, latitude, longitude FROM (" + TRAJECTORY_POINTS_FLAT + """
) f WHERE NOT (longitude >= 9.19 AND longitude <= 12.5 AND latitude >= 41.9 AND latitude <= 45.46)"""

TRAJECTORY_SUMMARY = _with(_SEGMENTS, """
SELECT id, start_ts, end_ts, end_ts - start_ts AS duration_s, n_points,
       CAST(min_lat AS DOUBLE) AS min_lat, CAST(max_lat AS DOUBLE) AS max_lat,
       CAST(min_lon AS DOUBLE) AS min_lon, CAST(max_lon AS DOUBLE) AS max_lon
FROM segs WHERE n_points >= 2 AND NOT is_last""")

SEGMENT_SUMMARY = _with(_SEGMENTS, """
SELECT id, segment, start_ts, end_ts, n_points, is_last, n_points >= 2 AND NOT is_last AS emitted FROM segs""")

LOST_LAST_SEGMENTS = _with(_SEGMENTS, "SELECT id, start_ts, end_ts, n_points FROM segs WHERE is_last AND n_points >= 2")

DEVICE_TRAJECTORY_COUNTS = _with(_SEGMENTS, """
SELECT id, sum(n_points) AS n_fixes, count(*) AS n_segments,
       count(*) FILTER (WHERE n_points >= 2 AND NOT is_last) AS n_trajectories,
       coalesce(sum(n_points) FILTER (WHERE n_points >= 2 AND NOT is_last), 0) AS n_trajectory_points,
       bool_or(is_last AND n_points >= 2) AS lost_last
FROM segs GROUP BY id""")

DAILY_TRAJECTORY_COUNTS = _with(_SEGMENTS, """
SELECT CAST(to_timestamp(start_ts) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_trajectories,
       sum(n_points) AS n_points, count(DISTINCT coalesce(id, chr(0) || 'null group')) AS n_devices
FROM segs WHERE n_points >= 2 AND NOT is_last GROUP BY 1""")

TRAJECTORIES_BY_FLEET = _with(_SEGMENTS, """
SELECT d.fleet_id, count(*) AS n_trajectories, sum(s.n_points) AS n_points, count(DISTINCT s.id) AS n_devices
FROM segs s LEFT JOIN devices d ON s.id = d.device_id
WHERE s.n_points >= 2 AND NOT s.is_last GROUP BY d.fleet_id""")

GAP_COUNTS = _with(_SEQUENCED, "SELECT gap_s, count(*) AS n FROM seqd WHERE gap_s IS NOT NULL GROUP BY gap_s")

DEVICE_GAP_STATS = _with(_SEQUENCED, """
SELECT id, count(*) AS n_gaps, count(*) FILTER (WHERE gap_s >= 300) AS n_breaks,
       count(*) FILTER (WHERE gap_s = 0) AS n_zero, min(gap_s) AS min_gap_s, max(gap_s) AS max_gap_s
FROM seqd WHERE gap_s IS NOT NULL GROUP BY id""")

_SWEEP_PARTS = []
for _g in (60, 120, 180, 300, 600, 900, 1800, 3600):
    _SWEEP_PARTS.append(
        _with(_SEGMENTS, f"""
SELECT CAST({_g} AS INTEGER) AS gap_seconds, count(*) FILTER (WHERE n_points >= 2 AND NOT is_last) AS n_trajectories,
       coalesce(sum(n_points) FILTER (WHERE n_points >= 2 AND NOT is_last), 0) AS n_points,
       count(DISTINCT coalesce(id, chr(0) || 'null group'))
         FILTER (WHERE n_points >= 2 AND NOT is_last) AS n_devices
FROM segs""", gap=_g).replace("WITH ", "(WITH ", 1) + ")"
    )
GAP_THRESHOLD_SWEEP = "\nUNION ALL\n".join(_SWEEP_PARTS)

TRAJECTORIES_PER_AREA = "WITH " + _PAIRS + "," + _SEGMENTS.replace("{gap}", "300").replace(
    "FROM {src}", "FROM pairs").replace(
    "SELECT device_id AS id,", "SELECT area_id, device_id AS id,").replace(
    "PARTITION BY id", "PARTITION BY area_id, id").replace(
    "GROUP BY id, segment", "GROUP BY area_id, id, segment").replace(
    "SELECT id, segment, count(*)", "SELECT area_id, id, segment, count(*)") + """
SELECT area_id, id, points FROM segs WHERE n_points >= 2 AND NOT is_last"""

AREA_TRAJECTORY_COUNTS = TRAJECTORIES_PER_AREA.replace(
    "SELECT area_id, id, points FROM segs WHERE n_points >= 2 AND NOT is_last", """
SELECT a.area_id, count(s.area_id) AS n_trajectories, coalesce(sum(s.n_points), 0) AS n_points,
       count(DISTINCT s.id) AS n_devices
FROM valid_areas a LEFT JOIN (SELECT * FROM segs WHERE n_points >= 2 AND NOT is_last) s
  ON a.area_id = s.area_id GROUP BY a.area_id""")

FIX_VALIDATION_REPORT = """
SELECT * FROM (VALUES
  ('null_device_id', (SELECT count(*) FROM gps_fixes WHERE device_id IS NULL)),
  ('null_time', (SELECT count(*) FROM gps_fixes WHERE time IS NULL)),
  ('null_coordinate', (SELECT count(*) FROM gps_fixes WHERE latitude IS NULL OR longitude IS NULL)),
  ('nan_coordinate', (SELECT count(*) FROM gps_fixes WHERE isnan(latitude) OR isnan(longitude))),
  ('out_of_range', (SELECT count(*) FROM gps_fixes WHERE latitude IS NOT NULL AND longitude IS NOT NULL
      AND NOT isnan(latitude) AND NOT isnan(longitude)
      AND (latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180))),
  ('null_island', (SELECT count(*) FROM gps_fixes WHERE latitude = 0 AND longitude = 0))
) t(check_name, n)"""

QUARANTINE_INVALID_FIXES = """
SELECT * FROM gps_fixes
WHERE NOT coalesce(time IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
                   AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180, false)"""

DUPLICATE_FIX_REPORT = """
WITH r AS (
  SELECT device_id, time, latitude, longitude, speed_kmh, heading_deg, accuracy_m, satellites, source,
         received_at, diag, count(*) AS c
  FROM gps_fixes GROUP BY ALL
)
SELECT device_id AS id, sum(c) AS n_rows, sum(c) - count(*) AS n_exact_repeats,
       sum(c) - count(DISTINCT (time, latitude, longitude)) AS n_same_fix
FROM r GROUP BY device_id"""

UNREGISTERED_DEVICE_COUNTS = r"""
SELECT f.device_id, count(*) AS n_rows,
       EXISTS (SELECT 1 FROM devices d
               WHERE lower(regexp_replace(d.device_id, '^\s+|\s+$', '', 'g'))
                   = lower(regexp_replace(f.device_id, '^\s+|\s+$', '', 'g'))) AS near_match
FROM gps_fixes f
WHERE f.device_id IS NOT NULL AND f.device_id NOT IN (SELECT device_id FROM devices WHERE device_id IS NOT NULL)
GROUP BY f.device_id"""

# Vendor feed lines: header per file, validity rules, typed fixes.
_FEED = r"""
WITH heads AS (
  SELECT file_name AS hf,
         CASE WHEN suffix(h0, chr(13)) THEN left(h0, length(h0) - 1) ELSE h0 END AS header
  FROM (SELECT file_name, regexp_replace(line, '^' || chr(65279), '') AS h0 FROM feed_lines WHERE line_no = 1) t
),
heads2 AS (
  SELECT hf, header, list_transform(string_split(header, ','), lambda x: trim(x)) AS names FROM heads
),
body AS (
  SELECT l.file_name, l.line_no, l.line, h.header, h.names,
         CASE WHEN suffix(l.line, chr(13)) THEN left(l.line, length(l.line) - 1) ELSE l.line END AS t
  FROM feed_lines l LEFT JOIN heads2 h ON l.file_name = h.hf
  WHERE l.line_no <> 1
),
fields AS (
  SELECT *, string_split(t, ',') AS f,
         list_position(names, 'device_id') AS p_id, list_position(names, 'time') AS p_t,
         list_position(names, 'latitude') AS p_lat, list_position(names, 'longitude') AS p_lon
  FROM body
),
vals AS (
  SELECT *, regexp_replace(trim(f[p_id]), '^"(.*)"$', '\1') AS v_id, trim(f[p_t]) AS v_t,
         trim(f[p_lat]) AS v_lat, trim(f[p_lon]) AS v_lon
  FROM fields
),
checked AS (
  SELECT *, coalesce(header IS NOT NULL AND len(f) = len(names) AND v_id <> ''
           AND regexp_full_match(v_t, '-?[0-9]+') AND TRY_CAST(v_t AS BIGINT) IS NOT NULL
           AND regexp_full_match(v_lat, '-?[0-9]+(\.[0-9]*)?')
           AND regexp_full_match(v_lon, '-?[0-9]+(\.[0-9]*)?'), false) AS ok
  FROM vals
)"""

INGEST_FEED_LINES = _FEED + """
SELECT file_name, line_no, v_id AS device_id, CAST(v_t AS BIGINT) AS time,
       CAST(v_lat AS DOUBLE) AS latitude, CAST(v_lon AS DOUBLE) AS longitude
FROM checked WHERE ok"""

FEED_TRAJECTORIES = "WITH feed_fixes AS (" + INGEST_FEED_LINES + "),\n" + _SEGMENTS.replace("{gap}", "300").replace(
    "{src}", "(SELECT * FROM feed_fixes WHERE longitude BETWEEN 9.19 AND 12.5 AND latitude BETWEEN 41.9 AND 45.46)"
) + "\nSELECT id, points FROM segs WHERE n_points >= 2 AND NOT is_last"

STREAM_AREA_WINDOW_COUNTS = "WITH " + _PAIRS + """
SELECT area_id, to_timestamp((time // 3600000 - CASE WHEN time % 3600000 < 0 THEN 1 ELSE 0 END) * 3600)
         AS window_start, count(*) AS n_fixes
FROM pairs WHERE time IS NOT NULL GROUP BY 1, 2"""

FEED_LINE_QUARANTINE = _FEED + """
SELECT file_name, line_no, line,
       CASE WHEN header IS NULL THEN 'file has no header line'
            WHEN p_id = 0 OR p_t = 0 OR p_lat = 0 OR p_lon = 0
              THEN 'header lacks device_id, time, latitude or longitude'
            WHEN t = '' THEN 'empty line'
            WHEN regexp_replace(t, '^' || chr(65279), '') = header THEN 'repeated header'
            WHEN len(f) <> len(names) THEN 'wrong field count'
            WHEN v_id = '' THEN 'empty device id'
            WHEN NOT coalesce(regexp_full_match(v_t, '-?[0-9]+') AND TRY_CAST(v_t AS BIGINT) IS NOT NULL, false)
              THEN 'time is not integer epoch milliseconds'
            ELSE 'latitude or longitude is not a plain decimal' END AS reason
FROM checked WHERE NOT ok"""

TRIP_SPEED_PROFILE = _with(_SEGMENTS, """
SELECT id, start_ts, coalesce(sum(hop_m), 0) AS distance_m, coalesce(sum(hop_m), 0) / greatest(any_value(end_ts) - start_ts, 1) * 3.6 AS mean_kmh,
       max(hop_m / greatest(t1 - t0, 1) * 3.6) AS top_kmh, count(*) FILTER (hop_m / greatest(t1 - t0, 1) * 3.6 > 250) AS n_jumps
FROM (SELECT *, 2 * 6371000 * asin(sqrt(least(1.0, pow(sin(radians(y1 - y0) / 2), 2)
             + cos(radians(y0)) * cos(radians(y1)) * pow(sin(radians(x1 - x0) / 2), 2)))) AS hop_m
      FROM (SELECT id, segment, start_ts, end_ts, p[i]."timestamp" AS t0, p[i + 1]."timestamp" AS t1,
                   p[i].latitude::DOUBLE AS y0, p[i + 1].latitude::DOUBLE AS y1, p[i].longitude::DOUBLE AS x0, p[i + 1].longitude::DOUBLE AS x1
            FROM (SELECT *, points AS p, unnest(range(1, len(points))) AS i FROM segs WHERE n_points >= 2 AND NOT is_last) a) b) c
GROUP BY id, segment, start_ts""", src="(SELECT * FROM gps_fixes WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90)")

DEVICE_DAY_COVERAGE = _with(_POINTS, """
SELECT id, CAST(to_timestamp(ts) AT TIME ZONE 'UTC' AS DATE) AS day, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS n_fixes,
       CAST(count(DISTINCT extract('hour' FROM to_timestamp(ts) AT TIME ZONE 'UTC')) AS INTEGER) AS covered_hours
FROM pts GROUP BY ALL""")

TRAFFIC_SPEED_MAP = """
SELECT CAST(floor(longitude * 128) AS BIGINT) AS cell_x, CAST(floor(latitude * 128) AS BIGINT) AS cell_y,
       CAST(extract('hour' FROM make_timestamp(time * 1000)) AS INTEGER) AS hour,
       count(*) AS n_fixes, count(DISTINCT device_id) AS n_devices, avg(speed_kmh) AS mean_kmh
FROM gps_fixes
WHERE time IS NOT NULL AND longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90 AND speed_kmh >= 0 AND NOT isnan(speed_kmh)
GROUP BY ALL"""

CURATE_FIXES = """
WITH single AS (SELECT lower(trim(device_id)) AS plain, min(device_id) AS registered FROM devices GROUP BY 1 HAVING count(DISTINCT device_id) = 1)
SELECT CASE WHEN EXISTS (SELECT 1 FROM devices d WHERE d.device_id = f.device_id) THEN f.device_id
            ELSE coalesce(s.registered, f.device_id) END AS device_id, time, latitude, longitude, min(received_at) AS received_at, count(*) AS n_rows
FROM gps_fixes f LEFT JOIN single s ON lower(trim(f.device_id)) = s.plain
WHERE time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 GROUP BY ALL"""

LATEST_POSITIONS = """
SELECT device_id, time, latitude, longitude FROM gps_fixes
WHERE device_id IS NOT NULL AND time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY time DESC, longitude DESC, latitude DESC) = 1"""

_INSIDE = "{x} >= {a}.min_x AND {x} <= {a}.max_x AND {y} >= {a}.min_y AND {y} <= {a}.max_y"

# Within a run of neighbouring fixes in an area, the position among all fixes grows like that among fixes inside.
AREA_VISITS = _with(_VALID_AREAS + "," + _SEQUENCED, """,
inside AS (
  SELECT a.area_id, s.id, s.ts, s.seq + s.segment - row_number() OVER (PARTITION BY a.area_id, s.id ORDER BY s.seq) AS run
  FROM seqd s JOIN valid_areas a ON """ + _INSIDE.format(x="s.lon_d", y="s.lat_d", a="a") + """
)
SELECT area_id, id, dense_rank() OVER (PARTITION BY area_id, id ORDER BY run) AS visit, min(ts) AS enter_ts, max(ts) AS exit_ts, count(*) AS n_fixes
FROM inside GROUP BY area_id, id, run""")

AREA_TRIP_FLOWS = _with(_VALID_AREAS + "," + _SEQUENCED, """,
trips AS (
  SELECT id, segment, segment = max(segment) OVER (PARTITION BY id) AS is_last, count(*) AS n, max(ts) - min(ts) AS duration_s,
         arg_min(lon_d, seq) AS x0, arg_min(lat_d, seq) AS y0, arg_max(lon_d, seq) AS x1, arg_max(lat_d, seq) AS y1
  FROM seqd GROUP BY id, segment
)
SELECT a.area_id AS from_area_id, b.area_id AS to_area_id, count(*) AS n_trips,
       count(DISTINCT coalesce(id, chr(0) || 'null group')) AS n_devices, avg(duration_s) AS mean_duration_s
FROM trips JOIN valid_areas a ON """ + _INSIDE.format(x="x0", y="y0", a="a") + " JOIN valid_areas b ON " + _INSIDE.format(x="x1", y="y1", a="b") + """
WHERE n >= 2 AND NOT is_last GROUP BY ALL""")
