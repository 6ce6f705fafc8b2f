"""Plain-SQL statements of what the warehouse jobs return, for DuckDB.

Each constant is one self-contained SELECT over the raw tables (registered
as views under their table names).  The tests run them in DuckDB and
compare the multiset of rows with the Spark job's result, so every rule of
a job is stated twice, independently: once as a distributed Spark plan and
once as straightforward SQL.
"""

from __future__ import annotations

# The day that statements of single-day jobs report.
DAY = "2026-03-04"


_WASHED = """
washed AS (
  SELECT CASE WHEN trim(account, ' ') = '' THEN NULL ELSE account END AS account,
         appid AS app_id, appversion AS app_version, carrier, deviceid AS device_id,
         devicetype AS device_type, eventid AS event_id, ip, latitude, longitude,
         nettype AS net_type, osname AS os_name, osversion AS os_version, properties,
         releasechannel AS release_channel, resolution, sessionid AS session_id,
         "timestamp" AS ts, dt
  FROM app_log
  WHERE eventid IS NOT NULL AND trim(eventid, ' ') <> ''
    AND sessionid IS NOT NULL AND trim(sessionid, ' ') <> ''
    AND deviceid IS NOT NULL AND trim(deviceid, ' ') <> ''
    AND properties IS NOT NULL
    AND "timestamp" >= date_diff('day', DATE '1970-01-01', CAST(dt AS DATE)) * 86400000
    AND "timestamp" < (date_diff('day', DATE '1970-01-01', CAST(dt AS DATE)) + 1) * 86400000
)"""

_SPLIT = """
split_flags AS (
  SELECT w.*, CASE WHEN ts - lag(ts) OVER (PARTITION BY dt, session_id ORDER BY ts) > 1800000
                   THEN 1 ELSE 0 END AS is_split
  FROM washed w
),
split AS (
  SELECT account, app_id, app_version, carrier, device_id, device_type, event_id, ip, latitude,
         longitude, net_type, os_name, os_version, properties, release_channel, resolution,
         session_id, ts,
         session_id || '-' || CAST(sum(is_split) OVER (PARTITION BY dt, session_id ORDER BY ts
              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS VARCHAR) AS new_session_id,
         dt
  FROM split_flags
)"""


def _geohash(lat: str, lng: str) -> str:
    """5-character geohash by per-bit bisection over the axis ranges."""
    qx = f"least(greatest(CAST(floor(({lng} + 180.0) * 8192.0 / 360.0) AS BIGINT), 0), 8191)"
    qy = f"least(greatest(CAST(floor(({lat} + 90.0) * 4096.0 / 180.0) AS BIGINT), 0), 4095)"
    code = (f"(SELECT sum(((CASE WHEN j % 2 = 0 THEN {qx} >> (12 - j // 2) "
            f"ELSE {qy} >> (11 - j // 2) END) & 1) << (24 - j)) FROM range(25) g(j))")
    return (f"(SELECT string_agg(substr('0123456789bcdefghjkmnpqrstuvwxyz', "
            f"CAST(((({code}) >> (20 - 5 * i)) & 31) AS INTEGER) + 1, 1), '' ORDER BY i) "
            f"FROM range(5) h(i))")


_DICTIONARY = f"""
area_points AS (
  SELECT a.bd09_lat AS lat, a.bd09_lng AS lng, e.areaname AS province, c.areaname AS city,
         b.areaname AS region
  FROM areas a JOIN areas b ON a.parentid = b.id JOIN areas c ON b.parentid = c.id
       JOIN areas e ON c.parentid = e.id
  WHERE a.level = 4
  UNION ALL
  SELECT b.bd09_lat, b.bd09_lng, e.areaname, c.areaname, b.areaname
  FROM areas b JOIN areas c ON b.parentid = c.id JOIN areas e ON c.parentid = e.id
  WHERE b.level = 3
),
geo_dict AS (
  SELECT DISTINCT {_geohash('lat', 'lng')} AS geohash, province, city, region
  FROM area_points WHERE lat IS NOT NULL AND lng IS NOT NULL
)"""

_IP_VALUE = """CASE WHEN regexp_full_match({c}, '[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}\\.[0-9]{{1,3}}')
          AND CAST(split_part({c}, '.', 1) AS BIGINT) <= 255 AND CAST(split_part({c}, '.', 2) AS BIGINT) <= 255
          AND CAST(split_part({c}, '.', 3) AS BIGINT) <= 255 AND CAST(split_part({c}, '.', 4) AS BIGINT) <= 255
     THEN CAST(split_part({c}, '.', 1) AS BIGINT) * 16777216 + CAST(split_part({c}, '.', 2) AS BIGINT) * 65536
          + CAST(split_part({c}, '.', 3) AS BIGINT) * 256 + CAST(split_part({c}, '.', 4) AS BIGINT) END"""

_LOCATED = f"""
cells AS (
  SELECT geohash, province, city, region FROM (
    SELECT *, row_number() OVER (PARTITION BY geohash ORDER BY province, city, region) AS rn
    FROM geo_dict WHERE province IS NOT NULL AND city IS NOT NULL AND region IS NOT NULL)
  WHERE rn = 1
),
split_gh AS (
  SELECT s.*, CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                   THEN {_geohash('latitude', 'longitude')} END AS cell,
         {_IP_VALUE.format(c='ip')} AS ip_value
  FROM split s
),
located_raw AS (
  SELECT s.*, c.province AS gps_province, c.city AS gps_city, c.region AS gps_region,
         string_split(r.label, '|') AS f, r.label IS NOT NULL AS ip_matched
  FROM split_gh s
  LEFT JOIN cells c ON s.cell = c.geohash
  LEFT JOIN ip_ranges r ON c.geohash IS NULL AND s.ip_value BETWEEN r.start_ip AND r.end_ip
),
located AS (
  SELECT account, app_id, app_version, carrier, device_id, device_type, event_id, ip, latitude,
         longitude, net_type, os_name, os_version, properties, release_channel, resolution,
         session_id, ts, new_session_id,
         CASE WHEN gps_province IS NOT NULL THEN gps_province
              WHEN ip_matched AND len(f) >= 5 AND f[4] <> '内网IP' THEN f[3] ELSE '未知' END AS province,
         CASE WHEN gps_province IS NOT NULL THEN gps_city
              WHEN ip_matched AND len(f) >= 5 AND f[4] <> '内网IP' THEN f[4] ELSE '未知' END AS city,
         CASE WHEN gps_province IS NOT NULL THEN gps_region ELSE '未知' END AS region,
         dt, gps_province IS NOT NULL AS gps_located
  FROM located_raw
)"""

_RESOLVED = """
best_binding AS (
  SELECT device_id, dt, account FROM (
    SELECT *, row_number() OVER (PARTITION BY device_id, dt
                                 ORDER BY weight DESC, last_login DESC, account) AS rn
    FROM device_bindings) WHERE rn = 1
),
resolved AS (
  SELECT l.*,
         CASE WHEN l.has_acc THEN l.account ELSE b.account END AS account2,
         (NOT l.has_acc AND b.account IS NOT NULL) AS backfilled,
         CASE WHEN l.has_acc THEN r1.user_id
              WHEN b.account IS NOT NULL THEN r2.user_id ELSE t.user_id END AS guid,
         CASE WHEN l.has_acc AND r1.user_id IS NULL THEN 'unregistered_account'
              WHEN NOT l.has_acc AND b.account IS NOT NULL AND r2.user_id IS NULL THEN 'unregistered_account'
              WHEN NOT l.has_acc AND b.account IS NULL AND t.user_id IS NULL THEN 'no_temp_id' END AS reason
  FROM (SELECT *, coalesce(account IS NOT NULL AND trim(account, ' ') <> '', false) AS has_acc
        FROM located) l
  LEFT JOIN user_registry r1 ON l.has_acc AND r1.account = l.account
  LEFT JOIN best_binding b ON NOT l.has_acc AND b.device_id = l.device_id AND b.dt = l.dt
  LEFT JOIN user_registry r2 ON r2.account = b.account
  LEFT JOIN device_tmpids t ON NOT l.has_acc AND t.device_id = l.device_id
),
detail AS (
  SELECT guid, account2 AS account, app_id, app_version, carrier, device_id, device_type,
         event_id, ip, latitude, longitude, net_type, os_name, os_version, properties,
         release_channel, resolution, session_id, ts, new_session_id, province, city, region, dt
  FROM resolved WHERE reason IS NULL
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(p.strip("\n") for p in parts) + "\n"


WASHED_COLUMNS_SQL = ("account, app_id, app_version, carrier, device_id, device_type, event_id, ip, "
                      "latitude, longitude, net_type, os_name, os_version, properties, "
                      "release_channel, resolution, session_id, ts")

WASH_APP_LOG = _with(_WASHED) + f"SELECT {WASHED_COLUMNS_SQL}, dt FROM washed"

WASH_REJECTS = """
SELECT deviceid, sessionid, eventid, "timestamp", reason FROM (
  SELECT *, CASE
    WHEN eventid IS NULL OR trim(eventid, ' ') = '' THEN 'no_event'
    WHEN sessionid IS NULL OR trim(sessionid, ' ') = '' THEN 'no_session'
    WHEN deviceid IS NULL OR trim(deviceid, ' ') = '' THEN 'no_device'
    WHEN properties IS NULL THEN 'no_properties'
    WHEN "timestamp" IS NULL THEN 'no_time'
    WHEN "timestamp" < date_diff('day', DATE '1970-01-01', CAST(dt AS DATE)) * 86400000
      OR "timestamp" >= (date_diff('day', DATE '1970-01-01', CAST(dt AS DATE)) + 1) * 86400000
      THEN 'other_day' END AS reason
  FROM app_log) WHERE reason IS NOT NULL
"""

SPLIT_SESSIONS = _with(_WASHED, _SPLIT) + f"SELECT {WASHED_COLUMNS_SQL}, new_session_id, dt FROM split"

BUILD_GEO_DICTIONARY = _with(_DICTIONARY) + "SELECT geohash, province, city, region FROM geo_dict"

ENRICH_LOCATION = _with(_WASHED, _SPLIT, _DICTIONARY, _LOCATED) + (
    f"SELECT {WASHED_COLUMNS_SQL}, new_session_id, province, city, region, dt FROM located")

LOCATE_BY_IP = f"""
WITH ips AS (SELECT DISTINCT ip FROM app_log WHERE ip IS NOT NULL),
v AS (SELECT ip, {_IP_VALUE.format(c='ip')} AS ip_value FROM ips),
m AS (SELECT v.ip, v.ip_value, r.label, string_split(r.label, '|') AS f
      FROM v LEFT JOIN ip_ranges r ON v.ip_value BETWEEN r.start_ip AND r.end_ip)
SELECT ip, ip_value, label IS NOT NULL AS matched,
       CASE WHEN label IS NOT NULL AND len(f) >= 5 AND f[4] <> '内网IP' THEN f[3] ELSE '未知' END AS province,
       CASE WHEN label IS NOT NULL AND len(f) >= 5 AND f[4] <> '内网IP' THEN f[4] ELSE '未知' END AS city
FROM m
"""

BEST_DEVICE_ACCOUNT = """
SELECT device_id, dt, account, weight, last_login FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, dt
                               ORDER BY weight DESC, last_login DESC, account) AS rn
  FROM device_bindings) WHERE rn = 1
"""

RESOLVE_IDENTITY = _with(_WASHED, _SPLIT, _DICTIONARY, _LOCATED, _RESOLVED) + "SELECT * FROM detail"

IDENTITY_REJECTS = _with(_WASHED, _SPLIT, _DICTIONARY, _LOCATED, _RESOLVED) + (
    "SELECT device_id, session_id, ts, event_id, account2 AS account, backfilled, reason "
    "FROM resolved WHERE reason IS NOT NULL")

_VIEWS = """
views AS (
  SELECT dt, session_id, guid, ts, properties['url'] AS url, properties['refUrl'] AS ref_url
  FROM detail WHERE event_id = 'pageView' AND ({day})
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY dt, session_id
                               ORDER BY ts, url NULLS FIRST, ref_url NULLS FIRST, guid NULLS FIRST) AS pos
  FROM views
),
rooted AS (
  SELECT *, (pos = 1 OR ref_url IS NULL OR starts_with(ref_url, 'http://')) AS is_root FROM numbered
),
treed AS (
  SELECT *, sum(CASE WHEN is_root THEN 1 ELSE 0 END) OVER (PARTITION BY dt, session_id ORDER BY pos
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tree_id
  FROM rooted
),
parents AS (
  SELECT t.*, CASE WHEN t.is_root THEN NULL
                   WHEN starts_with(t.ref_url, '/') THEN coalesce(
                     (SELECT max(u.pos) FROM treed u
                      WHERE u.dt = t.dt AND u.session_id = t.session_id AND u.tree_id = t.tree_id
                        AND u.pos <= t.pos AND u.url = t.ref_url), t.pos - 1) END AS parent_pos
  FROM treed t
),
kept AS (
  SELECT dt, session_id, pos FROM parents WHERE is_root
  UNION ALL
  SELECT p.dt, p.session_id, p.pos FROM parents p
  JOIN kept k ON p.dt = k.dt AND p.session_id = k.session_id AND p.parent_pos = k.pos
  WHERE p.parent_pos < p.pos
),
ancestors AS (
  SELECT p.dt, p.session_id, p.pos, p.parent_pos AS anc
  FROM parents p JOIN kept k USING (dt, session_id, pos) WHERE p.parent_pos IS NOT NULL
  UNION ALL
  SELECT a.dt, a.session_id, a.pos, p.parent_pos FROM ancestors a
  JOIN parents p ON p.dt = a.dt AND p.session_id = a.session_id AND p.pos = a.anc
  WHERE p.parent_pos IS NOT NULL
),
follow AS (SELECT dt, session_id, anc AS pos, count(*) AS n FROM ancestors GROUP BY ALL),
forest AS (
  SELECT p.dt, p.session_id, p.pos, p.ts, p.url, p.ref_url, p.tree_id, p.parent_pos,
         CAST(coalesce(f.n, 0) AS INTEGER) AS follow_pv, p.guid
  FROM parents p JOIN kept k USING (dt, session_id, pos)
  LEFT JOIN follow f USING (dt, session_id, pos)
)"""

_REF_TYPE = """CASE WHEN ref_url IS NULL THEN '直接访问'
     WHEN starts_with(ref_url, '/') THEN '站内跳转'
     WHEN regexp_extract(ref_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*)', 1)
          IN ('www.baidu.com', 'www.sogou.com', 'www.biying.com', 'so.360.com',
              'search.example.com', 'find.example.net', 'www.seekr.example', 'so.example.org')
       THEN regexp_extract(ref_url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:@]*)', 1)
     ELSE '外链访问' END"""

_CHAIN = (_WASHED, _SPLIT, _DICTIONARY, _LOCATED, _RESOLVED)

PAGE_FOREST = ("WITH RECURSIVE " + _with(*_CHAIN, _VIEWS.format(day=f"dt = '{DAY}'"))[5:]
               + "SELECT session_id, pos, ts, url, ref_url, tree_id, parent_pos, follow_pv FROM forest")

_WIDE = f"""
wide AS (
  SELECT r.url, r.session_id, r.guid, coalesce(r.next_ts, se.ses_end) - r.ts AS stay_long, r.ref_url,
         r.ts, CASE WHEN du.guid IS NOT NULL THEN 1 ELSE 0 END AS is_new, r.follow_pv,
         CASE WHEN r.next_ts IS NULL THEN 1 ELSE 0 END AS is_exit,
         CASE WHEN r.rk = 1 THEN 1 ELSE 0 END AS is_enter, {_REF_TYPE} AS ref_type, r.dt
  FROM (SELECT *, lead(ts) OVER (PARTITION BY dt, session_id ORDER BY pos) AS next_ts,
               row_number() OVER (PARTITION BY dt, session_id ORDER BY pos) AS rk FROM forest) r
  LEFT JOIN session_ends se ON se.session_id = r.session_id AND se.dt = r.dt
  LEFT JOIN (SELECT DISTINCT guid, dt FROM daily_users WHERE is_new = 1) du
         ON du.guid = r.guid AND du.dt = r.dt
)"""

_WIDE_WITH = "WITH RECURSIVE " + _with(*_CHAIN, _VIEWS.format(day="true"), _WIDE)[5:]

PAGE_VIEW_WIDE = _WIDE_WITH + "SELECT * FROM wide"

_ATTR = """
sel AS (
  SELECT guid, event_id, ts, {group} AS grp,
         coalesce(event_id = 'e5' AND properties['p5'] = 'v2', false) AS is_goal
  FROM attr_events
  WHERE ({day}) AND ((event_id = 'e5' AND properties['p5'] = 'v2') OR event_id IN ('e1', 'e2', 'e4'))
),
ordered AS (
  SELECT *, sum(CASE WHEN is_goal THEN 1 ELSE 0 END) OVER (
              PARTITION BY guid, grp ORDER BY ts, is_goal, event_id
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS goals_before,
            sum(CASE WHEN is_goal THEN 1 ELSE 0 END) OVER (PARTITION BY guid, grp) AS goals_total
  FROM sel
),
touches AS (
  SELECT guid, grp, event_id, ts, goals_before AS path,
         row_number() OVER (PARTITION BY guid, grp, goals_before ORDER BY ts, event_id) AS i,
         count(*) OVER (PARTITION BY guid, grp, goals_before) AS n
  FROM ordered WHERE NOT is_goal AND goals_before < goals_total
),
credits AS (
  SELECT 'model_1' AS model_id, guid, event_id AS attr_event, '首次触点归因' AS attr_alg, 100.0 AS attr_weight, grp
  FROM touches WHERE i = 1
  UNION ALL
  SELECT 'model_1', guid, event_id, '末次触点归因', 100.0, grp FROM touches WHERE i = n
  UNION ALL
  SELECT 'model_1', guid, event_id, '线性归因', 100.0 / n, grp FROM touches
  UNION ALL
  SELECT 'model_1', guid, event_id, '时间衰减归因', i * 100.0 / (n * (n + 1) / 2.0), grp FROM touches
),
paths AS (
  SELECT t.guid, t.grp, t.path, list(t.event_id ORDER BY t.i) AS touches, max(t.n) AS n,
         min(g.ts) AS goal_ts
  FROM touches t JOIN ordered g ON g.guid = t.guid AND g.grp = t.grp AND g.is_goal
                                AND g.goals_before = t.path + 1
  GROUP BY t.guid, t.grp, t.path
)"""


def _attr(day: str, group: str = "dt") -> str:
    return _with(_ATTR.format(day=day, group=group))


_ATTR_DAY = f"dt = '{DAY}'"

ATTRIBUTE_CONVERSIONS = _attr(_ATTR_DAY) + (
    "SELECT model_id, guid, attr_event, attr_alg, attr_weight FROM credits")

ATTRIBUTE_CONVERSIONS_RANGE = _attr("true", group="'range'") + (
    "SELECT model_id, guid, attr_event, attr_alg, attr_weight FROM credits")

CONVERSION_PATHS = _attr(_ATTR_DAY) + (
    "SELECT guid, CAST(row_number() OVER (PARTITION BY guid, grp ORDER BY path) AS INTEGER) AS path_no, "
    "touches, CAST(n AS INTEGER) AS n, goal_ts FROM paths")

ATTRIBUTION_CREDIT_TOTALS = _attr(_ATTR_DAY) + (
    "SELECT attr_alg, attr_event, sum(attr_weight) AS credit, count(*) AS touches "
    "FROM credits GROUP BY ALL")

PATH_LENGTH_DISTRIBUTION = _attr("true") + (
    "SELECT grp AS dt, CAST(n AS INTEGER) AS n, count(*) AS paths, count(DISTINCT guid) AS users "
    "FROM paths GROUP BY ALL")

_DETAIL_WITH = _with(*_CHAIN)

BUILD_SESSION_ENDS = _with(_WASHED) + (
    "SELECT session_id, min(ts) AS first_ts, max(ts) AS ses_end, count(*) AS events, dt "
    "FROM washed GROUP BY session_id, dt")

BUILD_DAILY_USERS = _DETAIL_WITH + """
SELECT a.guid, CASE WHEN f.first_dt IS NULL OR f.first_dt >= a.dt THEN 1 ELSE 0 END AS is_new, a.dt
FROM (SELECT DISTINCT guid, dt FROM detail) a
LEFT JOIN (SELECT guid, min(dt) AS first_dt FROM daily_users GROUP BY guid) f ON f.guid = a.guid
"""

UPDATE_DEVICE_BINDINGS = _with(_WASHED) + """
, days AS (SELECT DISTINCT dt FROM washed),
old AS (
  SELECT device_id, account, strftime(CAST(dt AS DATE) + 1, '%Y-%m-%d') AS dt, weight, last_login
  FROM device_bindings
  WHERE strftime(CAST(dt AS DATE) + 1, '%Y-%m-%d') IN (SELECT dt FROM days)
),
new AS (
  SELECT device_id, account, dt, count(DISTINCT session_id) AS s, max(ts) AS l
  FROM washed WHERE account IS NOT NULL GROUP BY ALL
)
SELECT coalesce(o.device_id, n.device_id) AS device_id, coalesce(o.account, n.account) AS account,
       CAST(coalesce(o.weight, 0) + coalesce(n.s, 0) AS DOUBLE) AS weight,
       greatest(o.last_login, n.l) AS last_login, coalesce(o.dt, n.dt) AS dt
FROM old o FULL JOIN new n ON o.device_id = n.device_id AND o.account = n.account AND o.dt = n.dt
"""

ASSIGN_TEMP_IDS = _with(_WASHED) + f"""
SELECT device_id, (SELECT max(user_id) FROM device_tmpids) + row_number() OVER (ORDER BY device_id) AS user_id
FROM (SELECT DISTINCT device_id FROM washed WHERE dt = '{DAY}'
      AND device_id NOT IN (SELECT device_id FROM device_tmpids))
"""

GEO_TRAFFIC_DAILY = _with(_WASHED, _SPLIT, _DICTIONARY, _LOCATED) + """
SELECT dt, province, city, count(*) AS events, count(DISTINCT device_id) AS devices,
       count(*) FILTER (WHERE event_id = 'pageView') AS page_views,
       count(*) FILTER (WHERE gps_located) AS gps_located
FROM located GROUP BY ALL
"""

GEOHASH_CELL_TRAFFIC = _with(_WASHED) + f"""
SELECT dt, geohash, count(*) AS events, count(DISTINCT device_id) AS devices FROM (
  SELECT dt, device_id, {_geohash('latitude', 'longitude')} AS geohash FROM washed
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180)
GROUP BY ALL
"""

HOURLY_TRAFFIC = _with(_WASHED) + """
SELECT make_timestamp((ts - ts % 3600000) * 1000) AS hour_start, count(*) AS events,
       count(DISTINCT device_id) AS devices, count(*) FILTER (WHERE event_id = 'pageView') AS page_views
FROM washed GROUP BY ALL
"""

LATE_ARRIVAL_REPORT = """
SELECT dt, CAST(CAST(dt AS DATE) - CAST(make_timestamp("timestamp" * 1000) AS DATE) AS INTEGER) AS lag_days,
       count(*) AS rows, count(DISTINCT deviceid) AS devices
FROM app_log GROUP BY ALL
"""

DUPLICATE_EVENT_REPORT = """
SELECT dt, sum(n) AS rows, count(*) AS distinct_rows, sum(n) - count(*) AS extra_copies,
       count(*) FILTER (WHERE n > 1) AS duplicated_groups
FROM (SELECT dt, count(*) AS n FROM app_log
      GROUP BY dt, account, appid, appversion, carrier, deviceid, devicetype, eventid, ip, latitude,
               longitude, nettype, osname, osversion, list_sort(map_entries(properties)),
               releasechannel, resolution, sessionid, "timestamp")
GROUP BY dt
"""

_RAW = ["account", "appid", "appversion", "carrier", "deviceid", "devicetype", "eventid", "ip",
        "latitude", "longitude", "nettype", "osname", "osversion", "properties",
        "releasechannel", "resolution", "sessionid", "timestamp"]


def _blank(c: str) -> str:
    if c in ("latitude", "longitude", "timestamp"):
        return "0"
    if c == "properties":
        return "count(*) FILTER (WHERE properties IS NOT NULL AND cardinality(properties) = 0)"
    return f"count(*) FILTER (WHERE {c} IS NOT NULL AND regexp_matches({c}, '^\\s*$'))"


DATA_QUALITY_PROFILE = "\nUNION ALL\n".join(
    f"SELECT dt, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS nulls, "
    f"{_blank(c if c != 'timestamp' else 'timestamp')} AS blanks FROM app_log GROUP BY dt"
    for c in _RAW)

CAMPAIGN_CLICK_THROUGH = _with(_WASHED) + """
SELECT dt, kind, id, count(*) FILTER (WHERE is_show) AS shows, count(*) FILTER (WHERE NOT is_show) AS clicks,
       CASE WHEN count(*) FILTER (WHERE is_show) > 0
            THEN count(*) FILTER (WHERE NOT is_show) * 1.0 / count(*) FILTER (WHERE is_show) END AS ctr
FROM (
  SELECT dt, 'ad' AS kind, properties['adId'] AS id, event_id = 'adShow' AS is_show FROM washed
  WHERE event_id IN ('adShow', 'adClick')
  UNION ALL
  SELECT dt, 'promotion', properties['promotionId'], event_id = 'promotionShow' FROM washed
  WHERE event_id IN ('promotionShow', 'promotionClick'))
WHERE id IS NOT NULL GROUP BY ALL
"""

CHANNEL_ACQUISITION = _with(_WASHED) + """
SELECT first_dt, channel, count(*) AS new_devices FROM (
  SELECT device_id, min(dt) OVER (PARTITION BY device_id) AS first_dt, release_channel AS channel,
         row_number() OVER (PARTITION BY device_id ORDER BY ts, release_channel NULLS LAST) AS rn
  FROM washed) WHERE rn = 1 GROUP BY ALL
"""

DEVICE_MIX_DAILY = _with(_WASHED) + """
SELECT dt, lower(os_name) AS os, device_type, app_version, count(DISTINCT device_id) AS devices,
       count(*) AS events FROM washed GROUP BY ALL
"""

DAILY_ACTIVE_SUMMARY = _DETAIL_WITH + """
SELECT dt, count(DISTINCT guid) AS users, count(DISTINCT device_id) AS devices,
       count(DISTINCT new_session_id) AS sessions, count(*) AS events,
       count(*) FILTER (WHERE event_id = 'pageView') AS page_views
FROM detail GROUP BY dt
"""

USER_ACTIVITY_SUMMARY = _DETAIL_WITH + """
SELECT guid, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS active_days,
       count(DISTINCT (dt, new_session_id)) AS sessions, count(*) AS events,
       count(DISTINCT device_id) AS devices, count(*) FILTER (WHERE event_id = 'submitOrder') AS orders
FROM detail GROUP BY guid
"""

_SESSION_STATS = """
session_stats AS (
  SELECT dt, new_session_id, min(device_id) AS device_id, min(ts) AS start_ts, max(ts) AS end_ts,
         max(ts) - min(ts) AS duration_ms, count(*) AS events,
         count(*) FILTER (WHERE event_id = 'pageView') AS page_views,
         count(DISTINCT CASE WHEN event_id = 'pageView' THEN properties['url'] END) AS distinct_pages,
         CAST(max(CASE WHEN event_id = 'submitOrder' THEN 1 ELSE 0 END) AS INTEGER) AS has_order
  FROM split GROUP BY dt, new_session_id
)"""

SESSION_STATS = _with(_WASHED, _SPLIT, _SESSION_STATS) + "SELECT * FROM session_stats"

DAILY_SESSION_SUMMARY = _with(_WASHED, _SPLIT, _SESSION_STATS) + """
SELECT dt, count(*) AS sessions, avg(duration_ms) AS avg_duration_ms,
       max(CASE WHEN rn = ceil(n / 2.0) THEN duration_ms END) AS median_duration_ms,
       count(*) FILTER (WHERE events = 1) AS bounce_sessions,
       count(*) FILTER (WHERE events = 1) * 1.0 / count(*) AS bounce_rate
FROM (SELECT *, row_number() OVER (PARTITION BY dt ORDER BY duration_ms) AS rn,
             count(*) OVER (PARTITION BY dt) AS n FROM session_stats)
GROUP BY dt
"""

PAGE_TRAFFIC_DAILY = _WIDE_WITH + """
SELECT dt, url, count(*) AS views, count(DISTINCT guid) AS visitors, sum(is_enter) AS entries,
       sum(is_exit) AS exits, avg(stay_long) AS avg_stay_ms, sum(follow_pv) AS total_follow_pv
FROM wide GROUP BY ALL
"""

TOP_PAGES_DAILY = _with(_WASHED) + """
SELECT dt, CAST(rk AS INTEGER) AS rank, url, views FROM (
  SELECT dt, url, views, row_number() OVER (PARTITION BY dt ORDER BY views DESC, url) AS rk FROM (
    SELECT dt, properties['url'] AS url, count(*) AS views FROM washed
    WHERE event_id = 'pageView' AND properties['url'] IS NOT NULL GROUP BY ALL))
WHERE rk <= 10
"""

REFERRER_MIX_DAILY = _WIDE_WITH + """
SELECT dt, ref_type, views, views * 1.0 / sum(views) OVER (PARTITION BY dt) AS share
FROM (SELECT dt, ref_type, count(*) AS views FROM wide GROUP BY dt, ref_type)
"""

PAGE_TRANSITIONS = ("WITH RECURSIVE " + _with(*_CHAIN, _VIEWS.format(day="true"))[5:] + """
SELECT c.dt, p.url AS from_url, c.url AS to_url, count(*) AS steps, count(DISTINCT c.session_id) AS sessions
FROM forest c JOIN forest p ON p.dt = c.dt AND p.session_id = c.session_id AND p.pos = c.parent_pos
GROUP BY ALL
""")

ENTRY_PAGE_BOUNCE = _WIDE_WITH + """
SELECT dt, url, count(*) AS sessions, count(*) FILTER (WHERE views = 1) AS bounces,
       count(*) FILTER (WHERE views = 1) * 1.0 / count(*) AS bounce_rate
FROM (SELECT dt, session_id, max(CASE WHEN is_enter = 1 THEN url END) AS url, count(*) AS views
      FROM wide GROUP BY dt, session_id)
GROUP BY ALL
"""

PRODUCT_FUNNEL = _with(_WASHED, _SPLIT) + """
, per AS (
  SELECT dt, new_session_id, min(ts) FILTER (WHERE event_id = 'productView') AS pv,
         max(ts) FILTER (WHERE event_id = 'submitOrder') AS ord
  FROM split GROUP BY ALL
),
cart AS (
  SELECT s.dt, s.new_session_id, min(s.ts) AS cart FROM split s
  JOIN per p ON p.dt = s.dt AND p.new_session_id = s.new_session_id
  WHERE s.event_id = 'addCart' AND s.ts >= p.pv GROUP BY ALL
)
SELECT p.dt, count(*) AS sessions, count(pv) AS step1, count(c.cart) AS step2,
       count(*) FILTER (WHERE ord >= c.cart) AS step3
FROM per p LEFT JOIN cart c ON c.dt = p.dt AND c.new_session_id = p.new_session_id
GROUP BY p.dt
"""

USER_RETENTION = """
WITH cohort AS (SELECT DISTINCT guid, dt AS cohort_dt FROM daily_users WHERE is_new = 1),
last AS (SELECT max(dt) AS m FROM daily_users),
active AS (SELECT DISTINCT guid, dt FROM daily_users)
SELECT c.cohort_dt, count(*) AS cohort_size,
  CASE WHEN strftime(CAST(c.cohort_dt AS DATE) + 1, '%Y-%m-%d') <= (SELECT m FROM last)
       THEN count(a1.guid) END AS retained_1,
  CASE WHEN strftime(CAST(c.cohort_dt AS DATE) + 3, '%Y-%m-%d') <= (SELECT m FROM last)
       THEN count(a3.guid) END AS retained_3,
  CASE WHEN strftime(CAST(c.cohort_dt AS DATE) + 7, '%Y-%m-%d') <= (SELECT m FROM last)
       THEN count(a7.guid) END AS retained_7
FROM cohort c
LEFT JOIN active a1 ON a1.guid = c.guid AND a1.dt = strftime(CAST(c.cohort_dt AS DATE) + 1, '%Y-%m-%d')
LEFT JOIN active a3 ON a3.guid = c.guid AND a3.dt = strftime(CAST(c.cohort_dt AS DATE) + 3, '%Y-%m-%d')
LEFT JOIN active a7 ON a7.guid = c.guid AND a7.dt = strftime(CAST(c.cohort_dt AS DATE) + 7, '%Y-%m-%d')
GROUP BY c.cohort_dt
"""

NEW_USER_FIRST_TOUCH = ("WITH RECURSIVE " + _with(
    *_CHAIN, _VIEWS.format(day=f"dt = '{DAY}'"), _WIDE)[5:] + f"""
, firsts AS (
  SELECT * FROM (
    SELECT w.*, row_number() OVER (PARTITION BY guid ORDER BY ts, session_id, url NULLS FIRST) AS rn
    FROM wide w WHERE guid IN (SELECT guid FROM daily_users
                               WHERE dt = '{DAY}' AND is_new = 1))
  WHERE rn = 1
)
SELECT f.guid, f.session_id, f.url, f.ref_type, f.ts,
       (SELECT min(province) FROM detail d WHERE d.dt = f.dt AND d.guid = f.guid
          AND d.session_id = f.session_id AND d.ts = f.ts) AS province
FROM firsts f
""")

LINE_COUNT_REPORT = """
SELECT host AS log_server_name,
       CASE WHEN regexp_full_match(name, '.*\\.[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN name[1:len(name) - 11] ELSE name END AS log_type,
       CASE WHEN regexp_full_match(name, '.*\\.[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN right(name, 10) END AS log_date,
       count(*) AS line_cnt
FROM (SELECT host, regexp_extract(path, '([^/]*)$', 1) AS name FROM log_lines)
GROUP BY ALL
"""

DAILY_LINE_TOTAL = f"""
SELECT '{DAY}' AS log_date,
       CAST(coalesce(sum(line_cnt), 0) AS BIGINT) AS total
FROM line_reports WHERE log_date = '{DAY}'
"""

DAILY_LINE_TOTAL_BY_TYPE = """
SELECT log_date, log_type, CAST(sum(line_cnt) AS BIGINT) AS total FROM line_reports GROUP BY ALL
"""

LINE_COUNT_RECONCILE = f"""
WITH rep AS (SELECT log_server_name, log_type, log_date, max(line_cnt) AS reported
             FROM line_reports GROUP BY ALL),
got AS ({LINE_COUNT_REPORT})
SELECT coalesce(r.log_server_name, g.log_server_name) AS log_server_name,
       coalesce(r.log_type, g.log_type) AS log_type, coalesce(r.log_date, g.log_date) AS log_date,
       r.reported, coalesce(g.line_cnt, 0) AS landed, r.reported - coalesce(g.line_cnt, 0) AS diff,
       CASE WHEN r.reported IS NULL THEN 'unreported'
            WHEN r.reported = coalesce(g.line_cnt, 0) THEN 'ok'
            WHEN r.reported > coalesce(g.line_cnt, 0) THEN 'missing_lines' ELSE 'extra_lines' END AS status
FROM rep r FULL JOIN got g ON r.log_server_name IS NOT DISTINCT FROM g.log_server_name
  AND r.log_type IS NOT DISTINCT FROM g.log_type AND r.log_date IS NOT DISTINCT FROM g.log_date
"""

_TS = """CASE WHEN json_type(line, '$.timestamp') IN ('UBIGINT', 'BIGINT')
         THEN coalesce(TRY_CAST(json_extract_string(line, '$.timestamp') AS BIGINT), 0)
         WHEN json_type(line, '$.timestamp') = 'VARCHAR'
           AND regexp_full_match(json_extract_string(line, '$.timestamp'), '[0-9]+')
         THEN coalesce(TRY_CAST(json_extract_string(line, '$.timestamp') AS BIGINT), 0) ELSE 0 END"""

INGEST_LOG_LINES = f"""
SELECT host, path, line_no,
       {', '.join(f"json_extract_string(line, '$.{k}') AS {k}" for k in
                  ['account', 'appid', 'appversion', 'carrier', 'deviceid', 'devicetype', 'eventid', 'ip'])},
       TRY_CAST(json_extract_string(line, '$.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(json_extract_string(line, '$.longitude') AS DOUBLE) AS longitude,
       {', '.join(f"json_extract_string(line, '$.{k}') AS {k}" for k in ['nettype', 'osname', 'osversion'])},
       TRY_CAST(json_extract(line, '$.properties') AS MAP(VARCHAR, VARCHAR)) AS properties,
       {', '.join(f"json_extract_string(line, '$.{k}') AS {k}" for k in ['releasechannel', 'resolution', 'sessionid'])},
       {_TS} AS "timestamp",
       strftime(make_timestamp(({_TS}) * 1000), '%Y-%m-%d') AS dt
FROM log_lines
WHERE NOT regexp_full_match(line, '\\s*') AND json_valid(line) AND json_type(line) = 'OBJECT'
"""

LOST_LINE_RANGES = """
WITH named AS (SELECT *, regexp_extract(path, '([^/]*)$', 1) AS name FROM (SELECT host, path, line_no FROM log_lines)),
files AS (
  SELECT host, path, CASE WHEN regexp_full_match(name, '.*\\.[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN name[1:len(name) - 11] END AS log_type,
         CASE WHEN regexp_full_match(name, '.*\\.[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN right(name, 10) END AS log_date,
         max(line_no) AS landed
  FROM named GROUP BY ALL
),
told AS (SELECT log_server_name AS host, log_type, log_date, max(line_cnt) AS told FROM line_reports GROUP BY ALL),
spans AS (
  SELECT f.host, f.path, f.log_type, f.log_date, greatest(landed, told) AS n
  FROM files f LEFT JOIN told t ON f.host = t.host AND f.log_type = t.log_type AND f.log_date = t.log_date
  UNION ALL
  SELECT t.host, NULL, t.log_type, t.log_date, told FROM told t ANTI JOIN files f
    ON f.host = t.host AND f.log_type = t.log_type AND f.log_date = t.log_date
),
numbers AS (SELECT s.*, unnest(range(1, n + 1)) AS line_no FROM spans s),
lost AS (
  SELECT *, line_no - row_number() OVER (PARTITION BY host, path, log_type, log_date ORDER BY line_no) AS run
  FROM numbers n ANTI JOIN log_lines l ON l.host = n.host AND l.path = n.path AND l.line_no = n.line_no
)
SELECT host, path, log_type, log_date, min(line_no) AS from_line, max(line_no) AS to_line, count(*) AS lines
FROM lost GROUP BY host, path, log_type, log_date, run
"""

RELATED_PRODUCTS = _with(_WASHED, _SPLIT) + """,
held AS (
  SELECT DISTINCT dt, new_session_id, properties['productId'] AS product_id FROM split
  WHERE event_id IN ('productView', 'addCart') AND properties['productId'] IS NOT NULL
),
pairs AS (
  SELECT a.product_id, b.product_id AS related_id, count(*) AS together
  FROM held a JOIN held b ON a.dt = b.dt AND a.new_session_id = b.new_session_id AND a.product_id <> b.product_id
  GROUP BY ALL
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY product_id ORDER BY together DESC, related_id) AS INT) AS rank FROM pairs)
SELECT product_id, rank, related_id, together,
       together / (SELECT count(*) FROM held h WHERE h.product_id = r.product_id) AS share
FROM ranked r WHERE rank <= 10
"""

TRAFFIC_CUBE = _DETAIL_WITH + """
SELECT dt, concat_ws(',', CASE WHEN grouping(province) = 0 THEN 'province' END, CASE WHEN grouping(os) = 0 THEN 'os' END,
                     CASE WHEN grouping(channel) = 0 THEN 'channel' END,
                     CASE WHEN grouping(app_version) = 0 THEN 'app_version' END) AS dims,
       province, os, channel, app_version, count(DISTINCT guid) AS users, count(DISTINCT device_id) AS devices,
       count(DISTINCT new_session_id) AS sessions, count(*) AS events,
       count(*) FILTER (event_id = 'pageView') AS page_views, count(*) FILTER (event_id = 'submitOrder') AS orders
FROM (SELECT *, lower(os_name) AS os, release_channel AS channel FROM detail)
GROUP BY dt, CUBE (province, os, channel, app_version)
"""

REPAIR_EVENT_DAYS = """
WITH kept AS (
  SELECT * EXCLUDE (dt, properties), list_sort(map_entries(properties)) AS entries, min(dt) AS filed_dt, count(*) AS deliveries
  FROM app_log
  WHERE trim(eventid, ' ') <> '' AND trim(sessionid, ' ') <> '' AND trim(deviceid, ' ') <> ''
    AND properties IS NOT NULL AND "timestamp" IS NOT NULL
  GROUP BY ALL
)
SELECT CASE WHEN trim(account, ' ') = '' THEN NULL ELSE account END AS account, appid AS app_id, appversion AS app_version,
       carrier, deviceid AS device_id, devicetype AS device_type, eventid AS event_id, ip, latitude, longitude,
       nettype AS net_type, osname AS os_name, osversion AS os_version, map_from_entries(entries) AS properties,
       releasechannel AS release_channel, resolution, sessionid AS session_id, "timestamp" AS ts,
       strftime(make_timestamp("timestamp" * 1000), '%Y-%m-%d') AS dt, filed_dt, deliveries
FROM kept
"""

CAMPAIGN_ORDER_CREDIT = _DETAIL_WITH + f"""
, ev AS (
  SELECT guid, ts, 1 AS goal, NULL AS kind, NULL AS id FROM detail WHERE event_id = 'submitOrder'
  UNION ALL
  SELECT guid, ts, 0, 'ad', properties['adId'] FROM detail WHERE event_id = 'adClick' AND properties['adId'] IS NOT NULL
  UNION ALL
  SELECT guid, ts, 0, 'promotion', properties['promotionId'] FROM detail
  WHERE event_id = 'promotionClick' AND properties['promotionId'] IS NOT NULL
),
placed AS (
  SELECT *, count(*) FILTER (WHERE goal = 1) OVER (PARTITION BY guid ORDER BY ts, goal ROWS UNBOUNDED PRECEDING) AS path,
         count(*) FILTER (WHERE goal = 1) OVER (PARTITION BY guid) AS goals FROM ev
),
touch AS (
  SELECT *, row_number() OVER (PARTITION BY guid, path ORDER BY ts, kind, id) AS i,
         count(*) OVER (PARTITION BY guid, path) AS n
  FROM placed WHERE goal = 0 AND path < goals
),
credit AS (
  SELECT '首次触点归因' AS attr_alg, kind, id, guid, path, 100.0::DOUBLE AS w FROM touch WHERE i = 1
  UNION ALL SELECT '末次触点归因', kind, id, guid, path, 100.0 FROM touch WHERE i = n
  UNION ALL SELECT '线性归因', kind, id, guid, path, 100.0::DOUBLE / n FROM touch
  UNION ALL SELECT '时间衰减归因', kind, id, guid, path, 200.0::DOUBLE * i / (n * (n + 1)) FROM touch
)
SELECT attr_alg, kind, id, sum(w) AS credit, count(*) AS touches, count(DISTINCT (guid, path)) AS orders
FROM credit GROUP BY ALL
"""

SESSION_FUNNEL_BY_CHANNEL = _with(_WASHED, _SPLIT) + """
, device AS (
  SELECT device_id, min(dt) AS first_dt, first(release_channel ORDER BY ts, release_channel NULLS LAST) AS channel
  FROM washed GROUP BY device_id
),
won AS (SELECT first_dt, channel, count(*) AS new_devices FROM device GROUP BY ALL),
per AS (
  SELECT dt, new_session_id, min(device_id) AS device_id, min(ts) FILTER (WHERE event_id = 'productView') AS pv,
         max(ts) FILTER (WHERE event_id = 'submitOrder') AS ord
  FROM split GROUP BY ALL
),
cart AS (
  SELECT s.dt, s.new_session_id, min(s.ts) AS cart FROM split s
  JOIN per p ON p.dt = s.dt AND p.new_session_id = s.new_session_id
  WHERE s.event_id = 'addCart' AND s.ts >= p.pv GROUP BY ALL
)
SELECT p.dt, d.first_dt, d.channel, any_value(w.new_devices) AS new_devices, count(*) AS sessions, count(pv) AS step1,
       count(c.cart) AS step2, count(*) FILTER (WHERE ord >= c.cart) AS step3
FROM per p JOIN device d ON d.device_id = p.device_id
JOIN won w ON w.first_dt = d.first_dt AND w.channel IS NOT DISTINCT FROM d.channel
LEFT JOIN cart c ON c.dt = p.dt AND c.new_session_id = p.new_session_id
GROUP BY p.dt, d.first_dt, d.channel
"""
