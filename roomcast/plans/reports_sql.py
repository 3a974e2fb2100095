"""DuckDB SQL stating what the log and panel reports return.

Each constant is a complete query over views named after the tables
(``activations``, ``sensors``, ``rooms``). They are written independently of
the Spark plans -- self-joins where the Spark code uses windows -- and the
tests compare the two on the same tables.
"""

# Leading/trailing ASCII white space, and the accepted event-time shape.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"
_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def valid_events_cte(cutoff: str | None = None) -> str:
    keep = f"AND CAST(try_strptime(t_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) <= TIMESTAMP '{cutoff}'" \
        if cutoff else ""
    return rf"""
trimmed AS (
  SELECT regexp_replace(time, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS t_text,
         regexp_replace(device, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS d_text,
         time AS raw_time, device AS raw_device, device_activated, received_at
  FROM activations),
valid AS (
  SELECT CAST(try_strptime(t_text, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS time,
         d_text AS device, device_activated, received_at
  FROM trimmed
  WHERE regexp_full_match(t_text, '{_SHAPE}')
    AND try_strptime(t_text, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND d_text <> '' {keep}),
b0 AS (SELECT min(time) AS lo, max(time) AS hi FROM valid),
bounds AS (
  SELECT CAST(lo AS DATE) AS origin, hour(lo) AS s0,
         date_diff('day', CAST(lo AS DATE), CAST(hi AS DATE)) * 24 + hour(hi) AS s1,
         CAST(floor((epoch_us(hi) - epoch_us(lo)) / 86400000000.0) AS BIGINT) AS d
  FROM b0),
grid AS (SELECT origin, s0 AS first_slot, greatest(s0 + 24 * (d + 1) - 1, s1) AS last_slot
         FROM bounds),
ev AS (
  SELECT v.*, CAST(date_diff('day', g.origin, CAST(v.time AS DATE)) * 24 + hour(v.time) AS BIGINT)
         AS hour_slot
  FROM valid v CROSS JOIN grid g),
rollup AS (
  SELECT device, hour_slot, min(time) AS earliest_activation, max(time) AS latest_activation,
         CAST(coalesce(sum(device_activated), 0) AS BIGINT) AS total_activations,
         count(*) AS n_events
  FROM ev GROUP BY device, hour_slot)"""


def _panel(cutoff: str | None = None, until: str = "") -> str:
    return valid_events_cte(cutoff) + f""",
devs AS (SELECT DISTINCT device FROM ev),
keys AS (
  SELECT device, CAST(unnest(generate_series(first_slot, last_slot)) AS BIGINT) AS hour_slot
  FROM devs CROSS JOIN grid),
panel AS (
  SELECT k.device, k.hour_slot,
         CAST(k.hour_slot % 24 AS INTEGER) AS hour_of_day,
         CAST(k.hour_slot % 168 AS INTEGER) AS hour_of_week,
         CAST(k.hour_slot // 24 AS INTEGER) AS day_num,
         CAST(k.hour_slot // 168 AS INTEGER) AS week_num,
         CAST((k.hour_slot % 168) // 7 AS INTEGER) AS day_of_week,
         r.earliest_activation, r.latest_activation, r.total_activations,
         CAST(r.n_events IS NOT NULL AS INTEGER) AS is_active
  FROM keys k LEFT JOIN rollup r ON r.device = k.device AND r.hour_slot = k.hour_slot
  {until})"""


PANEL_COLUMNS = ("device, hour_slot, hour_of_day, hour_of_week, day_num, week_num, day_of_week, "
                 "earliest_activation, latest_activation, total_activations, is_active")

INGEST_ACTIVATIONS_SQL = "WITH " + valid_events_cte() + """
SELECT time, device, device_activated, received_at FROM valid"""

VALUE_COUNTS_SQL = """
SELECT device_activated, count(*) AS count FROM activations
WHERE device_activated IS NOT NULL GROUP BY device_activated"""

PROFILE_ACTIVATIONS_SQL = """
WITH c AS (SELECT count(*) AS n, count(time) AS t, count(device) AS d,
                  count(device_activated) AS a, count(received_at) AS r FROM activations)
SELECT 1 AS position, 'time' AS column_name, 'string' AS type, t AS non_null, n AS rows FROM c
UNION ALL SELECT 2, 'device', 'string', d, n FROM c
UNION ALL SELECT 3, 'device_activated', 'bigint', a, n FROM c
UNION ALL SELECT 4, 'received_at', 'timestamp_ntz', r, n FROM c"""

INVALID_ACTIVATION_REPORT_SQL = "WITH " + valid_events_cte() + r""",
reasons AS (
  SELECT CASE WHEN raw_time IS NULL THEN 'null_time'
              WHEN NOT regexp_full_match(t_text, '""" + _SHAPE + r"""')
                   OR try_strptime(t_text, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
              WHEN raw_device IS NULL THEN 'null_device'
              WHEN d_text = '' THEN 'blank_device'
              ELSE 'valid' END AS reason
  FROM trimmed)
SELECT reason, count(*) AS rows FROM reasons GROUP BY reason"""

DEDUPE_ACTIVATIONS_SQL = "WITH " + valid_events_cte() + """
SELECT time, device, device_activated, min(received_at) AS received_at, count(*) AS copies
FROM valid GROUP BY time, device, device_activated"""

ARRIVAL_DELAY_PROFILE_SQL = "WITH " + valid_events_cte() + """,
d AS (
  SELECT device, time, received_at,
         CAST(floor((epoch_us(received_at) - epoch_us(time)) / 1000000.0) AS BIGINT) AS delay,
         EXISTS (SELECT 1 FROM valid o WHERE o.device = v.device AND o.time > v.time
                 AND o.received_at < v.received_at) AS ooo
  FROM valid v)
SELECT device, count(*) AS n_events, count(*) FILTER (WHERE delay > 3600) AS late_1h,
       count(*) FILTER (WHERE delay > 86400) AS late_24h, max(delay) AS max_delay_seconds,
       count(*) FILTER (WHERE ooo) AS out_of_order
FROM d GROUP BY device"""

EVENT_CALENDAR_SQL = "WITH " + valid_events_cte() + """
SELECT time, device, CAST(time AS DATE) AS date, CAST(hour(time) AS INTEGER) AS hour_of_day,
       CAST((isodow(time) - 1) * 24 + hour(time) AS INTEGER) AS hour_of_week, hour_slot
FROM ev"""

TIME_BOUNDS_SQL = "WITH " + valid_events_cte() + """,
rules AS (
  SELECT 'cover' AS grid, s0 AS first_slot, greatest(s0 + 24 * (d + 1) - 1, s1) AS last_slot FROM bounds
  UNION ALL SELECT 'span', s0, s0 + 24 * (d + 1) - 1 FROM bounds
  UNION ALL SELECT 'midnight', 0, 24 * (d + 1) - 1 FROM bounds),
nd AS (SELECT count(DISTINCT device) AS n_devices FROM valid)
SELECT r.grid, CAST(b.origin AS TIMESTAMP) AS origin, CAST(r.first_slot AS BIGINT) AS first_slot,
       CAST(r.last_slot AS BIGINT) AS last_slot,
       CAST(r.last_slot - r.first_slot + 1 AS BIGINT) AS n_slots, nd.n_devices,
       CAST((r.last_slot - r.first_slot + 1) * nd.n_devices AS BIGINT) AS n_rows,
       (SELECT count(*) FROM ev WHERE ev.hour_slot < r.first_slot OR ev.hour_slot > r.last_slot)
         AS events_outside
FROM rules r CROSS JOIN bounds b CROSS JOIN nd"""

HOURLY_ROLLUP_SQL = "WITH " + valid_events_cte() + """
SELECT device, hour_slot, earliest_activation, latest_activation, total_activations, n_events
FROM rollup"""

HOURLY_PANEL_SQL = "WITH " + _panel() + f"""
SELECT {PANEL_COLUMNS} FROM panel"""

PREVIEW_PANEL_HEAD_SQL = "WITH " + _panel() + f"""
SELECT {PANEL_COLUMNS} FROM panel ORDER BY device, hour_slot LIMIT 5"""


def _features() -> str:
    return """,
dd AS (SELECT device, day_num, avg(is_active) AS rate FROM panel GROUP BY device, day_num),
ddr AS (
  SELECT device, day_num, rate,
         CASE WHEN count(rate) OVER w = 7 THEN avg(rate) OVER w END AS rolling
  FROM dd WINDOW w AS (PARTITION BY device ORDER BY day_num
                       ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
fd AS (SELECT day_num, avg(is_active) AS rate FROM panel GROUP BY day_num),
fdr AS (
  SELECT day_num, rate, CASE WHEN count(rate) OVER w = 7 THEN avg(rate) OVER w END AS rolling
  FROM fd WINDOW w AS (ORDER BY day_num ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)),
feats AS (
  SELECT p.*,
         lw.is_active AS is_active_last_week,
         yd.is_active AS is_active_yesterday,
         avg(p.is_active) OVER (PARTITION BY p.device, p.hour_of_day ORDER BY p.hour_slot
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS daily_activation_rate,
         avg(p.is_active) OVER (PARTITION BY p.device, p.hour_of_week ORDER BY p.hour_slot
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS weekly_activation_rate,
         ddr.rate AS yesterdays_device_activation_rate,
         ddr.rolling AS last_weeks_device_activation_rate,
         fdr.rate AS yesterdays_all_device_activation_rate,
         fdr.rolling AS last_weeks_all_device_activation_rate
  FROM panel p
  LEFT JOIN panel lw ON lw.device = p.device AND lw.hour_slot = p.hour_slot - 168
  LEFT JOIN panel yd ON yd.device = p.device AND yd.hour_slot = p.hour_slot - 24
  LEFT JOIN ddr ON ddr.device = p.device AND ddr.day_num = p.day_num - 1
  LEFT JOIN fdr ON fdr.day_num = p.day_num - 1)"""


FEATURE_NAMES = ("is_active_last_week", "is_active_yesterday", "daily_activation_rate",
                 "weekly_activation_rate", "yesterdays_device_activation_rate",
                 "last_weeks_device_activation_rate", "yesterdays_all_device_activation_rate",
                 "last_weeks_all_device_activation_rate")

FEATURE_TABLE_SQL = "WITH " + _panel() + _features() + f"""
SELECT {PANEL_COLUMNS}, {', '.join(FEATURE_NAMES)} FROM feats"""

FEATURE_NULL_PROFILE_SQL = "WITH " + _panel() + _features() + ",\nprof AS (\n" + "\nUNION ALL\n".join(
    f"""  SELECT '{f}' AS feature, count(*) FILTER (WHERE {f} IS NULL) AS nulls, count(*) AS rows,
         max(hour_slot) FILTER (WHERE {f} IS NULL) AS last_null, max(hour_slot) AS max_slot,
         min(hour_slot) AS min_slot FROM feats""" for f in FEATURE_NAMES) + """)
SELECT feature, nulls, rows,
       CAST(CASE WHEN last_null IS NULL THEN min_slot
                 WHEN last_null < max_slot THEN last_null + 1 END AS BIGINT) AS first_full_slot
FROM prof"""

DAILY_DEVICE_RATES_SQL = "WITH " + _panel() + _features() + """
SELECT device, day_num, rate AS activation_rate, rolling AS rolling_7 FROM ddr"""

DAILY_FLEET_RATES_SQL = "WITH " + _panel() + _features() + """
SELECT day_num, rate AS activation_rate, rolling AS rolling_7 FROM fdr"""

HEATMAP_BY_WEEK_SQL = "WITH " + _panel() + """
SELECT device, hour_of_week, """ + ", ".join(
    f'max(CASE WHEN week_num = {w} THEN is_active END) AS "{w}"' for w in range(9)) + """
FROM panel GROUP BY device, hour_of_week"""

BUILDING_DAILY_OCCUPANCY_SQL = "WITH " + _panel() + """
SELECT r.building, p.day_num, count(*) AS sensor_hours, CAST(sum(p.is_active) AS BIGINT) AS active_hours,
       sum(p.is_active) / count(*) AS share
FROM panel p JOIN sensors s ON s.device = p.device JOIN rooms r ON r.room_id = s.room_id
GROUP BY r.building, p.day_num"""

ROOM_HOURLY_OCCUPANCY_SQL = "WITH " + _panel() + """
SELECT s.room_id, p.hour_slot, count(*) AS sensors, CAST(sum(p.is_active) AS BIGINT) AS active_sensors,
       CAST(sum(p.is_active) > 0 AS INTEGER) AS is_active
FROM panel p JOIN sensors s ON s.device = p.device
WHERE s.room_id IN (SELECT room_id FROM rooms)
GROUP BY s.room_id, p.hour_slot"""

FLEET_HOURLY_OCCUPANCY_SQL = "WITH " + _panel() + """
SELECT p.hour_slot, CAST(g.origin AS TIMESTAMP) + to_hours(p.hour_slot) AS time, count(*) AS devices,
       CAST(sum(p.is_active) AS BIGINT) AS active_devices, sum(p.is_active) / count(*) AS active_share
FROM panel p CROSS JOIN grid g GROUP BY p.hour_slot, g.origin"""

OCCUPANCY_BY_HOUR_OF_DAY_SQL = "WITH " + _panel() + """
SELECT device, hour_of_day, count(*) AS hours, CAST(sum(is_active) AS BIGINT) AS active_hours,
       sum(is_active) / count(*) AS rate
FROM panel GROUP BY device, hour_of_day"""

_WEEKDAY_HOUR = """,
wh AS (
  SELECT p.device, CAST(isodow(CAST(g.origin AS TIMESTAMP) + to_hours(p.hour_slot)) - 1 AS INTEGER)
           AS weekday, p.hour_of_day, count(*) AS hours, avg(p.is_active) AS rate
  FROM panel p CROSS JOIN grid g GROUP BY 1, 2, 3)"""

OCCUPANCY_BY_WEEKDAY_HOUR_SQL = "WITH " + _panel() + _WEEKDAY_HOUR + """
SELECT device, weekday, hour_of_day, hours, rate FROM wh"""

PEAK_HOURS_OF_WEEK_SQL = "WITH " + _panel() + _WEEKDAY_HOUR + """,
ranked AS (
  SELECT device, CAST(row_number() OVER (PARTITION BY device ORDER BY rate DESC,
                                         weekday * 24 + hour_of_day) AS INTEGER) AS rank,
         CAST(weekday * 24 + hour_of_day AS INTEGER) AS how, rate
  FROM wh)
SELECT device, rank, how, rate FROM ranked WHERE rank <= 3"""

OCCUPANCY_RUNS_SQL = "WITH " + _panel() + """,
starts AS (
  SELECT device, hour_slot, is_active,
         CASE WHEN lag(is_active) OVER (PARTITION BY device ORDER BY hour_slot) = is_active
              THEN 0 ELSE 1 END AS new_run
  FROM panel),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY device ORDER BY hour_slot) AS run_no FROM starts)
SELECT device, min(hour_slot) AS start_slot, max(hour_slot) AS end_slot, any_value(is_active) AS state,
       max(hour_slot) - min(hour_slot) + 1 AS hours
FROM runs GROUP BY device, run_no"""

DEVICE_DAILY_SPAN_SQL = "WITH " + valid_events_cte() + """
SELECT device, CAST(time AS DATE) AS date, min(time) AS first_event, max(time) AS last_event,
       count(*) AS events, count(DISTINCT hour(time)) AS active_hours
FROM valid GROUP BY device, CAST(time AS DATE)"""

DEVICE_SUMMARY_SQL = "WITH " + valid_events_cte() + """,
act AS (
  SELECT device, count(*) AS n_events, min(time) AS first_event, max(time) AS last_event,
         count(DISTINCT hour_slot) AS active_hours
  FROM ev GROUP BY device),
reg AS (SELECT s.device, s.room_id, r.building FROM sensors s LEFT JOIN rooms r ON r.room_id = s.room_id)
SELECT coalesce(a.device, g.device) AS device, g.device IS NOT NULL AS registered, g.room_id,
       g.building, coalesce(a.n_events, 0) AS n_events, a.first_event, a.last_event,
       coalesce(a.active_hours, 0) AS active_hours
FROM act a FULL OUTER JOIN reg g ON g.device = a.device"""

TAGGED_CUTOFF = "2025-06-23 23:59:59"


def _tagged(cutoff: str) -> str:
    h0 = (f"(SELECT CAST(date_diff('day', origin, CAST(TIMESTAMP '{cutoff}' AS DATE)) * 24 "
          f"+ hour(TIMESTAMP '{cutoff}') + CASE WHEN TIMESTAMP '{cutoff}' > "
          f"date_trunc('hour', TIMESTAMP '{cutoff}') THEN 1 ELSE 0 END AS BIGINT) FROM grid)")
    return _panel(cutoff) + f""",
h AS (SELECT {h0} AS h0),
tagged AS (
  SELECT {PANEL_COLUMNS}, 'train' AS type FROM panel WHERE hour_slot < (SELECT h0 FROM h)
  UNION ALL
  SELECT d.device, s.hour_slot, CAST(s.hour_slot % 24 AS INTEGER), CAST(s.hour_slot % 168 AS INTEGER),
         CAST(s.hour_slot // 24 AS INTEGER), CAST(s.hour_slot // 168 AS INTEGER),
         CAST((s.hour_slot % 168) // 7 AS INTEGER), NULL, NULL, NULL, NULL, 'predict'
  FROM devs d CROSS JOIN (SELECT CAST(unnest(generate_series(h0, h0 + 23)) AS BIGINT) AS hour_slot
                          FROM h) s)"""


TAGGED_PANEL_SQL = "WITH " + _tagged(TAGGED_CUTOFF) + f"""
SELECT {PANEL_COLUMNS}, type FROM tagged"""

OUTLOOK_CUTOFF = "2025-06-30 23:59:59"

WEEKLY_OCCUPANCY_OUTLOOK_SQL = "WITH " + _tagged(OUTLOOK_CUTOFF) + """
SELECT CAST(g.origin AS TIMESTAMP) + to_hours(t.hour_slot) AS time, t.device, t.hour_of_week,
       (SELECT avg(x.is_active) FROM tagged x WHERE x.type = 'train' AND x.device = t.device
          AND x.hour_of_week = t.hour_of_week) AS weekly_activation_rate,
       (SELECT count(*) FROM tagged x WHERE x.type = 'train' AND x.device = t.device
          AND x.hour_of_week = t.hour_of_week) AS weeks_seen
FROM tagged t CROSS JOIN grid g WHERE t.type = 'predict'"""

ROOM_DAILY_OCCUPANCY_SQL = "WITH " + _panel() + """,
rh AS (
  SELECT s.room_id, p.hour_slot, CAST(sum(p.is_active) > 0 AS INTEGER) AS is_active
  FROM panel p JOIN sensors s ON s.device = p.device
  WHERE s.room_id IN (SELECT room_id FROM rooms)
  GROUP BY s.room_id, p.hour_slot)
SELECT room_id, CAST(hour_slot // 24 AS INTEGER) AS day_num, count(*) AS room_hours,
       CAST(sum(is_active) AS BIGINT) AS active_hours, sum(is_active) / count(*) AS share
FROM rh GROUP BY 1, 2"""

DEVICE_SILENT_DAYS_SQL = "WITH " + _panel() + """,
days AS (SELECT device, day_num, sum(is_active) AS active_hours FROM panel GROUP BY 1, 2),
span AS (SELECT device, min(day_num) AS first_day, max(day_num) AS last_day
         FROM days WHERE active_hours > 0 GROUP BY device)
SELECT d.device, CAST(g.origin + d.day_num AS DATE) AS date, d.day_num
FROM days d JOIN span s ON s.device = d.device CROSS JOIN grid g
WHERE d.active_hours = 0 AND d.day_num BETWEEN s.first_day AND s.last_day"""
