"""DuckDB SQL stating what the forecast-request jobs return."""

from roomcast.plans.reports_sql import WHITESPACE_CLASS, valid_events_cte

_FIRST_HOUR = ("CASE WHEN cutoff > date_trunc('hour', cutoff) "
               "THEN date_trunc('hour', cutoff) + INTERVAL 1 HOUR ELSE date_trunc('hour', cutoff) END")

HORIZON_START_SQL = f"""
SELECT request_id, cutoff, {_FIRST_HOUR} AS first_hour,
       date_trunc('hour', cutoff) + INTERVAL 1 HOUR AS first_hour_strict
FROM forecast_requests"""

_NORMALIZED = rf"""
norm AS (
  SELECT request_id, requested_at, cutoff,
         CASE WHEN devices IS NULL THEN NULL ELSE
           list_sort(list_distinct(list_transform(devices,
             lambda x: regexp_replace(x, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')))) END AS devices
  FROM forecast_requests)"""

HORIZON_GRID_SQL = "WITH " + valid_events_cte() + "," + _NORMALIZED + f""",
seen AS (SELECT device, min(time) AS first_seen FROM valid GROUP BY device),
listed AS (
  SELECT DISTINCT n.request_id, n.cutoff, u.device
  FROM norm n, unnest(n.devices) AS u(device)
  WHERE n.devices IS NOT NULL),
wanted AS (
  SELECT l.request_id, l.cutoff, l.device FROM listed l JOIN seen s ON s.device = l.device
  WHERE s.first_seen <= l.cutoff
  UNION ALL
  SELECT n.request_id, n.cutoff, s.device FROM norm n JOIN seen s ON s.first_seen <= n.cutoff
  WHERE n.devices IS NULL),
hours AS (SELECT CAST(unnest(generate_series(0, 23)) AS INTEGER) AS lead_hour)
SELECT w.request_id, w.device,
       ({_FIRST_HOUR.replace('cutoff', 'w.cutoff')}) + to_hours(h.lead_hour) AS time,
       CAST(date_diff('day', g.origin, CAST(({_FIRST_HOUR.replace('cutoff', 'w.cutoff')})
            + to_hours(h.lead_hour) AS DATE)) * 24
            + hour(({_FIRST_HOUR.replace('cutoff', 'w.cutoff')}) + to_hours(h.lead_hour)) AS BIGINT)
         AS hour_slot,
       h.lead_hour
FROM wanted w CROSS JOIN hours h CROSS JOIN grid g"""

REQUEST_RETRIES_SQL = "WITH " + _NORMALIZED + """,
keyed AS (SELECT *, CASE WHEN devices IS NULL THEN NULL ELSE array_to_string(devices, chr(31)) || '#' || len(devices) END AS set_key FROM norm),
firsts AS (
  SELECT request_id,
         first_value(request_id) OVER (PARTITION BY cutoff, set_key ORDER BY requested_at, request_id)
           AS first_request_id,
         count(*) OVER (PARTITION BY cutoff, set_key) AS group_size
  FROM keyed)
SELECT request_id, first_request_id, request_id <> first_request_id AS is_retry, group_size
FROM firsts"""
