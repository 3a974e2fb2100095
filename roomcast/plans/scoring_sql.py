"""DuckDB SQL stating what the submission and evaluation-run jobs return."""

from roomcast.plans.reports_sql import WHITESPACE_CLASS, valid_events_cte

_ACCEPTED = rf"""
subs AS (
  SELECT submission_id, team, method, cutoff,
         CASE WHEN cutoff > date_trunc('hour', cutoff)
              THEN date_trunc('hour', cutoff) + INTERVAL 1 HOUR
              ELSE date_trunc('hour', cutoff) END AS first_hour
  FROM submissions),
rows AS (
  SELECT f.submission_id, f.time, regexp_replace(f.device, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS device,
         f.activation_predicted, s.first_hour,
         (f.activation_predicted IS NULL OR f.activation_predicted NOT IN (0, 1)) AS bad_value,
         NOT (f.time = date_trunc('hour', f.time)
              AND f.time BETWEEN s.first_hour AND s.first_hour + INTERVAL 23 HOUR) AS bad_time
  FROM submitted_forecasts f JOIN subs s ON s.submission_id = f.submission_id),
keys AS (
  SELECT submission_id, time, device, min(activation_predicted) AS lo,
         max(activation_predicted) AS hi, count(*) AS copies, any_value(first_hour) AS first_hour
  FROM rows WHERE NOT bad_value AND NOT bad_time GROUP BY submission_id, time, device),
accepted AS (
  SELECT submission_id, time, device, CAST(lo AS INTEGER) AS activation_predicted, first_hour
  FROM keys WHERE lo = hi)"""

VALIDATE_SUBMISSIONS_SQL = "WITH " + _ACCEPTED + """,
per_row AS (
  SELECT submission_id, count(*) AS rows, count(*) FILTER (WHERE bad_value) AS bad_value_rows,
         count(*) FILTER (WHERE bad_time) AS bad_time_rows, count(DISTINCT device) AS devices
  FROM rows GROUP BY submission_id),
per_key AS (
  SELECT submission_id, count(*) FILTER (WHERE lo = hi) AS accepted_keys,
         coalesce(sum(copies - 1) FILTER (WHERE lo = hi), 0) AS repeat_rows,
         count(*) FILTER (WHERE lo <> hi) AS conflict_keys
  FROM keys GROUP BY submission_id)
SELECT s.submission_id, coalesce(r.rows, 0) AS rows, coalesce(k.accepted_keys, 0) AS accepted_keys,
       CAST(coalesce(k.repeat_rows, 0) AS BIGINT) AS repeat_rows,
       coalesce(k.conflict_keys, 0) AS conflict_keys,
       coalesce(r.bad_value_rows, 0) AS bad_value_rows, coalesce(r.bad_time_rows, 0) AS bad_time_rows,
       CAST(24 * coalesce(r.devices, 0) - coalesce(k.accepted_keys, 0) AS BIGINT) AS missing_keys
FROM submissions s LEFT JOIN per_row r ON r.submission_id = s.submission_id
LEFT JOIN per_key k ON k.submission_id = s.submission_id"""

_SCORED = "WITH " + valid_events_cte() + "," + _ACCEPTED + """,
devs AS (SELECT DISTINCT device FROM ev),
scored AS (
  SELECT a.*,
         CASE WHEN d.device IS NOT NULL AND
                   date_diff('day', g.origin, CAST(a.time AS DATE)) * 24 + hour(a.time)
                     BETWEEN g.first_slot AND g.last_slot
              THEN CAST(r.device IS NOT NULL AS INTEGER) END AS observed
  FROM accepted a CROSS JOIN grid g
  LEFT JOIN devs d ON d.device = a.device
  LEFT JOIN rollup r ON r.device = a.device
       AND r.hour_slot = date_diff('day', g.origin, CAST(a.time AS DATE)) * 24 + hour(a.time))"""

SCORE_FORECAST_SQL = _SCORED + """,
c AS (
  SELECT submission_id, count(*) FILTER (WHERE observed IS NOT NULL) AS n_scored,
         count(*) FILTER (WHERE observed IS NULL) AS n_unscored,
         count(*) FILTER (WHERE activation_predicted = 1 AND observed = 1) AS tp,
         count(*) FILTER (WHERE activation_predicted = 1 AND observed = 0) AS fp,
         count(*) FILTER (WHERE activation_predicted = 0 AND observed = 1) AS fn,
         count(*) FILTER (WHERE activation_predicted = 0 AND observed = 0) AS tn
  FROM scored GROUP BY submission_id)
SELECT s.submission_id, coalesce(n_scored, 0) AS n_scored, coalesce(n_unscored, 0) AS n_unscored,
       coalesce(tp, 0) AS tp, coalesce(fp, 0) AS fp, coalesce(fn, 0) AS fn, coalesce(tn, 0) AS tn,
       CASE WHEN n_scored > 0 THEN (tp + tn) / n_scored END AS accuracy
FROM submissions s LEFT JOIN c ON c.submission_id = s.submission_id"""

FORECAST_ACCURACY_BY_LEAD_HOUR_SQL = _SCORED + """
SELECT s.method, CAST(date_diff('hour', x.first_hour, x.time) AS INTEGER) AS lead_hour,
       count(*) AS n_scored, avg(CAST(x.activation_predicted = x.observed AS INTEGER)) AS accuracy
FROM scored x JOIN submissions s ON s.submission_id = x.submission_id
WHERE x.observed IS NOT NULL GROUP BY 1, 2"""

SUBMISSION_LEADERBOARD_SQL = _SCORED + rf""",
c AS (
  SELECT submission_id, count(*) AS n_scored,
         avg(CAST(activation_predicted = observed AS INTEGER)) AS accuracy
  FROM scored WHERE observed IS NOT NULL GROUP BY submission_id)
SELECT CAST(row_number() OVER (ORDER BY c.accuracy DESC, c.n_scored DESC, c.submission_id) AS INTEGER)
         AS rank,
       c.submission_id, regexp_replace(s.team, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS team, c.accuracy,
       c.n_scored
FROM c JOIN submissions s ON s.submission_id = c.submission_id"""

ACCURACY_BY_ROOM_TYPE_SQL = _SCORED + """,
known AS (SELECT s.device, r.room_type FROM sensors s JOIN rooms r ON r.room_id = s.room_id)
SELECT k.room_type, count(*) AS n_scored,
       avg(CAST(x.activation_predicted = x.observed AS INTEGER)) AS accuracy,
       avg(x.observed) AS positive_share
FROM scored x LEFT JOIN known k ON k.device = x.device
WHERE x.observed IS NOT NULL GROUP BY k.room_type"""

FORECAST_JSON_SQL = "WITH " + _ACCEPTED + """
SELECT submission_id, device,
       '[' || string_agg('{"time":"' || strftime(time, '%Y-%m-%d %H:%M:%S') ||
                         '","activation_predicted":' || activation_predicted || '}', ','
                         ORDER BY time) || ']' AS forecast,
       CAST(count(*) AS INTEGER) AS hours
FROM accepted GROUP BY submission_id, device"""

_COUNTS = """
counts AS (
  SELECT {g}, score AS threshold, count(*) FILTER (WHERE is_active = 1) AS pos,
         count(*) FILTER (WHERE is_active = 0) AS neg
  FROM scored_hours WHERE score IS NOT NULL GROUP BY {g}, score),
tot AS (SELECT {g}, sum(pos) AS P, sum(neg) AS N FROM counts GROUP BY {g})"""

ROC_CURVE_SQL = "WITH " + _COUNTS.format(g="run_id") + """
SELECT c.run_id, c.threshold,
       CASE WHEN t.P > 0 AND t.N > 0 THEN
         (SELECT sum(neg) FROM counts d WHERE d.run_id = c.run_id AND d.threshold >= c.threshold) / t.N
       END AS fpr,
       CASE WHEN t.P > 0 AND t.N > 0 THEN
         (SELECT sum(pos) FROM counts d WHERE d.run_id = c.run_id AND d.threshold >= c.threshold) / t.P
       END AS tpr
FROM counts c JOIN tot t ON t.run_id = c.run_id"""


def _auc(g: str) -> str:
    on = " AND ".join(f"p.{c} = n.{c}" for c in g.split(", "))
    return "WITH " + f"""
s AS (SELECT {g}, is_active, score FROM scored_hours WHERE score IS NOT NULL),
cls AS (SELECT {g}, count(*) FILTER (WHERE is_active = 1) AS n_pos,
               count(*) FILTER (WHERE is_active = 0) AS n_neg FROM s GROUP BY {g}),
pairs AS (
  SELECT {', '.join('p.' + c for c in g.split(', '))},
         sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
  FROM s p JOIN s n ON {on} AND p.is_active = 1 AND n.is_active = 0
  GROUP BY {', '.join('p.' + c for c in g.split(', '))})
SELECT {', '.join('c.' + x for x in g.split(', '))}, c.n_pos, c.n_neg,
       CASE WHEN c.n_pos > 0 AND c.n_neg > 0 THEN p.w / (c.n_pos * c.n_neg) END AS auc
FROM cls c LEFT JOIN pairs p ON {' AND '.join(f'p.{x} = c.{x}' for x in g.split(', '))}"""


ROC_AUC_SQL = _auc("run_id")
ROC_AUC_BY_DEVICE_SQL = _auc("run_id, device")

THRESHOLD_METRICS_SQL = """
WITH c AS (
  SELECT run_id, count(*) FILTER (WHERE score > 0.5 AND is_active = 1) AS tp,
         count(*) FILTER (WHERE score > 0.5 AND is_active = 0) AS fp,
         count(*) FILTER (WHERE score <= 0.5 AND is_active = 1) AS fn,
         count(*) FILTER (WHERE score <= 0.5 AND is_active = 0) AS tn
  FROM scored_hours WHERE score IS NOT NULL GROUP BY run_id)
SELECT run_id, tp, fp, fn, tn,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c"""

SUBMISSION_QUARANTINE_SQL = "WITH " + _ACCEPTED + rf""",
raw AS (
  SELECT f.submission_id, f.time, f.device AS raw_device,
         regexp_replace(f.device, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g') AS device, f.activation_predicted,
         (f.activation_predicted IS NULL OR f.activation_predicted NOT IN (0, 1)) AS bad_value,
         NOT (f.time = date_trunc('hour', f.time)
              AND f.time BETWEEN s.first_hour AND s.first_hour + INTERVAL 23 HOUR) AS bad_time
  FROM submitted_forecasts f JOIN subs s ON s.submission_id = f.submission_id),
flagged AS (
  SELECT r.*, k.lo <> k.hi AS in_conflict
  FROM raw r LEFT JOIN keys k ON k.submission_id = r.submission_id AND k.time = r.time
       AND k.device = r.device)
SELECT submission_id, time, raw_device AS device, activation_predicted,
       CASE WHEN bad_value THEN 'bad_value' WHEN bad_time THEN 'bad_time' ELSE 'conflict' END AS reason
FROM flagged WHERE bad_value OR bad_time OR coalesce(in_conflict, false)"""
