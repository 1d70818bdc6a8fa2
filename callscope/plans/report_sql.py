"""Reference SQL (DuckDB dialect) for the meeting report and its parts.

Each constant states in plain SQL what the matching job in :mod:`callscope.plans.report` and
:mod:`callscope.plans.quality` returns, over the landed tables registered as views under their
own names. The test suite runs them with DuckDB and compares results with the Spark jobs.
"""

from callscope.plans.ingest_sql import CHAINS, SCAN_MEETINGS

# Metric groups of the per-minute table and their fields.
QOS_GROUPS = {
    "audio_input": ("bitrate", "latency", "jitter", "avg_loss", "max_loss"),
    "audio_output": ("bitrate", "latency", "jitter", "avg_loss", "max_loss"),
    "video_input": ("resolution", "frame_rate", "bitrate", "latency", "jitter", "avg_loss", "max_loss"),
    "video_output": ("resolution", "frame_rate", "bitrate", "latency", "jitter", "avg_loss", "max_loss"),
    "as_input": ("resolution", "frame_rate", "bitrate", "latency", "jitter", "avg_loss", "max_loss"),
    "as_output": ("resolution", "frame_rate", "bitrate", "latency", "jitter", "avg_loss", "max_loss"),
    "cpu_usage": ("app_min_cpu_usage", "app_avg_cpu_usage", "app_max_cpu_usage", "system_max_cpu_usage"),
}

_FIELDS = ", ".join(f"{g}.{f} AS {g}_{f}" for g, fs in QOS_GROUPS.items() for f in fs)
_KEYS = ", ".join(f"{g}_{f}" for g, fs in QOS_GROUPS.items() for f in fs)

LATEST_LISTING = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY run_date DESC) AS rn
    FROM past_meetings) WHERE rn = 1
),
meetings AS (
  SELECT uuid, id AS meeting_id, host_id, user_name, user_email, start_time, end_time, duration,
         total_minutes, participants_count,
         CASE WHEN regexp_full_match(regexp_replace(custom_keys[1].value, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
              THEN TRY_CAST(regexp_replace(custom_keys[1].value, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS visit_id
  FROM latest
)"""

SIGNINS = """
signins AS (
  SELECT a.*,
         (dense_rank() OVER (PARTITION BY a.meeting_uuid ORDER BY a.page_no, a.page_pos) - 1)::INTEGER AS slot,
         CASE WHEN a.leave_reason IS NULL THEN NULL
              WHEN contains(a.leave_reason, 'disconnected') THEN 1 ELSE 0 END AS connection_failure
  FROM (SELECT DISTINCT * FROM attendees) a
),
signin_hosts AS (
  SELECT s.*, CASE WHEN s.id = l.host_id THEN 'Yes' ELSE 'No' END AS is_host
  FROM signins s LEFT JOIN latest l ON l.uuid = s.meeting_uuid
)"""

LANDED_SAMPLES = f"""
qm AS (SELECT DISTINCT * FROM qos_minutes),
series_slots AS (
  SELECT meeting_uuid, page_no, page_pos,
         (dense_rank() OVER (PARTITION BY meeting_uuid ORDER BY page_no, page_pos) - 1)::INTEGER AS slot
  FROM (SELECT DISTINCT meeting_uuid, page_no, page_pos FROM qm)
),
samples AS (
  SELECT u.meeting_uuid, u.meeting_id, ss.slot, u.page_no, u.page_pos, u.minute_no,
         u.date_time AS sample_time, u.metric_key, u.raw
  FROM (SELECT meeting_uuid, meeting_id, page_no, page_pos, minute_no, date_time, {_FIELDS} FROM qm)
       UNPIVOT (raw FOR metric_key IN ({_KEYS})) u
  JOIN series_slots ss USING (meeting_uuid, page_no, page_pos)
)"""

SCORING = """
key_first AS (
  SELECT meeting_uuid, slot, metric_key, min(minute_no) AS first_minute FROM samples GROUP BY ALL
),
admitted AS (
  SELECT meeting_uuid, slot, metric_key FROM key_first k
  WHERE first_minute = (SELECT min(minute_no) FROM samples s
                        WHERE s.meeting_uuid = k.meeting_uuid AND s.slot = k.slot)
),
valid_samples AS (
  SELECT s.* FROM samples s SEMI JOIN admitted a USING (meeting_uuid, slot, metric_key)
  WHERE s.raw <> ''
),
parsed AS (
  SELECT *,
    CASE WHEN ends_with(t, '%') AND regexp_full_match(left(t, length(t) - 1), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
           THEN left(t, length(t) - 1)
         WHEN NOT ends_with(t, '%') AND regexp_full_match(string_split_regex(t, '\\s+')[1], '[+-]?[0-9]+')
           THEN string_split_regex(t, '\\s+')[1] END AS num,
    CASE WHEN ends_with(t, '%') THEN '%' ELSE string_split_regex(t, '\\s+')[2] END AS unit0
  FROM (SELECT *, regexp_replace(raw, '^\\s+|\\s+$', '', 'g') AS t FROM valid_samples)
),
parsed_all AS (
  SELECT meeting_uuid, meeting_id, slot, metric_key, minute_no, raw,
         TRY_CAST(num AS DOUBLE) AS value, CASE WHEN num IS NOT NULL THEN unit0 END AS unit,
         TRY_CAST(num AS DECIMAL(20,6)) AS dec_value, num IS NOT NULL AS valid
  FROM parsed
),
reading_values AS (
  SELECT * FROM parsed_all
  WHERE metric_key NOT IN ('cpu_usage_app_min_cpu_usage', 'cpu_usage_app_avg_cpu_usage',
                           'cpu_usage_app_max_cpu_usage', 'cpu_usage_system_max_cpu_usage')
    AND NOT contains(metric_key, 'resolution')
),
quarantine AS (
  SELECT meeting_uuid, count(*) AS bad_readings, min(raw) AS example
  FROM reading_values WHERE NOT valid GROUP BY meeting_uuid
),
scored_keys AS (
  SELECT a.*, CASE
      WHEN contains(metric_key, '_loss') THEN 'loss'
      WHEN contains(metric_key, 'audio') AND contains(metric_key, 'bitrate') THEN 'audio_bitrate'
      WHEN contains(metric_key, 'video') AND contains(metric_key, 'bitrate') THEN 'video_bitrate'
      WHEN contains(metric_key, 'latency') THEN 'latency'
      WHEN contains(metric_key, 'jitter') THEN 'jitter'
      WHEN contains(metric_key, 'framerate') THEN 'framerate' END AS rule
  FROM admitted a
  WHERE metric_key NOT IN ('cpu_usage_app_min_cpu_usage', 'cpu_usage_app_avg_cpu_usage',
                           'cpu_usage_app_max_cpu_usage', 'cpu_usage_system_max_cpu_usage')
    AND NOT contains(metric_key, 'resolution')
    AND meeting_uuid NOT IN (SELECT meeting_uuid FROM quarantine)
),
stat_parts AS (
  SELECT k.meeting_uuid, k.slot, k.metric_key, k.rule,
         count(r.value) AS n, min(r.value) AS vmin, max(r.value) AS vmax, sum(r.dec_value) AS vsum,
         count(*) FILTER (WHERE CASE k.rule
             WHEN 'loss' THEN r.value > 4.0 WHEN 'audio_bitrate' THEN r.value < 40
             WHEN 'video_bitrate' THEN r.value < 400 WHEN 'latency' THEN r.value > 100
             WHEN 'jitter' THEN r.value > 60 WHEN 'framerate' THEN r.value < 18 END) AS bad
  FROM scored_keys k LEFT JOIN reading_values r USING (meeting_uuid, slot, metric_key)
  WHERE k.rule IS NOT NULL
  GROUP BY ALL
),
qos_stats AS (
  SELECT p.meeting_uuid,
         (SELECT max(meeting_id) FROM samples s WHERE s.meeting_uuid = p.meeting_uuid) AS meeting_id,
         p.slot, p.metric_key,
         split_part(p.metric_key, '_', 1) AS media, split_part(p.metric_key, '_', 2) AS direction,
         p.n::BIGINT AS n,
         CASE WHEN p.n > 0 THEN p.vmin END AS min,
         CASE WHEN p.n > 0 THEN round_even(p.vsum::DOUBLE / p.n * 100, 0) / 100 END AS avg_performance,
         CASE WHEN p.n > 0 THEN p.vmax END AS max,
         CASE WHEN p.n > 0 THEN p.bad::BIGINT END AS bad_mins,
         CASE WHEN p.n > 0 THEN round_even(p.bad / p.n * 100, 0) / 100 END AS bad_ratio,
         CASE WHEN p.n > 0 THEN
           (CASE WHEN p.rule = 'jitter' THEN round_even(p.bad / p.n * 100, 0) / 100 >= 0.4
                 ELSE round_even(p.bad / p.n * 100, 0) / 100 > 0.4 END)::INTEGER END AS poor_meeting
  FROM stat_parts p
)"""

SAMPLES = f"{LANDED_SAMPLES}, {SCORING}"

OCCURRENCE_FLAGS = """
paired AS (
  SELECT q.*, coalesce(h.is_host, 'No') AS side_is_host
  FROM qos_stats q LEFT JOIN signin_hosts h ON h.meeting_uuid = q.meeting_uuid AND h.slot = q.slot
),
flags AS (
  SELECT meeting_uuid,
    count(*) FILTER (WHERE poor_meeting = 1 AND contains(metric_key, 'audio')) AS audio_poor,
    count(*) FILTER (WHERE poor_meeting = 1 AND contains(metric_key, 'video')) AS video_poor,
    bool_or(poor_meeting = 1 AND contains(metric_key, 'audio') AND contains(metric_key, 'input') AND side_is_host = 'Yes') AS host_audio,
    bool_or(poor_meeting = 1 AND contains(metric_key, 'audio') AND contains(metric_key, 'input') AND side_is_host = 'No') AS attendee_audio,
    bool_or(poor_meeting = 1 AND contains(metric_key, 'video') AND contains(metric_key, 'input') AND side_is_host = 'Yes') AS host_video,
    bool_or(poor_meeting = 1 AND contains(metric_key, 'video') AND contains(metric_key, 'input') AND side_is_host = 'No') AS attendee_video
  FROM paired GROUP BY meeting_uuid
),
disc AS (
  SELECT meeting_uuid, coalesce(sum(connection_failure), 0)::BIGINT AS disconnections
  FROM signins GROUP BY meeting_uuid
)"""

_YES = "CASE WHEN coalesce({c}, false) THEN 'Yes' ELSE 'No' END"

_REPORT_ROWS = f"""
SELECT m.uuid, m.meeting_id, m.host_id, m.user_name, m.user_email, m.start_time, m.end_time,
       m.duration, m.total_minutes, m.participants_count, m.visit_id,
       coalesce(d.disconnections, 0)::BIGINT AS disconnections,
       {_YES.format(c="f.audio_poor >= 2")} AS audio_issues,
       {_YES.format(c="f.audio_poor >= 5")} AS severe_audio_issues,
       {_YES.format(c="f.host_audio")} AS host_audio_issues,
       {_YES.format(c="f.attendee_audio")} AS attendee_audio_issues,
       {_YES.format(c="f.video_poor >= 2")} AS video_issues,
       {_YES.format(c="f.video_poor >= 5")} AS severe_video_issues,
       {_YES.format(c="f.host_video")} AS host_video_issues,
       {_YES.format(c="f.attendee_video")} AS attendee_video_issues
FROM meetings m
LEFT JOIN disc d ON d.meeting_uuid = m.uuid
LEFT JOIN flags f ON f.meeting_uuid = m.uuid
"""

MEETING_REPORT = f"WITH {LATEST_LISTING}, {SIGNINS}, {SAMPLES}, {OCCURRENCE_FLAGS} {_REPORT_ROWS}"

_PARTICIPANT = '{"participants": [{"id": "VARCHAR", "leave_reason": "VARCHAR", "user_qos": ["JSON"]}]}'

# The landed tables as far as the report reads them, taken from the response pages instead.
PAGE_TABLES = f"""
{CHAINS},
meeting_arrays AS (
  SELECT run_date, request_key, page_no, json_transform(body, '{{"meetings": [{{"uuid": "VARCHAR", "user_name": "VARCHAR", "user_email": "VARCHAR"}}]}}').meetings AS arr
  FROM counted WHERE endpoint = 'meetings'
),
people AS (
  SELECT run_date, request_key AS request_user, page_no, (generate_subscripts(arr, 1) - 1)::INTEGER AS page_pos,
         unnest(arr).user_name AS user_name, unnest(arr).user_email AS user_email
  FROM meeting_arrays
),
latest AS (
  SELECT * FROM ({SCAN_MEETINGS}) JOIN people USING (run_date, request_user, page_no, page_pos)
  WHERE uuid IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY run_date DESC, request_user, page_no, page_pos) = 1
),
meetings AS (SELECT *, id AS meeting_id FROM latest),
records AS (
  SELECT endpoint, run_date, request_key AS meeting_uuid, page_no, generate_subscripts(arr, 1) AS pos, unnest(arr) AS p
  FROM (SELECT *, json_transform(body, '{_PARTICIPANT}').participants AS arr FROM counted
        WHERE endpoint IN ('participants', 'qos'))
),
numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY endpoint, meeting_uuid ORDER BY page_no, pos) - 1)::INTEGER AS slot
  FROM (SELECT * FROM records QUALIFY run_date = max(run_date) OVER (PARTITION BY endpoint, meeting_uuid))
),
signins AS (
  SELECT meeting_uuid, slot, nullif(p.id, '') AS id, contains(p.leave_reason, 'disconnected')::INTEGER AS connection_failure
  FROM numbered WHERE endpoint = 'participants'
),
signin_hosts AS (
  SELECT s.*, CASE WHEN s.id = l.host_id THEN 'Yes' ELSE 'No' END AS is_host
  FROM signins s LEFT JOIN latest l ON l.uuid = s.meeting_uuid
),
minutes AS (
  SELECT meeting_uuid, slot, generate_subscripts(p.user_qos, 1) - 1 AS minute_no, unnest(p.user_qos) AS minute
  FROM numbered WHERE endpoint = 'qos'
),
metric_groups AS (
  SELECT meeting_uuid, slot, minute_no, grp, json_extract(minute, '/' || grp) AS fields
  FROM (SELECT *, unnest(json_keys(minute)) AS grp FROM minutes)
),
samples AS (
  SELECT meeting_uuid, NULL::BIGINT AS meeting_id, slot, minute_no, grp || '_' || field AS metric_key,
         json_extract_string(fields, '/' || field) AS raw
  FROM (SELECT *, unnest(json_keys(fields)) AS field FROM metric_groups WHERE json_type(fields) = 'OBJECT')
  WHERE json_extract_string(fields, '/' || field) IS NOT NULL
)"""

REPORT_FROM_PAGES = f"WITH {PAGE_TABLES}, {SCORING}, {OCCURRENCE_FLAGS} {_REPORT_ROWS}"

RECOMMENDED_RANGE_IMPACT = f"""
WITH {LATEST_LISTING}, {SAMPLES},
recommended AS (
  SELECT k.meeting_uuid, k.slot, k.metric_key, k.rule, count(r.value) AS n,
         count(*) FILTER (WHERE CASE k.rule
             WHEN 'loss' THEN r.value > 5 WHEN 'audio_bitrate' THEN r.value < 60
             WHEN 'video_bitrate' THEN r.value < 600 WHEN 'latency' THEN r.value > 150
             WHEN 'jitter' THEN r.value > 40 WHEN 'framerate' THEN r.value < 18 END) AS bad
  FROM scored_keys k JOIN reading_values r USING (meeting_uuid, slot, metric_key)
  WHERE k.rule IS NOT NULL
  GROUP BY ALL
),
poor AS (
  SELECT meeting_uuid, metric_key, 'current' AS scoring FROM qos_stats WHERE poor_meeting = 1
  UNION ALL
  SELECT meeting_uuid, metric_key, 'recommended' FROM recommended
  WHERE round_even(bad / n * 100, 0) / 100 > 0.4 OR (rule = 'jitter' AND round_even(bad / n * 100, 0) / 100 = 0.4)
),
rows_wanted AS (
  SELECT * FROM (VALUES ('audio'), ('video')) m(media), (VALUES ('issues', 2), ('severe', 5)) l(level, least_series)
),
counts AS (
  SELECT w.media, w.level, w.least_series, l.uuid,
         count(*) FILTER (WHERE p.scoring = 'current') >= w.least_series AS current,
         count(*) FILTER (WHERE p.scoring = 'recommended') >= w.least_series AS recommended
  FROM rows_wanted w CROSS JOIN latest l LEFT JOIN poor p ON p.meeting_uuid = l.uuid AND contains(p.metric_key, w.media)
  GROUP BY w.media, w.level, w.least_series, l.uuid
)
SELECT media, level, count(*) AS occurrences, count(*) FILTER (WHERE current) AS current,
       count(*) FILTER (WHERE recommended) AS recommended, count(*) FILTER (WHERE current AND recommended) AS "both"
FROM counts GROUP BY media, level
"""

QOS_STATS = f"WITH {SAMPLES} SELECT * FROM qos_stats"

QOS_QUARANTINE = f"WITH {SAMPLES} SELECT meeting_uuid, bad_readings::BIGINT AS bad_readings, example FROM quarantine"


def _optional_scores(contains: str, bad_case: str, poor_cmp: str = ">") -> str:
    return f"""
WITH {SAMPLES},
opt AS (
  SELECT k.meeting_uuid, k.slot, k.metric_key,
         count(r.value) AS n, min(r.value) AS vmin, max(r.value) AS vmax, sum(r.dec_value) AS vsum,
         count(*) FILTER (WHERE {bad_case}) AS bad
  FROM admitted k LEFT JOIN (SELECT * FROM parsed_all WHERE valid) r USING (meeting_uuid, slot, metric_key)
  WHERE contains(k.metric_key, '{contains}') AND k.meeting_uuid NOT IN (SELECT meeting_uuid FROM quarantine)
  GROUP BY ALL
)
SELECT meeting_uuid, slot, metric_key, n::BIGINT AS n,
       CASE WHEN n > 0 THEN vmin END AS min,
       CASE WHEN n > 0 THEN round_even(vsum::DOUBLE / n * 100, 0) / 100 END AS avg_performance,
       CASE WHEN n > 0 THEN vmax END AS max,
       CASE WHEN n > 0 THEN bad::BIGINT END AS bad_mins,
       CASE WHEN n > 0 THEN round_even(bad / n * 100, 0) / 100 END AS bad_ratio,
       CASE WHEN n > 0 THEN (round_even(bad / n * 100, 0) / 100 {poor_cmp} 0.4)::INTEGER END AS poor_meeting
FROM opt
"""


_SAMPLE_COLS = "meeting_uuid, meeting_id, slot, metric_key, minute_no, sample_time, raw"

QOS_SAMPLES = f"WITH {SAMPLES} SELECT {_SAMPLE_COLS} FROM samples"

QOS_VALID_SAMPLES = f"WITH {SAMPLES} SELECT {_SAMPLE_COLS} FROM valid_samples"

QOS_WITHOUT_CPU = f"""WITH {SAMPLES} SELECT {_SAMPLE_COLS} FROM valid_samples
WHERE metric_key NOT IN ('cpu_usage_app_min_cpu_usage', 'cpu_usage_app_avg_cpu_usage',
                         'cpu_usage_app_max_cpu_usage', 'cpu_usage_system_max_cpu_usage')"""

READING_VALUES = f"""WITH {SAMPLES}
SELECT meeting_uuid, slot, metric_key, minute_no, raw, value, unit, valid FROM reading_values"""

QOS_SERIES = f"""WITH {SAMPLES}
SELECT a.meeting_uuid, (SELECT max(meeting_id) FROM samples s WHERE s.meeting_uuid = a.meeting_uuid) AS meeting_id,
       a.slot, a.metric_key,
       coalesce((SELECT list(raw ORDER BY minute_no) FROM samples s
                 WHERE s.meeting_uuid = a.meeting_uuid AND s.slot = a.slot AND s.metric_key = a.metric_key
                   AND s.raw <> ''), []) AS readings
FROM admitted a"""

QOS_RESOLUTION = f"""WITH {SAMPLES}
SELECT a.meeting_uuid, a.slot, a.metric_key,
       (SELECT arg_min(raw, minute_no) FROM samples s
        WHERE s.meeting_uuid = a.meeting_uuid AND s.slot = a.slot AND s.metric_key = a.metric_key
          AND s.raw <> '') AS resolution
FROM admitted a
WHERE contains(a.metric_key, 'resolution') AND a.meeting_uuid NOT IN (SELECT meeting_uuid FROM quarantine)"""

QOS_STATS_WITH_UNITS = f"""WITH {SAMPLES},
first_unit AS (
  SELECT meeting_uuid, slot, metric_key, arg_min(unit, minute_no) AS u FROM reading_values WHERE valid GROUP BY ALL
),
q AS (
  SELECT s.*, CASE WHEN contains(s.metric_key, '_loss') THEN '%' ELSE f.u END AS unit
  FROM qos_stats s LEFT JOIN first_unit f USING (meeting_uuid, slot, metric_key) WHERE s.n > 0
)
SELECT meeting_uuid, slot, metric_key,
       CASE WHEN unit = '%' THEN min::VARCHAR ELSE min::BIGINT::VARCHAR END || unit AS min_text,
       avg_performance::VARCHAR || unit AS avg_text,
       CASE WHEN unit = '%' THEN max::VARCHAR ELSE max::BIGINT::VARCHAR END || unit AS max_text
FROM q"""

CPU_USAGE_SCORES = _optional_scores(
    "cpu",
    "CASE WHEN contains(k.metric_key, 'max') THEN r.value > 70 ELSE r.value > 25 END",
)

FRAMERATE_SCORES = _optional_scores("frame_rate", "r.value < 18")

SCREEN_SHARE_SCORES = f"""WITH {SAMPLES}
SELECT meeting_uuid, count(*) AS share_series, count(*) FILTER (WHERE n > 0) AS scored_series,
       count(*) FILTER (WHERE poor_meeting = 1) AS poor_series
FROM qos_stats WHERE media = 'as' GROUP BY meeting_uuid"""

QOS_WITH_DURATION = f"""WITH {LATEST_LISTING}, {SAMPLES}
SELECT q.meeting_uuid, q.slot, q.metric_key, q.n, l.duration
FROM qos_stats q LEFT JOIN latest l ON l.uuid = q.meeting_uuid"""

PARTICIPANTS_WITH_QOS = f"""WITH {LATEST_LISTING}, {SIGNINS}, {SAMPLES}
SELECT coalesce(h.meeting_uuid, s.meeting_uuid) AS meeting_uuid, coalesce(h.slot, s.slot) AS slot, h.id,
       h.meeting_uuid IS NOT NULL AS has_signin, s.meeting_uuid IS NOT NULL AS has_series,
       coalesce(h.is_host, 'No') AS is_host
FROM signin_hosts h FULL JOIN series_slots s ON s.meeting_uuid = h.meeting_uuid AND s.slot = h.slot"""

SLOT_MATCH_AUDIT = f"""WITH {LATEST_LISTING}, {SIGNINS}, {SAMPLES},
series_ids AS (
  SELECT ss.meeting_uuid, ss.slot, q.participant_id
  FROM qm q JOIN series_slots ss USING (meeting_uuid, page_no, page_pos)
),
mismatch AS (
  SELECT s.meeting_uuid, s.slot
  FROM signins s JOIN series_ids i ON i.meeting_uuid = s.meeting_uuid AND i.slot = s.slot
  WHERE i.participant_id IS DISTINCT FROM s.id
  GROUP BY ALL
),
keys AS (SELECT meeting_uuid FROM signins UNION SELECT meeting_uuid FROM series_slots)
SELECT k.meeting_uuid,
       (SELECT count(*) FROM signins s WHERE s.meeting_uuid = k.meeting_uuid) AS signins,
       (SELECT count(*) FROM series_slots s WHERE s.meeting_uuid = k.meeting_uuid) AS series,
       (SELECT count(*) FROM mismatch m WHERE m.meeting_uuid = k.meeting_uuid) AS id_mismatches
FROM keys k"""

MEETINGS_WITH_QOS = f"""WITH {LATEST_LISTING}, {SAMPLES}
SELECT m.uuid, m.meeting_id, q.slot, q.metric_key, q.n, q.poor_meeting
FROM meetings m LEFT JOIN qos_stats q ON q.meeting_uuid = m.uuid"""

CONNECTION_FAILURES = f"""WITH {LATEST_LISTING}, {SIGNINS}
SELECT meeting_uuid, slot, leave_reason, connection_failure FROM signins"""

HOST_FLAGS = f"""WITH {LATEST_LISTING}, {SIGNINS}
SELECT meeting_uuid, slot, id, is_host FROM signin_hosts"""

_OCCURRENCES = f"WITH {LATEST_LISTING}, {SIGNINS}, {SAMPLES}, {OCCURRENCE_FLAGS}"

DISCONNECTIONS = f"""{_OCCURRENCES}
SELECT l.uuid, coalesce(d.disconnections, 0)::BIGINT AS disconnections
FROM latest l LEFT JOIN disc d ON d.meeting_uuid = l.uuid"""

MEDIA_ISSUES = f"""{_OCCURRENCES}
SELECT l.uuid, coalesce(f.audio_poor, 0)::BIGINT AS audio_poor, coalesce(f.video_poor, 0)::BIGINT AS video_poor,
       {_YES.format(c="f.audio_poor >= 2")} AS audio_issues, {_YES.format(c="f.video_poor >= 2")} AS video_issues
FROM latest l LEFT JOIN flags f ON f.meeting_uuid = l.uuid"""

SEVERE_MEDIA_ISSUES = f"""{_OCCURRENCES}
SELECT l.uuid, {_YES.format(c="f.audio_poor >= 5")} AS severe_audio_issues,
       {_YES.format(c="f.video_poor >= 5")} AS severe_video_issues
FROM latest l LEFT JOIN flags f ON f.meeting_uuid = l.uuid"""


def _side(flag: str, name: str) -> str:
    return f"""{_OCCURRENCES}
SELECT l.uuid, {_YES.format(c="f." + flag)} AS {name}
FROM latest l LEFT JOIN flags f ON f.meeting_uuid = l.uuid"""


HOST_AUDIO_ISSUES = _side("host_audio", "host_audio_issues")
HOST_VIDEO_ISSUES = _side("host_video", "host_video_issues")
ATTENDEE_AUDIO_ISSUES = _side("attendee_audio", "attendee_audio_issues")
ATTENDEE_VIDEO_ISSUES = _side("attendee_video", "attendee_video_issues")

MEETINGS_WITH_PARTICIPANTS = f"""WITH {LATEST_LISTING}, {SIGNINS}
SELECT m.uuid, m.meeting_id, m.host_id, m.visit_id, h.slot, h.id, h.device, h.version,
       h.connection_failure, h.is_host
FROM meetings m LEFT JOIN signin_hosts h ON h.meeting_uuid = m.uuid"""

BAD_MINUTE_STREAKS = f"""WITH {SAMPLES},
scored AS (
  SELECT r.meeting_uuid, r.slot, r.metric_key, r.minute_no,
         CASE q.rule WHEN 'loss' THEN r.value > 4.0 WHEN 'audio_bitrate' THEN r.value < 40
              WHEN 'video_bitrate' THEN r.value < 400 WHEN 'latency' THEN r.value > 100
              WHEN 'jitter' THEN r.value > 60 WHEN 'framerate' THEN r.value < 18 END AS bad
  FROM reading_values r JOIN scored_keys q USING (meeting_uuid, slot, metric_key)
  WHERE r.valid AND q.rule IS NOT NULL
),
islands AS (
  SELECT *, row_number() OVER (PARTITION BY meeting_uuid, slot, metric_key ORDER BY minute_no)
          - row_number() OVER (PARTITION BY meeting_uuid, slot, metric_key, bad ORDER BY minute_no) AS run
  FROM scored
),
runs AS (SELECT meeting_uuid, slot, metric_key, bad, run, count(*) AS len FROM islands GROUP BY ALL)
SELECT meeting_uuid, slot, metric_key, sum(len)::BIGINT AS readings,
       coalesce(sum(len) FILTER (WHERE bad), 0)::BIGINT AS bad_minutes,
       count(*) FILTER (WHERE bad) AS bad_runs,
       coalesce(max(len) FILTER (WHERE bad), 0)::BIGINT AS longest_bad_run
FROM runs GROUP BY ALL"""
