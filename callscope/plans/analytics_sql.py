"""Reference SQL (DuckDB dialect) for the analyst reports in :mod:`callscope.plans.analytics`."""

from callscope.plans.report_sql import (
    LATEST_LISTING,
    MEETING_REPORT,
    OCCURRENCE_FLAGS,
    SAMPLES,
    SIGNINS,
)

_WITH_PARTICIPANTS = f"""WITH {LATEST_LISTING}, {SIGNINS},
mwp AS (
  SELECT m.uuid, m.meeting_id, m.start_time, h.slot, h.id, h.device, h.version, h.is_host
  FROM meetings m LEFT JOIN signin_hosts h ON h.meeting_uuid = m.uuid
),
total AS (SELECT count(*) AS t FROM latest)"""

TABLE_PROFILE = f"""WITH report AS ({MEETING_REPORT})
SELECT count(*) AS rows, count(DISTINCT meeting_id) AS distinct_meeting_ids,
       min(CAST(start_time AS DATE)) AS first_date, max(CAST(start_time AS DATE)) AS last_date
FROM report"""

MEETINGS_PER_MONTH = f"""WITH {LATEST_LISTING}
SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS meetings
FROM latest GROUP BY 1"""

SLOT_OCCUPANCY = f"""{_WITH_PARTICIPANTS}
SELECT slot, count(*) AS filled, (SELECT t FROM total) - count(*) AS empty,
       count(*) / (SELECT t FROM total) AS filled_share
FROM mwp WHERE slot IS NOT NULL GROUP BY slot"""

HOST_SHARE_BY_SLOT = f"""{_WITH_PARTICIPANTS}
SELECT slot, count(*) FILTER (WHERE is_host = 'Yes') AS host, count(*) FILTER (WHERE is_host = 'No') AS non_host,
       count(*) FILTER (WHERE is_host = 'Yes') / (SELECT t FROM total) AS host_share,
       count(*) FILTER (WHERE is_host = 'No') / (SELECT t FROM total) AS non_host_share
FROM mwp WHERE slot IS NOT NULL GROUP BY slot"""

DEVICE_SHARE_BY_SLOT = f"""{_WITH_PARTICIPANTS}
SELECT slot, device, count(*) AS signins, count(*) / sum(count(*)) OVER (PARTITION BY slot) AS share
FROM mwp WHERE slot BETWEEN 0 AND 2 GROUP BY slot, device"""

KNOWN_DEVICE_SHARE = f"""{_WITH_PARTICIPANTS}
SELECT slot, device, count(*) AS signins, count(*) / sum(count(*)) OVER (PARTITION BY slot) AS share
FROM mwp WHERE slot BETWEEN 0 AND 2 AND device IS NOT NULL
  AND lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')) <> 'unknown'
GROUP BY slot, device"""

GUEST_TREND = f"""{_WITH_PARTICIPANTS}
SELECT CAST(date_trunc('month', start_time) AS DATE) AS month, count(*) AS signins,
       count(*) FILTER (WHERE lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')) = 'unknown') AS guests,
       count(*) FILTER (WHERE lower(regexp_replace(device, '^\\s+|\\s+$', '', 'g')) = 'unknown') / count(*) AS guest_share
FROM mwp WHERE slot IS NOT NULL GROUP BY 1"""

_VERSION_MM = """CASE WHEN length(version) - length(replace(version, '.', '')) >= 2
     THEN split_part(version, '.', 1) || '.' || split_part(version, '.', 2) ELSE version END"""

VERSION_SHARE_BY_SLOT = f"""{_WITH_PARTICIPANTS}
SELECT slot, {_VERSION_MM} AS version_mm, count(*) AS signins,
       count(*) / sum(count(*)) OVER (PARTITION BY slot) AS share
FROM mwp WHERE slot BETWEEN 0 AND 2 GROUP BY 1, 2"""

_INPUT_SERIES = f"""WITH {LATEST_LISTING}, {SIGNINS}, {SAMPLES},
ser AS (
  SELECT q.media, q.poor_meeting, s.device, s.version, s.network_type, s.data_center
  FROM qos_stats q LEFT JOIN signins s ON s.meeting_uuid = q.meeting_uuid AND s.slot = q.slot
  WHERE q.n > 0 AND contains(q.metric_key, 'input')
    AND (contains(q.metric_key, 'audio') OR contains(q.metric_key, 'video'))
)"""

QUALITY_BY_DEVICE_VERSION = f"""{_INPUT_SERIES}
SELECT media, device, {_VERSION_MM} AS version_mm, count(*) AS series,
       count(*) FILTER (WHERE poor_meeting = 1) AS poor, count(*) FILTER (WHERE poor_meeting = 1) / count(*) AS poor_share
FROM ser GROUP BY 1, 2, 3"""

QUALITY_BY_NETWORK = f"""{_INPUT_SERIES}
SELECT media, network_type, data_center, count(*) AS series,
       count(*) FILTER (WHERE poor_meeting = 1) AS poor, count(*) FILTER (WHERE poor_meeting = 1) / count(*) AS poor_share
FROM ser GROUP BY 1, 2, 3"""

HOST_ISSUE_RANKING = f"""WITH report AS ({MEETING_REPORT}),
h AS (
  SELECT host_id, count(*) AS meetings,
         count(*) FILTER (WHERE audio_issues = 'Yes' OR video_issues = 'Yes') AS issue_meetings
  FROM report GROUP BY host_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY issue_meetings DESC, host_id) AS INTEGER) AS rank, host_id, meetings,
         issue_meetings, issue_meetings / meetings AS issue_share
  FROM h) WHERE rank <= 20"""

RECURRING_ROOM_QUALITY = f"""WITH report AS ({MEETING_REPORT})
SELECT meeting_id, count(*) AS occurrences,
       count(*) FILTER (WHERE audio_issues = 'Yes' OR video_issues = 'Yes') AS issue_occurrences,
       count(*) FILTER (WHERE severe_audio_issues = 'Yes' OR severe_video_issues = 'Yes') AS severe_occurrences,
       sum(disconnections)::BIGINT AS disconnections, min(start_time) AS first_start, max(start_time) AS last_start
FROM report GROUP BY meeting_id HAVING count(*) >= 2"""

WEEKLY_QUALITY_TREND = f"""WITH report AS ({MEETING_REPORT})
SELECT host_id, CAST(date_trunc('week', start_time) AS DATE) AS week, count(*) AS occurrences,
       count(*) FILTER (WHERE audio_issues = 'Yes') AS audio_issue_occurrences,
       count(*) FILTER (WHERE video_issues = 'Yes') AS video_issue_occurrences,
       count(*) FILTER (WHERE audio_issues = 'Yes' OR video_issues = 'Yes') AS issue_occurrences,
       count(*) FILTER (WHERE audio_issues = 'Yes' OR video_issues = 'Yes') / count(*) AS issue_share
FROM report GROUP BY 1, 2"""

LANDING_LAG_PROFILE = f"""WITH {LATEST_LISTING},
recs AS (
  SELECT 'meetings' AS source, date_diff('day', CAST(l.start_time AS DATE), r.run_date) AS lag_days
  FROM (SELECT DISTINCT run_date, uuid FROM past_meetings) r JOIN latest l USING (uuid)
  UNION ALL
  SELECT 'qos', date_diff('day', CAST(l.start_time AS DATE), q.run_date)
  FROM (SELECT DISTINCT run_date, meeting_uuid, page_no, page_pos FROM qos_minutes) q
  JOIN latest l ON l.uuid = q.meeting_uuid
)
SELECT source, CAST(lag_days AS INTEGER) AS lag_days, count(*) AS records FROM recs GROUP BY 1, 2"""

PARTICIPANT_IDENTITY_GROUPS_CHECK = f"""WITH {LATEST_LISTING}, {SIGNINS}
SELECT meeting_uuid, slot, id, lower(regexp_replace(mac_addr, '^\\s+|\\s+$', '', 'g')) AS mac FROM signins"""

NULL_PROFILE_COLUMNS = """
SELECT table_name, column_name FROM information_schema.columns
WHERE table_name IN ('attendees', 'past_meetings')"""


def _nulls(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, column_name, (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS rows,
       nulls, nulls / (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS null_share
FROM (UNPIVOT (SELECT sum(CASE WHEN COLUMNS(*) IS NULL THEN 1 ELSE 0 END)::BIGINT
               FROM (SELECT DISTINCT * FROM {table}))
      ON COLUMNS(*) INTO NAME column_name VALUE nulls)"""


NULL_PROFILE = _nulls("attendees") + "\nUNION ALL\n" + _nulls("past_meetings")
