"""Reference SQL (DuckDB dialect) for the stored-format jobs in :mod:`callscope.plans.stored`."""

from callscope.plans.listings_sql import PRUNE_COLUMNS
from callscope.plans.report_sql import LATEST_LISTING, MEETING_REPORT, QOS_SERIES, SAMPLES, SIGNINS

EXPORT_REPORT_CSV = MEETING_REPORT

SCORE_STORED_BATCH = MEETING_REPORT

WRITE_REPORT_CSV = PRUNE_COLUMNS

READ_QOS_ARCHIVE = f"SELECT meeting_uuid, slot, metric_key, readings FROM ({QOS_SERIES})"

REPLAY_QOS_ARCHIVE = f"""WITH {SAMPLES}
SELECT * FROM qos_stats WHERE meeting_uuid IN (SELECT uuid FROM past_meetings)"""

WIDE_TO_LONG = f"""WITH {LATEST_LISTING}, {SIGNINS}
SELECT m.uuid, h.slot, h.id, h.device, h.version, h.connection_failure, h.is_host
FROM meetings m JOIN signin_hosts h ON h.meeting_uuid = m.uuid WHERE h.slot <= 2"""

_SIGNIN_COLUMNS = """id user_id user_name device ip_address internal_ip_addresses location network_type microphone
speaker camera data_center full_data_center connection_type join_time leave_time share_application share_desktop
share_whiteboard recording pc_name domain mac_addr harddisk_id version status role leave_reason""".split()

REPLAY_SIGNIN_ARCHIVE = f"""WITH {LATEST_LISTING}, {SIGNINS}
SELECT m.uuid, m.meeting_id, m.host_id, s.slot, {", ".join(f"s.{c}" for c in _SIGNIN_COLUMNS)}
FROM meetings m LEFT JOIN signins s ON s.meeting_uuid = m.uuid"""

EXPORT_WIDE_SLOTS = f"""WITH {LATEST_LISTING}, {SIGNINS}, {SAMPLES},
series AS (
  SELECT meeting_uuid, slot, count(*) AS series, count(*) FILTER (poor_meeting = 1) AS poor_series
  FROM qos_stats WHERE n > 0 AND slot <= 8 GROUP BY ALL
),
slots AS (SELECT * FROM signin_hosts WHERE slot <= 8)
SELECT m.uuid, coalesce(h.slot, q.slot) AS slot, h.id, h.user_name, h.join_time, h.device, h.version,
       h.connection_failure, coalesce(h.is_host, 'No') AS is_host, coalesce(series, 0) AS series,
       coalesce(poor_series, 0) AS poor_series
FROM slots h FULL JOIN series q ON q.meeting_uuid = h.meeting_uuid AND q.slot = h.slot
JOIN meetings m ON m.uuid = coalesce(h.meeting_uuid, q.meeting_uuid)"""

WRITE_RAW_ARCHIVE = f"""WITH {SAMPLES},
series_day AS (
  SELECT ss.meeting_uuid, ss.slot, max(q.run_date) AS run_date
  FROM qm q JOIN series_slots ss USING (meeting_uuid, page_no, page_pos) GROUP BY ALL
),
stored AS (
  SELECT d.run_date, a.meeting_uuid, a.slot,
         (SELECT count(*) FROM samples s WHERE s.meeting_uuid = a.meeting_uuid AND s.slot = a.slot
            AND s.metric_key = a.metric_key AND s.raw <> '') AS readings
  FROM admitted a JOIN series_day d USING (meeting_uuid, slot)
)
SELECT run_date, meeting_uuid, count(DISTINCT slot) AS series, sum(readings)::BIGINT AS readings
FROM stored GROUP BY run_date, meeting_uuid"""

_MERGED_COLS = """uuid, meeting_id, host_id, start_time, visit_id, disconnections, audio_issues,
       severe_audio_issues, host_audio_issues, attendee_audio_issues, video_issues,
       severe_video_issues, host_video_issues, attendee_video_issues"""

INCREMENTAL_REPORT = f"""WITH rep AS ({MEETING_REPORT}),
lat AS (SELECT uuid, max(run_date) AS report_date FROM past_meetings GROUP BY uuid)
SELECT lat.report_date, rep.* FROM rep JOIN lat USING (uuid)"""

STREAM_QOS_FLAGS = f"""WITH {SAMPLES}
SELECT meeting_uuid, slot, metric_key, n, bad_mins, bad_ratio FROM qos_stats WHERE poor_meeting = 1"""

_MEDIAN_DAY = (
    "(SELECT percentile_disc(0.5) WITHIN GROUP (ORDER BY d) FROM (SELECT DISTINCT run_date AS d FROM past_meetings))"
)


def _report_upto(op: str) -> str:
    """The meeting report over rows whose run_date compares by ``op`` with the median listing day."""
    body = (
        MEETING_REPORT.replace("FROM past_meetings", "FROM pm_cut")
        .replace("FROM attendees", "FROM att_cut")
        .replace("FROM qos_minutes", "FROM qos_cut")
        .replace("WITH ", ", ", 1)
    )
    return f"""WITH day AS (SELECT {_MEDIAN_DAY} AS d),
pm_cut AS (SELECT * FROM past_meetings WHERE run_date {op} (SELECT d FROM day)),
att_cut AS (SELECT * FROM attendees WHERE run_date {op} (SELECT d FROM day)),
qos_cut AS (SELECT * FROM qos_minutes WHERE run_date {op} (SELECT d FROM day)){body}"""


DAILY_REPORT_RUN = f"""WITH rep AS ({_report_upto("<=")}),
lat AS (SELECT uuid, max(run_date) AS m FROM past_meetings
        WHERE run_date <= {_MEDIAN_DAY} GROUP BY uuid)
SELECT lat.m AS report_date, rep.* FROM rep JOIN lat USING (uuid) WHERE m = {_MEDIAN_DAY}"""

REPORT_UPSERT = f"SELECT {_MERGED_COLS} FROM ({_report_upto('<=')})"
