"""Reference SQL (DuckDB dialect) for the jobs in :mod:`callscope.plans.timelines`."""

from callscope.plans.report_sql import LATEST_LISTING, MEETING_REPORT, SAMPLES, SIGNINS

ATTENDANCE_AUDIT = f"""WITH {LATEST_LISTING},
spans AS (
  SELECT meeting_uuid, epoch_us(join_time) AS a, greatest(epoch_us(join_time), coalesce(epoch_us(leave_time), 0)) AS b
  FROM (SELECT DISTINCT * FROM attendees)
),
fresh AS (
  SELECT *, greatest(b - greatest(a, coalesce(max(b) OVER (
    PARTITION BY meeting_uuid ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), a)), 0) AS added
  FROM spans
),
totals AS (
  SELECT meeting_uuid, count(*) AS signins, sum(added) // 1000000 AS occupied, sum(b - a) // 1000000 AS summed
  FROM fresh GROUP BY meeting_uuid
)
SELECT l.uuid, l.participants_count, coalesce(signins, 0), l.duration, coalesce(occupied, 0)::BIGINT,
       l.total_minutes, coalesce(summed, 0)::BIGINT
FROM latest l LEFT JOIN totals t ON t.meeting_uuid = l.uuid"""

SHARED_TROUBLE = f"""WITH rep AS ({MEETING_REPORT}),
spans AS (
  SELECT uuid, host_id, start_time, coalesce(end_time, start_time + to_minutes(duration)) AS end_time,
         'Yes' IN (audio_issues, video_issues) AS troubled,
         (SELECT coalesce(list(DISTINCT data_center) FILTER (data_center IS NOT NULL), []) FROM attendees
          WHERE meeting_uuid = uuid) AS centers
  FROM rep
),
counted AS (
  SELECT a.uuid, a.host_id, a.start_time, count(b.uuid) AS neighbours, count(b.uuid) FILTER (b.troubled) AS also
  FROM spans a LEFT JOIN spans b
    ON a.uuid <> b.uuid AND a.start_time < b.end_time AND b.start_time < a.end_time AND list_has_any(a.centers, b.centers)
  WHERE a.troubled GROUP BY ALL
)
SELECT *, CASE WHEN neighbours > 0 THEN also / neighbours END FROM counted"""

DISCONNECTION_LEAD_UP = f"""WITH {LATEST_LISTING}, {SIGNINS}, {SAMPLES},
judged AS (
  SELECT k.metric_key, s.connection_failure, k.meeting_uuid, k.slot,
         v.sample_time >= s.leave_time - INTERVAL 5 MINUTE AS late,
         CASE k.rule WHEN 'loss' THEN r.value > 4.0 WHEN 'audio_bitrate' THEN r.value < 40
           WHEN 'video_bitrate' THEN r.value < 400 WHEN 'latency' THEN r.value > 100
           WHEN 'jitter' THEN r.value > 60 WHEN 'framerate' THEN r.value < 18 END AS bad
  FROM scored_keys k
  JOIN reading_values r USING (meeting_uuid, slot, metric_key)
  JOIN valid_samples v USING (meeting_uuid, slot, metric_key, minute_no)
  JOIN signins s ON s.meeting_uuid = k.meeting_uuid AND s.slot = k.slot
  WHERE k.rule IS NOT NULL AND r.valid AND s.connection_failure IS NOT NULL AND v.sample_time < s.leave_time
),
totals AS (
  SELECT metric_key, connection_failure, count(DISTINCT (meeting_uuid, slot)) AS signins,
         count(*) FILTER (late) AS late_readings, count(*) FILTER (late AND bad) AS late_bad,
         count(*) FILTER (NOT late) AS early_readings, count(*) FILTER (NOT late AND bad) AS early_bad
  FROM judged GROUP BY ALL
)
SELECT metric_key, connection_failure, signins, late_readings, late_bad,
       CASE WHEN late_readings > 0 THEN late_bad / late_readings END, early_readings, early_bad,
       CASE WHEN early_readings > 0 THEN early_bad / early_readings END
FROM totals"""
