"""Reference SQL (DuckDB dialect) for the listing jobs in :mod:`callscope.plans.listings`."""

from callscope.plans.report_sql import LATEST_LISTING, SIGNINS

MEETINGS_LATEST_RUN = f"WITH {LATEST_LISTING} SELECT * FROM latest"

MEETINGS_CLEAN = f"WITH {LATEST_LISTING} SELECT * FROM meetings"

MEETINGS_IN_RANGE = f"""WITH {LATEST_LISTING}
SELECT uuid, meeting_id, host_id, start_time, duration, visit_id FROM meetings
WHERE CAST(start_time AS DATE) BETWEEN DATE '2024-03-14' AND DATE '2024-03-15'"""

MEETINGS_OF_USERS = f"""WITH {LATEST_LISTING}
SELECT uuid, meeting_id, host_id, start_time FROM meetings
WHERE host_id IN (SELECT id FROM accounts)"""

DISTINCT_IDS = """
SELECT DISTINCT 'user' AS kind, id FROM accounts
UNION
SELECT DISTINCT 'meeting' AS kind, CAST(id AS VARCHAR) AS id FROM past_meetings"""

NEXT_LOAD_WINDOW = """
SELECT n + 1 AS start_date, n + 4 AS end_date
FROM (SELECT max(CAST(start_time AS DATE)) AS n FROM past_meetings) WHERE n IS NOT NULL"""

TRIM_SLOTS = f"""WITH {LATEST_LISTING}, {SIGNINS}
SELECT m.uuid, m.meeting_id, m.host_id, m.visit_id, h.slot, h.id, h.device, h.version,
       h.connection_failure, h.is_host
FROM meetings m LEFT JOIN signin_hosts h ON h.meeting_uuid = m.uuid
WHERE h.slot IS NULL OR h.slot < 3"""

PRUNE_COLUMNS = """
SELECT DISTINCT * EXCLUDE (user_id, full_data_center, harddisk_id, status, role) FROM attendees"""

RECONNECT_SESSIONS = f"""WITH {LATEST_LISTING}, {SIGNINS}
SELECT meeting_uuid, id, count(*) AS signins, count(*) - 1 AS reconnects, min(join_time) AS first_join,
       max(leave_time) AS last_leave, coalesce(sum(connection_failure), 0)::BIGINT AS failures
FROM signins WHERE id IS NOT NULL GROUP BY meeting_uuid, id"""
