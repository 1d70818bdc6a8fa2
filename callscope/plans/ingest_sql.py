"""Reference SQL (DuckDB dialect) for the page jobs in :mod:`callscope.plans.ingest`."""

CHAINS = """
pg AS (SELECT DISTINCT * FROM response_pages),
marked AS (
  SELECT run_date, endpoint, request_key, page_no, body,
         coalesce(json_type(json_extract(body, '$.' || CASE WHEN endpoint = 'qos' THEN 'participants' ELSE endpoint END)) = 'ARRAY', false) AS has_array,
         coalesce(json_extract_string(body, '$.next_page_token'), '') = '' AS is_last
  FROM pg
),
req AS (
  SELECT run_date, endpoint, request_key, count(*) AS pages,
         min(page_no) FILTER (WHERE is_last) AS end_page, bool_or(has_array) AS any_array,
         list(page_no) AS page_set
  FROM marked GROUP BY ALL
),
req_status AS (
  SELECT *, CASE WHEN NOT any_array THEN 'failed'
                 WHEN end_page IS NOT NULL AND len(list_intersect(page_set, range(1, end_page + 1))) = end_page THEN 'complete'
                 ELSE 'incomplete' END AS status
  FROM req
),
counted AS (
  SELECT m.*, r.status FROM marked m JOIN req_status r USING (run_date, endpoint, request_key)
  WHERE (r.end_page IS NULL OR m.page_no <= r.end_page) AND m.has_array AND r.status <> 'failed'
)"""

PAGE_CHAINS = f"""WITH {CHAINS}
SELECT r.run_date, r.endpoint, r.request_key, r.pages::BIGINT AS pages, r.end_page,
       (SELECT count(*) FROM marked m WHERE m.run_date = r.run_date AND m.endpoint = r.endpoint
          AND m.request_key = r.request_key AND (r.end_page IS NULL OR m.page_no <= r.end_page)) AS kept_pages,
       r.status
FROM req_status r"""

_TS = "try_strptime({c}, ['%Y-%m-%dT%H:%M:%SZ', '%Y-%m-%dT%H:%M:%S.%fZ'])"

SCAN_USERS = f"""WITH {CHAINS},
u AS (
  SELECT run_date, request_key, page_no,
         json_transform(body, '{{"users": [{{"id": "VARCHAR", "first_name": "VARCHAR", "last_name": "VARCHAR", "type": "INTEGER", "status": "VARCHAR"}}]}}').users AS arr
  FROM counted WHERE endpoint = 'users'
)
SELECT run_date, request_key, page_no, (generate_subscripts(arr, 1) - 1)::INTEGER AS pos,
       unnest(arr).id AS id, unnest(arr).first_name AS first_name, unnest(arr).last_name AS last_name,
       unnest(arr).type AS type, unnest(arr).status AS status
FROM u"""

SCAN_MEETINGS = f"""WITH {CHAINS},
u AS (
  SELECT run_date, request_key, page_no,
         json_transform(body, '{{"meetings": [{{"uuid": "VARCHAR", "id": "BIGINT", "host_id": "VARCHAR", "topic": "VARCHAR", "start_time": "VARCHAR", "end_time": "VARCHAR", "duration": "INTEGER", "total_minutes": "INTEGER", "participants_count": "INTEGER", "custom_keys": [{{"key": "VARCHAR", "value": "VARCHAR"}}]}}]}}').meetings AS arr
  FROM counted WHERE endpoint = 'meetings'
),
e AS (
  SELECT run_date, request_key, page_no, (generate_subscripts(arr, 1) - 1)::INTEGER AS page_pos, unnest(arr) AS m FROM u
)
SELECT run_date, request_key AS request_user, page_no, page_pos, m.uuid, m.id, m.host_id, m.topic,
       {_TS.format(c="m.start_time")} AS start_time, {_TS.format(c="m.end_time")} AS end_time,
       m.duration, m.total_minutes, m.participants_count,
       CASE WHEN regexp_full_match(regexp_replace(m.custom_keys[1].value, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(m.custom_keys[1].value, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS visit_id
FROM e"""

SCAN_PARTICIPANTS = f"""WITH {CHAINS},
u AS (
  SELECT run_date, request_key, page_no,
         json_transform(body, '{{"participants": [{{"id": "VARCHAR", "user_id": "VARCHAR", "user_name": "VARCHAR", "device": "VARCHAR", "join_time": "VARCHAR", "leave_time": "VARCHAR", "version": "VARCHAR", "leave_reason": "VARCHAR"}}]}}').participants AS arr
  FROM counted WHERE endpoint = 'participants'
),
e AS (SELECT run_date, request_key, page_no, generate_subscripts(arr, 1) AS pos, unnest(arr) AS p FROM u)
SELECT run_date, request_key AS meeting_uuid,
       (row_number() OVER (PARTITION BY run_date, request_key ORDER BY page_no, pos) - 1)::INTEGER AS slot,
       nullif(p.id, '') AS id,
       CASE WHEN regexp_full_match(regexp_replace(p.user_id, '^\\s+|\\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(p.user_id, '^\\s+|\\s+$', '', 'g') AS BIGINT) END AS user_id,
       p.user_name, p.device, {_TS.format(c="p.join_time")} AS join_time, {_TS.format(c="p.leave_time")} AS leave_time,
       p.version, p.leave_reason
FROM e"""

SCAN_QOS = f"""WITH {CHAINS},
u AS (
  SELECT run_date, request_key, page_no,
         json_transform(body, '{{"participants": [{{"id": "VARCHAR", "user_qos": ["JSON"]}}]}}').participants AS arr
  FROM counted WHERE endpoint = 'qos'
),
e AS (SELECT run_date, request_key, page_no, generate_subscripts(arr, 1) AS pos, unnest(arr) AS p FROM u)
SELECT run_date, request_key AS meeting_uuid,
       (row_number() OVER (PARTITION BY run_date, request_key ORDER BY page_no, pos) - 1)::INTEGER AS slot,
       nullif(p.id, '') AS participant_id, coalesce(len(p.user_qos), 0)::INTEGER AS minutes
FROM e"""

INGEST_FAILURES = f"""WITH {CHAINS}
SELECT endpoint, count(*) AS requests, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'failed') / count(*) AS failed_share,
       coalesce(list_sort(list_distinct(list(request_key) FILTER (WHERE status = 'failed'))), []) AS failed_keys
FROM req_status GROUP BY endpoint"""

INGEST_API_PAGES = f"""WITH {CHAINS},
recs AS (
  SELECT run_date, endpoint, sum(json_array_length(json_extract(body, '$.' || CASE WHEN endpoint = 'qos' THEN 'participants' ELSE endpoint END))) AS records
  FROM counted GROUP BY ALL
)
SELECT r.run_date, r.endpoint, count(*) AS requests, count(*) FILTER (WHERE status = 'failed') AS failed,
       count(*) FILTER (WHERE status = 'incomplete') AS incomplete,
       coalesce(any_value(c.records), 0)::BIGINT AS records
FROM req_status r LEFT JOIN recs c USING (run_date, endpoint)
GROUP BY r.run_date, r.endpoint"""

UNION_BATCHES = f"""
SELECT uuid, id, host_id, start_time, duration, type, 'table' AS origin FROM past_meetings
UNION ALL
SELECT uuid, id, host_id, start_time, duration, NULL::INTEGER AS type, 'pages' AS origin
FROM ({SCAN_MEETINGS})"""

_BOTH_SOURCES = CHAINS.replace("pg AS (SELECT DISTINCT * FROM response_pages)", """
pg AS (
  SELECT run_date, endpoint, 'daily ' || request_key AS request_key, page_no, body FROM response_pages
  UNION SELECT run_date, endpoint, 'backfill ' || request_key, page_no, body FROM backfill_pages
)""")

MERGE_BACKFILL = f"""WITH {_BOTH_SOURCES},
attempts AS (
  SELECT r.endpoint, r.run_date, split_part(r.request_key, ' ', 1) AS source,
         substr(r.request_key, strpos(r.request_key, ' ') + 1) AS request_key,
         CASE WHEN r.status = 'complete' AND bool_or(NOT m.has_array AND m.page_no <= r.end_page) THEN 'incomplete'
              ELSE r.status END AS status,
         coalesce(sum(json_array_length(m.body, '$.participants')) FILTER (
           m.has_array AND (r.end_page IS NULL OR m.page_no <= r.end_page)), 0)::BIGINT AS records
  FROM req_status r JOIN marked m USING (run_date, endpoint, request_key)
  WHERE r.endpoint IN ('participants', 'qos') GROUP BY r.endpoint, r.run_date, r.request_key, r.status
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY endpoint, request_key) AS attempts, row_number() OVER (
    PARTITION BY endpoint, request_key
    ORDER BY list_position(['complete', 'incomplete', 'failed'], status), run_date DESC, source) AS place
  FROM attempts
)
SELECT endpoint, request_key, attempts, status, source, run_date, records FROM ranked WHERE place = 1"""
