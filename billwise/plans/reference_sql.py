"""DuckDB SQL that states what the core jobs return.

Each constant is a standalone query over the landing tables registered as
views under their own names. They are written independently of the Spark
plans (window ranking instead of grouped maxima, DuckDB's JSON functions
instead of variant parsing) so that comparing the two checks the plans.
"""

from __future__ import annotations

# Latest snapshot per session, copies removed, status read as a whole number.
_SRC_BILLS_CTE = r"""
snap_rank AS (
  SELECT requested_session, snapshot_id,
         ROW_NUMBER() OVER (PARTITION BY requested_session ORDER BY fetched_at DESC, snapshot_id DESC) AS rn
  FROM bill_entries
),
latest_snap AS (SELECT requested_session, snapshot_id FROM snap_rank WHERE rn = 1),
latest_rows AS (
  SELECT e.*, ROW_NUMBER() OVER (PARTITION BY e.snapshot_id, e.entry_key) AS dup
  FROM bill_entries e
  JOIN latest_snap l ON e.requested_session = l.requested_session AND e.snapshot_id = l.snapshot_id
  WHERE e.bill_id IS NOT NULL
),
status_num AS (
  SELECT *, TRY_CAST(regexp_replace(status, '^\s+|\s+$', '', 'g') AS DOUBLE) AS sd
  FROM latest_rows WHERE dup = 1
),
src_bills AS (
  SELECT requested_session, bill_id, number, change_hash, url, status_date,
         CASE WHEN sd = floor(sd) AND NOT isnan(sd) THEN CAST(sd AS INTEGER) END AS status,
         last_action_date, last_action, title, description
  FROM status_num
)"""

_KEYWORDS_RE = "climate|environment|emission|energy|pollution|greenhouse|decarbonization|zero-emission|sustainability"

_STAGED_CTE = (
    _SRC_BILLS_CTE
    + rf""",
staged AS (
  SELECT 'CA' AS state, number AS bill_number, title, status, last_action, last_action_date
  FROM src_bills
  WHERE requested_session = 2172 AND status = 4
    AND (coalesce(regexp_matches(title, '{_KEYWORDS_RE}'), false)
         OR coalesce(regexp_matches(description, '{_KEYWORDS_RE}'), false))
)"""
)

_STAGED_SPONSORS_CTE = (
    _STAGED_CTE
    + r""",
sponsor_keys AS (SELECT DISTINCT replace(bill_number, ' ', '') AS skey FROM staged),
usable_sponsor AS (
  SELECT request_id, fetched_at, identifiers, body FROM sponsor_responses
  WHERE jurisdiction = 'CA' AND session = '20252026' AND http_status = 200
    AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
),
asked AS (
  SELECT k.skey, u.request_id, u.fetched_at, u.body,
         ROW_NUMBER() OVER (PARTITION BY k.skey ORDER BY u.fetched_at DESC, u.request_id DESC) AS rn
  FROM usable_sponsor u JOIN sponsor_keys k ON list_contains(u.identifiers, k.skey)
),
chosen_results AS (
  SELECT a.skey, r.res
  FROM (SELECT * FROM asked WHERE rn = 1) a, unnest(json_extract(a.body, '$.results[*]')) AS r(res)
  WHERE replace(json_extract_string(r.res, '$.identifier'), ' ', '') = a.skey
),
staged_sponsors AS (
  SELECT json_extract_string(c.res, '$.identifier') AS bill_number,
         json_extract_string(c.res, '$.id') AS ocd_bill_id,
         json_extract_string(s.sp, '$.person.id') AS ocd_person_id,
         json_extract_string(s.sp, '$.person.name') AS sponsor_name,
         json_extract_string(s.sp, '$.person.party') AS party,
         json_extract_string(s.sp, '$.person.current_role.title') AS role,
         json_extract_string(s.sp, '$.person.current_role.district') AS district,
         coalesce(TRY_CAST(json_extract_string(s.sp, '$.primary') AS BOOLEAN), false) AS is_primary
  FROM chosen_results c, unnest(json_extract(c.res, '$.sponsorships[*]')) AS s(sp)
  WHERE coalesce(json_type(s.sp, '$.person'), 'NULL') <> 'NULL'
    AND coalesce(json_type(s.sp, '$.person.current_role'), 'NULL') <> 'NULL'
)"""
)

_SRC_LEGISLATORS_CTE = r"""
src_legislators AS (
  SELECT * REPLACE (
    CASE WHEN image LIKE '%assembly.example.org%'
         THEN 'https://www.assembly.example.org' || split_part(image, 'assembly.example.org', -1)
         ELSE image END AS image)
  FROM (
    SELECT COLUMNS(*) FROM (
      SELECT
        CASE WHEN COLUMNS(*) IN ('', 'N/A', 'n/a', 'NA', 'NULL', 'null', 'NaN', 'nan', 'None') THEN NULL
             ELSE COLUMNS(*) END
      FROM legislator_roster
    )
  )
)"""

_PAGE_WALK_CTE = r"""
page_rank AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY jurisdiction, chamber, page ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM committee_pages
),
latest_page AS (
  SELECT jurisdiction, chamber, page, body,
         (http_status = 200 AND coalesce(json_valid(body), false)
          AND coalesce(json_type(body, '$.results') = 'ARRAY', false)
          AND coalesce(json_array_length(body, '$.results') > 0, false)) AS good
  FROM page_rank WHERE rn = 1
),
first_gap AS (
  SELECT s.jurisdiction, s.chamber,
         min(p) AS stop_page
  FROM (SELECT DISTINCT jurisdiction, chamber FROM latest_page) s,
       range(1, (SELECT max(page) + 2 FROM latest_page)) AS t(p)
  WHERE NOT EXISTS (SELECT 1 FROM latest_page l WHERE l.jurisdiction = s.jurisdiction
                    AND l.chamber = s.chamber AND l.page = t.p AND l.good)
  GROUP BY s.jurisdiction, s.chamber
),
walked AS (
  SELECT l.* FROM latest_page l JOIN first_gap g USING (jurisdiction, chamber) WHERE l.page < g.stop_page
),
memberships AS (
  SELECT w.jurisdiction, w.chamber, CAST(w.page AS INTEGER) AS page,
         json_extract_string(c.com, '$.id') AS committee_id,
         json_extract_string(c.com, '$.name') AS committee_name,
         json_extract_string(m.mem, '$.person.id') AS member_id,
         json_extract_string(m.mem, '$.person.name') AS member_name,
         json_extract_string(m.mem, '$.role') AS role
  FROM walked w, unnest(json_extract(w.body, '$.results[*]')) AS c(com),
       unnest(json_extract(c.com, '$.memberships[*]')) AS m(mem)
  WHERE coalesce(json_type(m.mem, '$.person'), 'NULL') <> 'NULL'
)"""

_FIRST_HITS_CTE = r"""
answered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY state_code, search_text ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM summary_searches WHERE http_status = 200 AND json_valid(body)
),
first_hits AS (
  SELECT state_code, search_text,
         json_extract_string(body, '$.bills[0].stateBillID') AS hit_bill_number,
         json_extract_string(body, '$.bills[0].aiSummary') AS ai_summary,
         CAST(json_array_length(body, '$.bills') AS INTEGER) AS hits
  FROM answered
  WHERE rn = 1 AND coalesce(json_array_length(body, '$.bills'), 0) > 0
)"""

SRC_BILLS_SQL = f"WITH {_SRC_BILLS_CTE}\nSELECT * FROM src_bills"

STAGED_PASSED_TOPIC_BILLS_SQL = f"WITH {_STAGED_CTE}\nSELECT * FROM staged"

STAGED_BILL_SPONSORS_SQL = f"WITH {_STAGED_SPONSORS_CTE}\nSELECT * FROM staged_sponsors"

TOP_SPONSORS_REPORT_SQL = f"""WITH {_STAGED_SPONSORS_CTE}, {_SRC_LEGISLATORS_CTE},
counts AS (
  SELECT sponsor_name, party, count(*) AS n FROM staged_sponsors GROUP BY ALL
),
top10 AS (
  SELECT * FROM counts ORDER BY n DESC, sponsor_name ASC NULLS LAST, party ASC NULLS LAST LIMIT 10
)
SELECT t.sponsor_name, t.party, t.n AS climate_bills_passed,
       r.current_district AS district, r.current_chamber AS chamber,
       r.gender, r.email, r.birth_date, r.image, r.district_address, r.district_voice
FROM top10 t LEFT JOIN (SELECT * FROM src_legislators WHERE jurisdiction = 'CA') r
  ON t.sponsor_name = r.name"""

SRC_LEGISLATORS_SQL = f"WITH {_SRC_LEGISLATORS_CTE}\nSELECT * FROM src_legislators"

ALL_COMMITTEE_MEMBERSHIPS_SQL = f"WITH {_PAGE_WALK_CTE}\nSELECT * FROM memberships"

STAGED_COMMITTEE_MEMBERS_SQL = f"""WITH {_PAGE_WALK_CTE}
SELECT m.committee_name, m.member_name, m.chamber
FROM memberships m
WHERE m.jurisdiction = 'CA'
  AND EXISTS (SELECT 1 FROM committee_allowlist a WHERE a.topic = 'climate'
              AND a.chamber = m.chamber AND a.committee_name = m.committee_name)"""

INFLUENCE_REPORT_SQL = f"""WITH {_PAGE_WALK_CTE}, {_SRC_LEGISLATORS_CTE},
members AS (
  SELECT m.committee_name, m.member_name, m.chamber
  FROM memberships m
  WHERE m.jurisdiction = 'CA'
    AND EXISTS (SELECT 1 FROM committee_allowlist a WHERE a.topic = 'climate'
                AND a.chamber = m.chamber AND a.committee_name = m.committee_name)
),
scores AS (SELECT member_name, count(*) AS score FROM members GROUP BY member_name),
lists AS (
  SELECT member_name, list_sort(list(committee_name)) AS committees
  FROM members WHERE member_name IS NOT NULL GROUP BY member_name
)
SELECT s.member_name, s.score AS climate_influence_score, l.committees AS climate_committees,
       r.current_party AS party, r.current_district AS district, r.current_chamber AS chamber,
       r.gender, r.email, r.birth_date, r.image, r.district_address, r.district_voice
FROM scores s
LEFT JOIN lists l ON s.member_name = l.member_name
LEFT JOIN (SELECT * FROM src_legislators WHERE jurisdiction = 'CA') r ON s.member_name = r.name"""

FIRST_SUMMARY_HITS_SQL = f"WITH {_FIRST_HITS_CTE}\nSELECT * FROM first_hits"

PASSED_BILLS_REPORT_SQL = f"""WITH {_STAGED_CTE}, {_FIRST_HITS_CTE}
SELECT s.bill_number, s.title, s.last_action_date, h.ai_summary
FROM staged s
LEFT JOIN (SELECT * FROM first_hits WHERE state_code = 'CA') h ON h.search_text = s.bill_number"""

STAGED_BILL_SUMMARIES_SQL = f"""WITH {_STAGED_CTE}, {_FIRST_HITS_CTE}
SELECT h.search_text AS bill_number, h.ai_summary
FROM first_hits h
WHERE h.state_code = 'CA' AND h.search_text IN (SELECT bill_number FROM staged)"""

COMMITTEE_SIZES_SQL = f"""WITH {_PAGE_WALK_CTE}
SELECT jurisdiction, chamber, committee_name, count(*) AS memberships,
       count(DISTINCT member_id) AS distinct_members,
       count(*) FILTER (WHERE role = 'Chair') AS chairs
FROM memberships GROUP BY ALL"""

SESSION_PASS_RATES_SQL = f"""WITH {_SRC_BILLS_CTE}
SELECT requested_session, count(*) AS bills,
       count(*) FILTER (WHERE status = 4) AS passed,
       count(*) FILTER (WHERE status IS NULL) AS unknown_status,
       count(*) FILTER (WHERE status = 4) / count(*) AS pass_rate
FROM src_bills GROUP BY requested_session"""

DUPLICATE_LANDING_SQL = """
SELECT 'bill_entries' AS table_name, sum(n) AS rows, count(*) AS distinct_keys,
       sum(n) - count(*) AS extra_rows, count(*) FILTER (WHERE n > 1) AS keys_repeated
FROM (SELECT count(*) AS n FROM bill_entries GROUP BY snapshot_id, entry_key)
UNION ALL
SELECT 'sponsor_responses', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM sponsor_responses GROUP BY request_id)
UNION ALL
SELECT 'committee_pages', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM committee_pages GROUP BY request_id)
UNION ALL
SELECT 'summary_searches', sum(n), count(*), sum(n) - count(*), count(*) FILTER (WHERE n > 1)
FROM (SELECT count(*) AS n FROM summary_searches GROUP BY request_id)"""



_FLAT_SPONSORS_CTE = r"""
usable_all AS (
  SELECT jurisdiction, session, request_id, fetched_at, body FROM sponsor_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
),
all_results AS (
  SELECT u.jurisdiction, u.session, u.request_id, u.fetched_at, t.i AS result_index,
         json_extract(u.body, '$.results[' || t.i || ']') AS res
  FROM usable_all u, range(CAST(json_array_length(u.body, '$.results') AS BIGINT)) AS t(i)
),
ranked_results AS (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY jurisdiction, session, replace(json_extract_string(res, '$.identifier'), ' ', '')
    ORDER BY fetched_at DESC, request_id DESC, result_index ASC) AS rn
  FROM all_results
),
flat AS (
  SELECT r.jurisdiction, r.session,
         json_extract_string(r.res, '$.identifier') AS bill_number,
         json_extract_string(r.res, '$.id') AS ocd_bill_id,
         CAST(s.j AS INTEGER) AS entry_index,
         json_extract_string(r.res, '$.sponsorships[' || s.j || '].person.id') AS ocd_person_id,
         json_extract_string(r.res, '$.sponsorships[' || s.j || '].person.name') AS sponsor_name,
         json_extract_string(r.res, '$.sponsorships[' || s.j || '].person.party') AS party,
         json_extract_string(r.res, '$.sponsorships[' || s.j || '].person.current_role.title') AS role,
         json_extract_string(r.res, '$.sponsorships[' || s.j || '].person.current_role.district') AS district,
         coalesce(TRY_CAST(json_extract_string(r.res, '$.sponsorships[' || s.j || '].primary') AS BOOLEAN), false) AS is_primary,
         coalesce(json_type(r.res, '$.sponsorships[' || s.j || '].person'), 'NULL') AS person_type,
         coalesce(json_type(r.res, '$.sponsorships[' || s.j || '].person.current_role'), 'NULL') AS role_type
  FROM (SELECT * FROM ranked_results WHERE rn = 1) r,
       range(CAST(coalesce(json_array_length(r.res, '$.sponsorships'), 0) AS BIGINT)) AS s(j)
),
flat_sponsors AS (
  SELECT * EXCLUDE (person_type, role_type) FROM flat WHERE person_type <> 'NULL' AND role_type <> 'NULL'
)"""

_RESPONSES_CTE = r"""
responses AS (
  SELECT DISTINCT 'sponsors' AS service, request_id, fetched_at, http_status, body,
         CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END AS has_list FROM sponsor_responses
  UNION ALL
  SELECT DISTINCT 'committees', request_id, fetched_at, http_status, body,
         CASE WHEN json_valid(body) THEN json_type(body, '$.results') = 'ARRAY' END FROM committee_pages
  UNION ALL
  SELECT DISTINCT 'summaries', request_id, fetched_at, http_status, body,
         CASE WHEN json_valid(body) THEN json_type(body, '$.bills') = 'ARRAY' END FROM summary_searches
)"""

MERGE_BILL_MASTER_SQL = r"""
WITH e AS (SELECT DISTINCT * FROM bill_entries WHERE bill_id IS NOT NULL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY requested_session, bill_id ORDER BY fetched_at DESC, snapshot_id DESC) AS rn,
        min(fetched_at) OVER (PARTITION BY requested_session, bill_id) AS first_seen,
        max(fetched_at) OVER (PARTITION BY requested_session, bill_id) AS last_seen,
        count(DISTINCT snapshot_id) OVER (PARTITION BY requested_session, bill_id) AS snapshots,
        TRY_CAST(regexp_replace(status, '^\s+|\s+$', '', 'g') AS DOUBLE) AS sd
      FROM e)
SELECT requested_session, bill_id, number,
       CASE WHEN sd = floor(sd) AND NOT isnan(sd) THEN CAST(sd AS INTEGER) END AS status,
       last_action, last_action_date, title, description, first_seen, last_seen, snapshots
FROM r WHERE rn = 1"""

BILL_STATUS_HISTORY_SQL = r"""
WITH e AS (
  SELECT DISTINCT requested_session, bill_id, snapshot_id, fetched_at,
         TRY_CAST(regexp_replace(status, '^\s+|\s+$', '', 'g') AS DOUBLE) AS sd
  FROM bill_entries WHERE bill_id IS NOT NULL
),
s AS (SELECT *, CASE WHEN sd = floor(sd) AND NOT isnan(sd) THEN CAST(sd AS INTEGER) END AS status FROM e),
l AS (SELECT *, LAG(status) OVER w AS prev, ROW_NUMBER() OVER w AS k FROM s
      WINDOW w AS (PARTITION BY requested_session, bill_id ORDER BY fetched_at, snapshot_id)),
starts AS (SELECT * FROM l WHERE k = 1 OR prev IS DISTINCT FROM status)
SELECT requested_session, bill_id, status, fetched_at AS valid_from,
       LEAD(fetched_at) OVER (PARTITION BY requested_session, bill_id ORDER BY fetched_at, snapshot_id) AS valid_to
FROM starts"""

SESSION_CATALOG_SQL = r"""
WITH h AS (
  SELECT requested_session, count(DISTINCT snapshot_id) AS snapshots, max(fetched_at) AS last_fetched,
         arg_max(snapshot_id, (fetched_at, snapshot_id)) AS latest_snapshot
  FROM bill_entries GROUP BY requested_session
),
se AS (SELECT DISTINCT requested_session, snapshot_id, session_id, state_id, year_start, year_end, sine_die, session_name
       FROM bill_entries WHERE entry_key = 'session')
SELECT h.requested_session, se.session_id, se.state_id, se.year_start, se.year_end, se.sine_die, se.session_name,
       h.snapshots, h.last_fetched
FROM h LEFT JOIN se ON se.requested_session = h.requested_session AND se.snapshot_id = h.latest_snapshot"""

BILL_ENTRY_QUALITY_SQL = r"""
WITH e AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY snapshot_id, entry_key) AS dup FROM bill_entries WHERE bill_id IS NOT NULL
),
d AS (SELECT *, TRY_CAST(regexp_replace(status, '^\s+|\s+$', '', 'g') AS DOUBLE) AS sd FROM e WHERE dup = 1)
SELECT requested_session, count(*) AS entries, count(DISTINCT bill_id) AS distinct_bills,
       count(*) FILTER (WHERE title IS NULL) AS null_title,
       count(*) FILTER (WHERE description IS NULL) AS null_description,
       count(*) FILTER (WHERE sd IS NULL OR sd <> floor(sd) OR isnan(sd)) AS bad_status,
       count(*) FILTER (WHERE last_action_date IS NULL OR NOT regexp_full_match(last_action_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        OR TRY_CAST(last_action_date AS DATE) IS NULL) AS bad_date,
       count(*) FILTER (WHERE title IS NOT NULL AND (starts_with(title, ' ') OR ends_with(title, ' '))) AS padded_title
FROM d GROUP BY requested_session"""

MONTHLY_PASSED_SQL = f"""WITH {_SRC_BILLS_CTE}
SELECT requested_session,
       CASE WHEN regexp_full_match(last_action_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND TRY_CAST(last_action_date AS DATE) IS NOT NULL THEN left(last_action_date, 7) END AS month,
       count(*) AS passed
FROM src_bills WHERE status = 4 GROUP BY ALL"""

PASSED_ALL_SESSIONS_SQL = f"""WITH {_SRC_BILLS_CTE}
SELECT requested_session, bill_id, number, title, last_action_date FROM src_bills
WHERE status = 4 AND (coalesce(regexp_matches(title, '{_KEYWORDS_RE}'), false)
                      OR coalesce(regexp_matches(description, '{_KEYWORDS_RE}'), false))"""

TOPIC_BILL_COUNTS_SQL = f"""WITH {_SRC_BILLS_CTE},
topics AS (SELECT DISTINCT topic FROM topic_keywords),
bt AS (
  SELECT b.requested_session, b.status, t.topic,
         EXISTS (SELECT 1 FROM topic_keywords k WHERE k.topic = t.topic
                 AND (contains(coalesce(b.title, ''), k.keyword) OR contains(coalesce(b.description, ''), k.keyword))) AS hit
  FROM src_bills b CROSS JOIN topics t
)
SELECT requested_session, topic, count(*) FILTER (WHERE hit) AS bills,
       count(*) FILTER (WHERE hit AND status = 4) AS passed
FROM bt GROUP BY ALL"""

KEYWORD_HIT_COUNTS_SQL = f"""WITH {_SRC_BILLS_CTE},
bk AS (
  SELECT k.topic, k.keyword, b.status,
         coalesce(contains(b.title, k.keyword), false) AS in_title,
         coalesce(contains(b.description, k.keyword), false) AS in_desc
  FROM (SELECT DISTINCT topic, keyword FROM topic_keywords) k CROSS JOIN src_bills b
)
SELECT topic, keyword, count(*) FILTER (WHERE in_title OR in_desc) AS bills,
       count(*) FILTER (WHERE in_title AND NOT in_desc) AS title_only,
       count(*) FILTER (WHERE (in_title OR in_desc) AND status = 4) AS passed
FROM bk GROUP BY ALL"""

FLATTEN_ALL_SPONSORSHIPS_SQL = f"WITH {_FLAT_SPONSORS_CTE}\nSELECT * FROM flat_sponsors"

SPONSOR_ENTRY_REJECTS_SQL = r"""
WITH u AS (
  SELECT DISTINCT request_id, body FROM sponsor_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
),
r AS (SELECT u.request_id, t.i AS result_index, json_extract(u.body, '$.results[' || t.i || ']') AS res
      FROM u, range(CAST(json_array_length(u.body, '$.results') AS BIGINT)) AS t(i)),
e AS (SELECT r.request_id, CAST(r.result_index AS INTEGER) AS result_index, CAST(s.j AS INTEGER) AS entry_index,
             json_extract_string(r.res, '$.identifier') AS identifier,
             coalesce(json_type(r.res, '$.sponsorships[' || s.j || '].person'), 'NULL') AS pt,
             coalesce(json_type(r.res, '$.sponsorships[' || s.j || '].person.current_role'), 'NULL') AS rt
      FROM r, range(CAST(coalesce(json_array_length(r.res, '$.sponsorships'), 0) AS BIGINT)) AS s(j))
SELECT request_id, result_index, entry_index, identifier,
       CASE WHEN pt = 'NULL' THEN 'no_person' ELSE 'no_role' END AS reason
FROM e WHERE pt = 'NULL' OR rt = 'NULL'"""

TOP_SPONSORS_PER_SESSION_SQL = f"""WITH {_FLAT_SPONSORS_CTE},
c AS (SELECT jurisdiction, session, sponsor_name, party, count(*) AS n FROM flat_sponsors GROUP BY ALL),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY jurisdiction, session
        ORDER BY n DESC, sponsor_name ASC NULLS LAST, party ASC NULLS LAST) AS rk FROM c)
SELECT jurisdiction, session, CAST(rk AS INTEGER) AS rank, sponsor_name, party, n AS sponsorships FROM r WHERE rk <= 10"""

SPONSOR_ACTIVITY_SQL = f"""WITH {_FLAT_SPONSORS_CTE}
SELECT jurisdiction, ocd_person_id, count(*) AS sponsorships,
       count(DISTINCT struct_pack(s := session, b := replace(bill_number, ' ', ''))) AS distinct_bills,
       count(*) FILTER (WHERE is_primary) AS primary_count,
       count(DISTINCT session) AS sessions, count(DISTINCT sponsor_name) AS name_variants
FROM flat_sponsors GROUP BY ALL"""

PARTY_SHARE_SQL = f"""WITH {_FLAT_SPONSORS_CTE},
per AS (SELECT jurisdiction, session, party, count(*) AS sponsorships FROM flat_sponsors GROUP BY ALL)
SELECT jurisdiction, session, party, sponsorships,
       sponsorships / sum(sponsorships) OVER (PARTITION BY jurisdiction, session) AS share
FROM per"""

SPONSORS_MISSING_SQL = f"""WITH {_FLAT_SPONSORS_CTE}
SELECT jurisdiction, ocd_person_id, min(sponsor_name) AS any_name, count(*) AS sponsorships
FROM flat_sponsors
WHERE ocd_person_id IS NOT NULL AND ocd_person_id NOT IN (SELECT id FROM legislator_roster WHERE id IS NOT NULL)
GROUP BY ALL"""

INTRODUCED_CHAMPIONS_SQL = (
    "WITH "
    + _STAGED_SPONSORS_CTE.replace("WHERE requested_session = 2172 AND status = 4", "WHERE requested_session = 2172")
    + """
SELECT sponsor_name, party, count(*) AS topic_bills_sponsored FROM staged_sponsors GROUP BY ALL
ORDER BY topic_bills_sponsored DESC, sponsor_name ASC NULLS LAST, party ASC NULLS LAST LIMIT 10"""
)

BIPARTISAN_SQL = f"""WITH {_STAGED_CTE.replace("status = 4", "status = 4")},
sponsor_keys AS (SELECT DISTINCT replace(bill_number, ' ', '') AS skey FROM staged),
usable_sponsor AS (
  SELECT request_id, fetched_at, identifiers, body FROM sponsor_responses
  WHERE jurisdiction = 'CA' AND session = '20252026' AND http_status = 200
    AND json_valid(body) AND json_type(body, '$.results') = 'ARRAY'
),
asked AS (
  SELECT k.skey, u.request_id, u.fetched_at, u.body,
         ROW_NUMBER() OVER (PARTITION BY k.skey ORDER BY u.fetched_at DESC, u.request_id DESC) AS rn
  FROM usable_sponsor u JOIN sponsor_keys k ON list_contains(u.identifiers, k.skey)
),
chosen AS (
  SELECT a.skey, json_extract(a.body, '$.results[' || t.i || ']') AS res
  FROM (SELECT * FROM asked WHERE rn = 1) a, range(CAST(json_array_length(a.body, '$.results') AS BIGINT)) AS t(i)
),
rows AS (
  SELECT json_extract_string(c.res, '$.identifier') AS bill_number, s.j AS pos,
         json_extract_string(c.res, '$.sponsorships[' || s.j || '].person.party') AS party,
         coalesce(TRY_CAST(json_extract_string(c.res, '$.sponsorships[' || s.j || '].primary') AS BOOLEAN), false) AS is_primary
  FROM chosen c, range(CAST(coalesce(json_array_length(c.res, '$.sponsorships'), 0) AS BIGINT)) AS s(j)
  WHERE replace(json_extract_string(c.res, '$.identifier'), ' ', '') = c.skey
    AND coalesce(json_type(c.res, '$.sponsorships[' || s.j || '].person'), 'NULL') <> 'NULL'
    AND coalesce(json_type(c.res, '$.sponsorships[' || s.j || '].person.current_role'), 'NULL') <> 'NULL'
)
SELECT bill_number, list_sort(list(DISTINCT party) FILTER (WHERE party IS NOT NULL)) AS parties, count(*) AS sponsors,
       arg_min(party, pos) FILTER (WHERE is_primary) AS primary_party
FROM rows GROUP BY bill_number HAVING count(DISTINCT party) >= 2"""

PENDING_SPONSOR_SQL = f"""WITH {_STAGED_CTE},
keys AS (SELECT DISTINCT replace(bill_number, ' ', '') AS key FROM staged WHERE bill_number IS NOT NULL),
asks AS (
  SELECT DISTINCT k.key, r.request_id, r.fetched_at, r.http_status,
         (r.http_status = 200 AND coalesce(json_valid(r.body), false)) AS ok
  FROM sponsor_responses r JOIN keys k ON list_contains(r.identifiers, k.key)
  WHERE r.jurisdiction = 'CA' AND r.session = '20252026'
),
per AS (SELECT key, count(DISTINCT request_id) AS attempts, arg_max(http_status, (fetched_at, request_id)) AS last_status,
               bool_or(ok) AS done FROM asks GROUP BY key)
SELECT k.key, coalesce(p.attempts, 0) AS attempts, CAST(p.last_status AS INTEGER) AS last_status
FROM keys k LEFT JOIN per p USING (key) WHERE NOT coalesce(p.done, false)"""

PENDING_SUMMARY_SQL = f"""WITH {_STAGED_CTE},
keys AS (SELECT DISTINCT bill_number AS key FROM staged WHERE bill_number IS NOT NULL),
asks AS (
  SELECT DISTINCT s.search_text AS key, s.request_id, s.fetched_at, s.http_status,
         (s.http_status = 200 AND coalesce(json_valid(s.body), false)) AS ok
  FROM summary_searches s WHERE s.state_code = 'CA' AND s.search_text IN (SELECT key FROM keys)
),
per AS (SELECT key, count(DISTINCT request_id) AS attempts, arg_max(http_status, (fetched_at, request_id)) AS last_status,
               bool_or(ok) AS done FROM asks GROUP BY key)
SELECT k.key, coalesce(p.attempts, 0) AS attempts, CAST(p.last_status AS INTEGER) AS last_status
FROM keys k LEFT JOIN per p USING (key) WHERE NOT coalesce(p.done, false)"""

INFLUENCE_ALL_SQL = f"""WITH {_PAGE_WALK_CTE}
SELECT m.jurisdiction, m.member_name, count(*) AS score, list_sort(list(m.committee_name)) AS committees
FROM memberships m
WHERE EXISTS (SELECT 1 FROM committee_allowlist a WHERE a.topic = 'climate'
              AND a.chamber = m.chamber AND a.committee_name = m.committee_name)
GROUP BY ALL"""

MEMBERS_MISSING_SQL = f"""WITH {_PAGE_WALK_CTE}
SELECT jurisdiction, member_id, min(member_name) AS any_name, count(*) AS memberships
FROM memberships
WHERE member_id IS NOT NULL AND member_id NOT IN (SELECT id FROM legislator_roster WHERE id IS NOT NULL)
GROUP BY ALL"""

RESUME_WALK_SQL = f"""WITH {_PAGE_WALK_CTE}
SELECT g.jurisdiction, g.chamber, CAST(g.stop_page - 1 AS INTEGER) AS pages_counted, CAST(g.stop_page AS INTEGER) AS next_page,
       CASE WHEN EXISTS (SELECT 1 FROM latest_page l WHERE l.jurisdiction = g.jurisdiction AND l.chamber = g.chamber
                          AND l.page = g.stop_page AND l.body IS NOT NULL AND coalesce(json_valid(l.body), false)
                          AND json_type(l.body, '$.results') = 'ARRAY' AND json_array_length(l.body, '$.results') = 0
                          AND (SELECT http_status FROM page_rank p WHERE p.jurisdiction = l.jurisdiction AND p.chamber = l.chamber
                               AND p.page = l.page AND p.rn = 1) = 200)
            THEN 'complete' ELSE 'incomplete' END AS status
FROM first_gap g"""

SUMMARY_COVERAGE_SQL = r"""
WITH t AS (
  SELECT state_code, search_text, request_id, fetched_at,
         (http_status = 200 AND coalesce(json_valid(body), false)) AS answered,
         coalesce(json_array_length(body, '$.bills'), 0) > 0 AS has_hits,
         coalesce(json_extract_string(body, '$.bills[0].aiSummary'), '') <> '' AS has_summary
  FROM summary_searches
),
latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY state_code, search_text ORDER BY fetched_at DESC, request_id DESC) AS rn
  FROM t WHERE answered
),
per AS (
  SELECT d.state_code, d.search_text, l.search_text IS NOT NULL AS answered,
         coalesce(l.has_hits, false) AS has_hits, coalesce(l.has_hits AND l.has_summary, false) AS has_summary
  FROM (SELECT DISTINCT state_code, search_text FROM summary_searches) d
  LEFT JOIN (SELECT * FROM latest WHERE rn = 1) l USING (state_code, search_text)
)
SELECT state_code, count(*) AS searched, count(*) FILTER (WHERE answered) AS answered,
       count(*) FILTER (WHERE has_hits) AS with_hits, count(*) FILTER (WHERE has_summary) AS with_summary
FROM per GROUP BY state_code"""

HIT_MISMATCHES_SQL = f"""WITH {_FIRST_HITS_CTE}
SELECT state_code, search_text, hit_bill_number FROM first_hits
WHERE hit_bill_number IS NULL OR upper(replace(hit_bill_number, ' ', '')) <> upper(replace(search_text, ' ', ''))"""

TOPIC_TAGS_SQL = f"""WITH {_FIRST_HITS_CTE}
SELECT h.state_code, h.search_text, k.topic, list_sort(list(DISTINCT k.keyword)) AS keywords
FROM first_hits h JOIN topic_keywords k ON contains(h.ai_summary, k.keyword)
WHERE h.ai_summary IS NOT NULL
GROUP BY ALL"""

ROSTER_PROFILE_SQL = f"""WITH {_SRC_LEGISLATORS_CTE}
SELECT jurisdiction, count(*) AS legislators, count(gender) AS gender, count(email) AS email,
       count(birth_date) AS birth_date, count(image) AS image, count(district_address) AS district_address,
       count(district_voice) AS district_voice
FROM src_legislators GROUP BY jurisdiction"""

ROSTER_NAMESAKES_SQL = r"""
SELECT jurisdiction, name, count(*) AS rows, list_sort(list(id)) AS ids
FROM legislator_roster GROUP BY jurisdiction, name HAVING count(*) >= 2"""

QUARANTINE_SQL = f"""WITH {_RESPONSES_CTE}
SELECT service, request_id, http_status,
       CASE WHEN http_status <> 200 THEN 'http_error'
            WHEN body IS NULL OR body = '' THEN 'empty_body'
            ELSE 'malformed' END AS reason,
       fetched_at
FROM responses
WHERE http_status <> 200 OR body IS NULL OR body = '' OR NOT coalesce(json_valid(body), false) OR NOT coalesce(has_list, false)"""

FAILURE_RATES_SQL = f"""WITH {_RESPONSES_CTE}
SELECT service, CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE http_status <> 200 OR body IS NULL OR NOT coalesce(json_valid(body), false)) AS failures,
       count(*) FILTER (WHERE http_status <> 200 OR body IS NULL OR NOT coalesce(json_valid(body), false)) / count(*) AS failure_rate
FROM responses GROUP BY ALL"""

REQUEST_LOG_SQL = f"""WITH {_RESPONSES_CTE}
SELECT service, request_id,
       CASE WHEN microsecond(fetched_at AT TIME ZONE 'UTC') % 1000000 = 0
            THEN strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S')
            ELSE strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f') END AS fetched_iso,
       http_status, (http_status = 200 AND coalesce(json_valid(body), false)) AS ok
FROM responses"""

BILL_CARDS_SQL = f"""WITH {_STAGED_CTE}, {_FIRST_HITS_CTE},
report AS (
  SELECT s.bill_number, s.title, s.last_action_date, h.ai_summary
  FROM staged s LEFT JOIN (SELECT * FROM first_hits WHERE state_code = 'CA') h ON h.search_text = s.bill_number
)
SELECT bill_number,
       CASE WHEN title IS NULL OR title = '' THEN bill_number ELSE bill_number || ': ' || title END AS label,
       CASE WHEN last_action_date IS NULL OR last_action_date = '' THEN 'N/A' ELSE last_action_date END AS last_action_date_text,
       CASE WHEN ai_summary IS NULL OR ai_summary = '' THEN 'No summary available' ELSE ai_summary END AS summary_text
FROM report"""


# Browser URI-component encoding: DuckDB's url_encode also escapes ! * ' ( ), which stay plain.
_URI_ENCODE = (
    "replace(replace(replace(replace(replace(url_encode({x}), '%21', '!'), '%2A', '*'), '%27', chr(39)), "
    "'%28', '('), '%29', ')')"
)


def _na(col: str) -> str:
    return f"CASE WHEN {col} IS NULL OR CAST({col} AS VARCHAR) = '' THEN 'N/A' ELSE CAST({col} AS VARCHAR) END"


def _links(email: str, address: str) -> str:
    enc = _URI_ENCODE.format(x=address)
    return (
        f"CASE WHEN {email} IS NULL OR {email} = '' THEN 'N/A' ELSE 'mailto:' || {email} END AS email_link,\n"
        f"       CASE WHEN {address} IS NULL OR {address} = '' THEN 'N/A' "
        f"ELSE 'https://www.google.com/maps?q=' || {enc} END AS map_link"
    )


CHAMPION_CARDS_SQL = f"""WITH report AS ({TOP_SPONSORS_REPORT_SQL})
SELECT sponsor_name, {_na('party')} AS party, climate_bills_passed, {_na('district')} AS district,
       {_na('chamber')} AS chamber, {_na('gender')} AS gender, {_na('birth_date')} AS birth_date,
       {_na('district_voice')} AS district_voice,
       {_links('email', 'district_address')}
FROM report"""

INFLUENCER_CARDS_SQL = f"""WITH report AS ({INFLUENCE_REPORT_SQL})
SELECT member_name, climate_influence_score,
       CASE WHEN climate_committees IS NULL OR len(climate_committees) = 0 THEN 'No committees listed'
            ELSE array_to_string(climate_committees, '; ') END AS committees_text,
       {_na('party')} AS party, {_na('district')} AS district, {_na('chamber')} AS chamber,
       {_na('gender')} AS gender, {_na('birth_date')} AS birth_date, {_na('district_voice')} AS district_voice,
       {_links('email', 'district_address')}
FROM report"""

READ_TOP_SPONSORS_SQL = f"""{TOP_SPONSORS_REPORT_SQL}
ORDER BY climate_bills_passed DESC, sponsor_name ASC NULLS LAST, party ASC NULLS LAST,
         district ASC NULLS LAST, email ASC NULLS LAST
LIMIT 500"""

READ_RECENT_BILLS_SQL = f"""{PASSED_BILLS_REPORT_SQL}
ORDER BY last_action_date DESC NULLS LAST, bill_number ASC NULLS LAST
LIMIT 1000"""

READ_TOP_INFLUENCERS_SQL = f"""{INFLUENCE_REPORT_SQL}
ORDER BY climate_influence_score DESC, member_name ASC NULLS LAST, district ASC NULLS LAST, email ASC NULLS LAST
LIMIT 10"""

READ_TABLE_ORDERED_SQL = f"""WITH {_SRC_LEGISLATORS_CTE}
SELECT * FROM src_legislators
ORDER BY current_chamber ASC NULLS LAST, name ASC NULLS LAST, id ASC NULLS LAST
LIMIT 1000"""

# Sort columns of each ordered read, as (column, descending).
READ_ORDERS = {
    "read_top_sponsors": [
        ("climate_bills_passed", True), ("sponsor_name", False), ("party", False), ("district", False), ("email", False)
    ],
    "read_recent_bills": [("last_action_date", True), ("bill_number", False)],
    "read_top_influencers": [
        ("climate_influence_score", True), ("member_name", False), ("district", False), ("email", False)
    ],
    "read_table_ordered": [("current_chamber", False), ("name", False), ("id", False)],
}



CHAMPION_COMMITTEE_OVERLAP_SQL = f"""WITH {_STAGED_SPONSORS_CTE}, {_PAGE_WALK_CTE},
sponsored AS (
  SELECT ocd_person_id, count(*) AS topic_sponsorships, count(DISTINCT bill_number) AS topic_bills,
         min(sponsor_name) AS sponsor_name
  FROM staged_sponsors WHERE ocd_person_id IS NOT NULL GROUP BY ocd_person_id
),
seats AS (
  SELECT member_id, count(*) AS topic_memberships, list_sort(list(DISTINCT committee_name)) AS topic_committees,
         min(member_name) AS member_name
  FROM memberships m
  WHERE m.jurisdiction = 'CA' AND m.member_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM committee_allowlist a WHERE a.topic = 'climate'
                AND a.chamber = m.chamber AND a.committee_name = m.committee_name)
  GROUP BY member_id
)
SELECT coalesce(s.ocd_person_id, c.member_id) AS ocd_person_id, coalesce(s.sponsor_name, c.member_name) AS name,
       coalesce(s.topic_sponsorships, 0) AS topic_sponsorships, coalesce(s.topic_bills, 0) AS topic_bills,
       coalesce(c.topic_memberships, 0) AS topic_memberships,
       coalesce(c.topic_committees, CAST([] AS VARCHAR[])) AS topic_committees
FROM sponsored s FULL OUTER JOIN seats c ON s.ocd_person_id = c.member_id"""


def all_queries() -> dict[str, str]:
    """Job name -> DuckDB SQL stating its result."""
    return {
        "build_src_bills": SRC_BILLS_SQL,
        "build_src_legislators": SRC_LEGISLATORS_SQL,
        "stage_passed_topic_bills": STAGED_PASSED_TOPIC_BILLS_SQL,
        "stage_bill_sponsors": STAGED_BILL_SPONSORS_SQL,
        "report_top_sponsors": TOP_SPONSORS_REPORT_SQL,
        "flatten_all_committee_memberships": ALL_COMMITTEE_MEMBERSHIPS_SQL,
        "stage_committee_members": STAGED_COMMITTEE_MEMBERS_SQL,
        "report_influence_scores": INFLUENCE_REPORT_SQL,
        "first_summary_hits_all": FIRST_SUMMARY_HITS_SQL,
        "stage_bill_summaries": STAGED_BILL_SUMMARIES_SQL,
        "report_passed_bills": PASSED_BILLS_REPORT_SQL,
        "committee_sizes": COMMITTEE_SIZES_SQL,
        "session_pass_rates": SESSION_PASS_RATES_SQL,
        "duplicate_landing_report": DUPLICATE_LANDING_SQL,
        "merge_bill_master": MERGE_BILL_MASTER_SQL,
        "bill_status_history": BILL_STATUS_HISTORY_SQL,
        "session_catalog": SESSION_CATALOG_SQL,
        "bill_entry_quality_report": BILL_ENTRY_QUALITY_SQL,
        "monthly_passed_bills": MONTHLY_PASSED_SQL,
        "passed_topic_bills_all_sessions": PASSED_ALL_SESSIONS_SQL,
        "topic_bill_counts": TOPIC_BILL_COUNTS_SQL,
        "keyword_hit_counts": KEYWORD_HIT_COUNTS_SQL,
        "flatten_all_sponsorships": FLATTEN_ALL_SPONSORSHIPS_SQL,
        "sponsor_entry_rejects": SPONSOR_ENTRY_REJECTS_SQL,
        "top_sponsors_per_session": TOP_SPONSORS_PER_SESSION_SQL,
        "sponsor_activity_by_person": SPONSOR_ACTIVITY_SQL,
        "party_share_of_sponsorships": PARTY_SHARE_SQL,
        "sponsors_missing_from_roster": SPONSORS_MISSING_SQL,
        "introduced_topic_champions": INTRODUCED_CHAMPIONS_SQL,
        "bipartisan_topic_bills": BIPARTISAN_SQL,
        "pending_sponsor_lookups": PENDING_SPONSOR_SQL,
        "pending_summary_searches": PENDING_SUMMARY_SQL,
        "influence_scores_all_jurisdictions": INFLUENCE_ALL_SQL,
        "members_missing_from_roster": MEMBERS_MISSING_SQL,
        "resume_committee_walk": RESUME_WALK_SQL,
        "summary_coverage_by_state": SUMMARY_COVERAGE_SQL,
        "summary_hit_mismatches": HIT_MISMATCHES_SQL,
        "topic_tags_from_summaries": TOPIC_TAGS_SQL,
        "roster_profile_completeness": ROSTER_PROFILE_SQL,
        "roster_namesakes": ROSTER_NAMESAKES_SQL,
        "quarantine_bad_responses": QUARANTINE_SQL,
        "lookup_failure_rates_daily": FAILURE_RATES_SQL,
        "export_request_log": REQUEST_LOG_SQL,
        "bill_cards": BILL_CARDS_SQL,
        "champion_cards": CHAMPION_CARDS_SQL,
        "influencer_cards": INFLUENCER_CARDS_SQL,
        "read_top_sponsors": READ_TOP_SPONSORS_SQL,
        "read_recent_bills": READ_RECENT_BILLS_SQL,
        "read_top_influencers": READ_TOP_INFLUENCERS_SQL,
        "read_table_ordered": READ_TABLE_ORDERED_SQL,
        "champion_committee_overlap": CHAMPION_COMMITTEE_OVERLAP_SQL,
    }
