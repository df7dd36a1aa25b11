"""Reference SQL (DuckDB dialect) stating what the queries across calls and tickets return."""

from __future__ import annotations

from deskpulse.plans.call_sql import FACTS_CTE
from deskpulse.plans.ticket_sql import CATEGORY_DIMENSION_SQL

# Live tickets with their requester (null without an account) and category bucket.
_ASKED = FACTS_CTE + f"""
, req AS (
    SELECT tickets_id, users_id FROM (
        SELECT *, row_number() OVER (PARTITION BY tickets_id
                                     ORDER BY users_id NULLS FIRST, alternative_email NULLS FIRST) AS rn
        FROM ticket_links WHERE type = 1
    ) WHERE rn = 1
), asked AS (
    SELECT t.*, nullif(r.users_id, 0) AS requester, coalesce(c.bucket, 'SIN DEFINICION') AS bucket, nullif(trim(u.mobile), '') AS number
    FROM help_tickets t LEFT JOIN req r ON r.tickets_id = t.id LEFT JOIN ({CATEGORY_DIMENSION_SQL}) c ON c.id = t.itilcategories_id
    LEFT JOIN desk_users u ON u.id = nullif(r.users_id, 0)
    WHERE is_deleted = 0 AND status BETWEEN 1 AND 6
)"""

FIRST_CONTACT_RESOLUTION_SQL = _ASKED + """
, back AS (
    SELECT *, EXISTS (SELECT 1 FROM asked o WHERE o.requester = a.requester AND o.id <> a.id
                      AND o.date > a.solvedate AND o.date <= a.solvedate + INTERVAL 7 DAY)
        OR EXISTS (SELECT 1 FROM facts f WHERE f.direction IN ('inbound', 'ivr') AND f.caller = a.number
                   AND make_timestamp((f.started - 18000) * 1000000) > a.solvedate
                   AND make_timestamp((f.started - 18000) * 1000000) <= a.solvedate + INTERVAL 7 DAY) AS returned
    FROM asked a WHERE requester IS NOT NULL AND solvedate IS NOT NULL
)
SELECT strftime(solvedate, '%Y-%m') AS month, bucket, count(*) AS solved, count(*) FILTER (WHERE NOT returned) AS no_return,
    count(*) FILTER (WHERE NOT returned) / count(*) AS resolution_rate
FROM back GROUP BY 1, 2
"""

CONTACT_CASES_SQL = _ASKED + """
, people AS (SELECT DISTINCT requester AS users_id, number FROM asked WHERE requester IS NOT NULL),
outside AS (
    SELECT *, CASE WHEN direction IN ('inbound', 'ivr') THEN caller WHEN direction = 'outbound' THEN callee END AS number FROM facts
), contact AS (
    SELECT p.users_id, make_timestamp((f.started - 18000) * 1000000) AS moment, 1 AS calls, 0 AS tickets, f.talk_seconds AS talk, NULL AS task
    FROM people p JOIN outside f ON f.number = p.number
    UNION ALL
    SELECT requester, date, 0, 1, NULL, (SELECT sum(actiontime) FROM ticket_tasks k WHERE k.tickets_id = asked.id)
    FROM asked WHERE requester IS NOT NULL AND date IS NOT NULL
), flagged AS (
    SELECT *, coalesce(moment > lag(moment) OVER (PARTITION BY users_id ORDER BY moment) + INTERVAL 7 DAY, true) AS begins FROM contact
), numbered AS (
    SELECT *, sum(CAST(begins AS INTEGER)) OVER (PARTITION BY users_id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS n FROM flagged
)
SELECT users_id, min(moment) AS case_start, max(moment) AS case_end, CAST(sum(calls) AS BIGINT) AS calls, CAST(sum(tickets) AS BIGINT) AS tickets,
    CAST(coalesce(sum(talk), 0) AS BIGINT) AS talk_seconds, CAST(coalesce(sum(task), 0) AS BIGINT) AS task_seconds
FROM numbered GROUP BY users_id, n
"""

AGENT_CHANNEL_WORKLOAD_SQL = FACTS_CTE + """
, lines AS (SELECT DISTINCT trim(extension) AS extension, device_name FROM agent_roster WHERE trim(extension) <> ''),
work AS (
    SELECT extension, strftime(day, '%Y-%m') AS month, 1 AS calls, talk_seconds AS talk, 0 AS tasks, 0 AS logged
    FROM lines JOIN facts ON agent_device = device_name WHERE answered AND day IS NOT NULL
    UNION ALL
    SELECT extension, strftime(k.date, '%Y-%m'), 0, 0, 1, k.actiontime
    FROM (SELECT DISTINCT extension FROM lines) JOIN desk_users u ON trim(u.phone) = extension
    JOIN ticket_tasks k ON k.users_id = u.id WHERE k.date IS NOT NULL
), total AS (
    SELECT extension, month, CAST(sum(calls) AS BIGINT) AS answered_calls, coalesce(sum(talk), 0) / 3600 AS talk_hours,
        CAST(sum(tasks) AS BIGINT) AS tasks, sum(logged) / 3600 AS task_hours
    FROM work GROUP BY 1, 2
)
SELECT *, talk_hours / nullif(talk_hours + task_hours, 0) AS phone_share FROM total
"""

DASHBOARD_STAR_SCHEMA_SQL = FACTS_CTE + """
, live AS (SELECT * FROM help_tickets WHERE is_deleted = 0 AND status BETWEEN 1 AND 6)
SELECT 'fact_calls' AS table_name, count(*) AS rows, NULL AS unknown_facts FROM facts
UNION ALL SELECT 'fact_tickets', count(*), NULL FROM live
UNION ALL SELECT 'dim_agent', (SELECT count(DISTINCT device_name) + 1 FROM agent_roster),
    (SELECT count(*) FROM facts WHERE agent_device IS NULL OR agent_device NOT IN (SELECT device_name FROM agent_roster WHERE device_name IS NOT NULL))
UNION ALL SELECT 'dim_category', (SELECT count(*) + 1 FROM ticket_categories), (SELECT count(*) FROM live WHERE itilcategories_id NOT IN (SELECT id FROM ticket_categories))
UNION ALL SELECT 'dim_location', (SELECT count(*) + 1 FROM ticket_locations), (SELECT count(*) FROM live WHERE locations_id NOT IN (SELECT id FROM ticket_locations))
UNION ALL SELECT 'dim_date', (SELECT count(DISTINCT day) + 1 FROM (SELECT day FROM facts UNION ALL SELECT CAST(date AS DATE) FROM live)),
    (SELECT count(*) FROM facts WHERE day IS NULL) + (SELECT count(*) FROM live WHERE date IS NULL)
"""

LIVE_TICKET_BOARD_SQL = """
SELECT new_status AS status, count(*) AS tickets, min(date) AS oldest_change
FROM (SELECT *, row_number() OVER (PARTITION BY tickets_id ORDER BY date DESC, id DESC) AS rn FROM ticket_status_changes WHERE date IS NOT NULL)
WHERE rn = 1 GROUP BY 1
"""

CALL_FIGURES_AS_KNOWN_SQL = FACTS_CTE + """
, known AS (SELECT f.*, CAST(s.landed_at AS DATE) AS known_on FROM facts f JOIN firsts s USING (pkid)),
daily AS (
    SELECT day, known_on, count(*) AS new_calls, count(*) FILTER (WHERE answered) AS a, coalesce(sum(talk_seconds), 0) AS t
    FROM known GROUP BY 1, 2
)
SELECT day, known_on, new_calls, CAST(sum(new_calls) OVER w AS BIGINT) AS calls, CAST(sum(a) OVER w AS BIGINT) AS answered,
    CAST(sum(t) OVER w AS BIGINT) AS talk_seconds
FROM daily WINDOW w AS (PARTITION BY day ORDER BY known_on)
"""

PERSONAL_DATA_ERASURE_SQL = """
WITH people AS (SELECT DISTINCT id FROM desk_users WHERE is_active = 0),
numbers AS (SELECT DISTINCT trim(mobile) AS n FROM desk_users WHERE is_active = 0 AND trim(mobile) <> ''),
theirs AS (SELECT DISTINCT tickets_id AS id FROM ticket_links WHERE type = 1 AND users_id IN (FROM people))
SELECT 'desk_users' AS table_name, count(*) AS rows,
       count(*) FILTER (id IN (FROM people) AND coalesce(name, realname, firstname, phone, mobile) IS NOT NULL) AS erased_rows
FROM desk_users
UNION ALL SELECT 'ticket_links', count(*), count(*) FILTER (users_id IN (FROM people) AND alternative_email IS NOT NULL) FROM ticket_links
UNION ALL SELECT 'help_tickets', count(*), count(*) FILTER (id IN (FROM theirs) AND coalesce(name, content) IS NOT NULL) FROM help_tickets
UNION ALL SELECT 'ticket_tasks', count(*), count(*) FILTER (tickets_id IN (FROM theirs) AND content IS NOT NULL) FROM ticket_tasks
UNION ALL SELECT 'ticket_satisfactions', count(*), count(*) FILTER (tickets_id IN (FROM theirs) AND comment IS NOT NULL) FROM ticket_satisfactions
UNION ALL SELECT 'cdr_records', count(*), count(*) FILTER (
    coalesce(callingPartyNumber IN (FROM numbers), false) OR coalesce(originalCalledPartyNumber IN (FROM numbers), false)
    OR coalesce(finalCalledPartyNumber IN (FROM numbers), false) OR coalesce(lastRedirectDn IN (FROM numbers), false)) FROM cdr_records
"""
