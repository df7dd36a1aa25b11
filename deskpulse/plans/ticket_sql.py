"""Reference SQL (DuckDB dialect) stating what the ticket queries return."""

from __future__ import annotations

from deskpulse.plans.call_sql import FACTS_CTE

# Category levels and bucket of each category row.
CATEGORY_DIMENSION_SQL = """
SELECT id, cat_1, cat_2,
    CASE WHEN coalesce(contains(upper(cat_1), 'PERÚEDUCA'), false) THEN 'PerúEduca'
         WHEN coalesce(contains(upper(cat_1), 'CUENTAS WORKSPACE'), false) THEN 'CUENTAS GOOGLE WORKSPACE'
         WHEN coalesce(contains(upper(cat_1), 'OTROS MINISTERIO'), false) THEN 'OTROS MINISTERIO'
         WHEN coalesce(contains(upper(cat_2), 'TECNOLÓGICA'), false) THEN 'TABLETAS'
         WHEN coalesce(contains(upper(cat_2), 'PEDAGÓGICA'), false) THEN 'APRENDO EN CASA'
         ELSE 'SIN DEFINICION' END AS bucket
FROM (
    SELECT id, trim(string_split(completename, '>')[1]) AS cat_1,
        trim(coalesce(string_split(completename, '>')[2], string_split(completename, '>')[1])) AS cat_2
    FROM ticket_categories
)
"""

_REPORT_SQL = """
WITH sel AS (
    SELECT * FROM help_tickets
    WHERE is_deleted = 0 AND status BETWEEN 1 AND 6
      AND date >= TIMESTAMP '{start}' AND date < TIMESTAMP '{end}'
), req AS (
    SELECT tickets_id, users_id AS requester_id, alternative_email AS requester_email FROM (
        SELECT *, row_number() OVER (PARTITION BY tickets_id
                                     ORDER BY users_id NULLS FIRST, alternative_email NULLS FIRST) AS rn
        FROM ticket_links WHERE type = 1
    ) WHERE rn = 1
), cat AS ({category})
SELECT t.id AS ID, t.name AS Titulo,
    CASE t.status WHEN 1 THEN 'Nuevo' WHEN 2 THEN 'En curso (asignada)' WHEN 3 THEN 'En curso (planificado)'
        WHEN 4 THEN 'Pendiente' WHEN 5 THEN 'Resuelto' WHEN 6 THEN 'Cerrado' END AS Estado,
    t.date AS Fecha_de_apertura,
    trim(w.firstname || ' ' || w.realname) AS Solicitante_escritor,
    CASE WHEN r.requester_id = 0 THEN r.requester_email ELSE trim(ru.firstname || ' ' || ru.realname) END
        AS Solicitante_Solicitante,
    r.requester_email AS Notificaciones_Correo_para_el_seguimiento,
    tu.firstname || ' ' || tu.realname AS Asignado_a_Tecnico,
    coalesce(cat.bucket, 'SIN DEFINICION') AS Categoria,
    l.completename AS Ubicacion,
    rt.name AS Fuente_de_solicitud,
    t.closedate AS Fecha_de_resolucion
FROM sel t
LEFT JOIN req r ON r.tickets_id = t.id
LEFT JOIN desk_users w ON w.id = t.users_id_recipient
LEFT JOIN desk_users tu ON tu.id = t.users_id_lastupdater
LEFT JOIN desk_users ru ON ru.id = r.requester_id
LEFT JOIN cat ON cat.id = t.itilcategories_id
LEFT JOIN ticket_locations l ON l.id = t.locations_id
LEFT JOIN request_types rt ON rt.id = t.requesttypes_id
ORDER BY t.date_mod DESC NULLS LAST, t.id
"""


def report_sql(start: str, end: str) -> str:
    """The ticket report over tickets opened in [start, end) (timestamps as text)."""
    return _REPORT_SQL.format(start=start, end=end, category=CATEGORY_DIMENSION_SQL)


# Report for run date 2026-03-03: tickets opened on 2026-03-02.
TICKET_REPORT_SQL = report_sql("2026-03-02 00:00:00", "2026-03-03 00:00:00")
# Backfill for run date 2026-03-03: opened 2026-02-02 to 2026-02-16 inclusive.
TICKET_REPORT_BACKFILL_SQL = report_sql("2026-02-02 00:00:00", "2026-02-17 00:00:00")

REQUESTER_LIST_SQL = """
SELECT tickets_id,
    CASE WHEN count(e) > 0 THEN array_to_string(list_sort(list(DISTINCT e) FILTER (WHERE e IS NOT NULL)), '$$##$$') END
        AS requesters
FROM (SELECT tickets_id, CAST(users_id AS VARCHAR) || ' ' || alternative_email AS e FROM ticket_links WHERE type = 1)
GROUP BY tickets_id
"""

TICKET_ACTOR_ROLES_SQL = """
SELECT k.id AS link_id, k.tickets_id, k.users_id,
    CASE k.type WHEN 1 THEN 'requester' WHEN 2 THEN 'assignee' WHEN 3 THEN 'observer' END AS role,
    CASE WHEN k.users_id = 0 THEN k.alternative_email ELSE trim(u.firstname || ' ' || u.realname) END AS display_name
FROM ticket_links k LEFT JOIN desk_users u ON u.id = k.users_id AND k.users_id <> 0
"""

TICKET_CHILDREN_SQL = """
WITH tk AS (
    SELECT tickets_id, count(*) AS tasks, sum(actiontime) AS action_seconds,
        count(DISTINCT CASE WHEN users_id <> 0 THEN users_id END) AS task_authors
    FROM ticket_tasks GROUP BY tickets_id
), sv AS (
    SELECT tickets_id, satisfaction FROM (
        SELECT *, row_number() OVER (PARTITION BY tickets_id ORDER BY date_answered DESC NULLS LAST, id DESC) AS rn
        FROM ticket_satisfactions
    ) WHERE rn = 1
)
SELECT t.id AS tickets_id, coalesce(tk.tasks, 0) AS tasks, CAST(coalesce(tk.action_seconds, 0) AS BIGINT) AS action_seconds,
    coalesce(tk.task_authors, 0) AS task_authors, sv.tickets_id IS NOT NULL AS surveyed,
    CAST(sv.satisfaction AS INTEGER) AS satisfaction
FROM help_tickets t LEFT JOIN tk ON tk.tickets_id = t.id LEFT JOIN sv ON sv.tickets_id = t.id
"""

TICKET_SERVICE_LEVELS_SQL = """
SELECT t.id, s.name AS sla_name, s.number_time AS sla_number, s.definition_time AS sla_unit,
    o.name AS ola_name, o.number_time AS ola_number, o.definition_time AS ola_unit,
    CAST(s.number_time AS BIGINT) * CASE s.definition_time WHEN 'minute' THEN 60 WHEN 'hour' THEN 3600
        WHEN 'day' THEN 86400 END AS target_seconds
FROM help_tickets t
LEFT JOIN sla_levels s ON s.id = t.slas_id_ttr AND s.type = 0 AND t.slas_id_ttr <> 0
LEFT JOIN ola_levels o ON o.id = t.olas_id_ttr AND o.type = 0 AND t.olas_id_ttr <> 0
"""

# Live tickets with the report bucket of their category (opening of the metric statements).
BUCKETED_CTE = f"""
WITH cat AS ({CATEGORY_DIMENSION_SQL}),
live AS (
    SELECT t.*, coalesce(cat.bucket, 'SIN DEFINICION') AS bucket
    FROM help_tickets t LEFT JOIN cat ON cat.id = t.itilcategories_id
    WHERE t.is_deleted = 0 AND t.status BETWEEN 1 AND 6
)
"""

TICKET_FIRST_RESPONSE_SQL = """
SELECT t.id, f.first_task_at, date_diff('second', t.date, f.first_task_at) AS response_seconds,
    f.first_task_at IS NOT NULL AS responded
FROM help_tickets t
LEFT JOIN (SELECT tickets_id, min(date) AS first_task_at FROM ticket_tasks WHERE date IS NOT NULL GROUP BY 1) f
    ON f.tickets_id = t.id
WHERE t.is_deleted = 0 AND t.status BETWEEN 1 AND 6
"""

TICKET_BACKLOG_SQL = BUCKETED_CTE + """
SELECT bucket, count(*) AS open_tickets, min(date) AS oldest_opened,
    avg(date_diff('day', CAST(date AS DATE), DATE '2026-12-31')) AS avg_age_days
FROM live
WHERE CAST(date AS DATE) <= DATE '2026-12-31'
  AND NOT coalesce(CAST(solvedate AS DATE) <= DATE '2026-12-31', false)
  AND NOT coalesce(CAST(closedate AS DATE) <= DATE '2026-12-31', false)
GROUP BY bucket
"""

TICKET_RESOLUTION_TIME_SQL = BUCKETED_CTE + """
SELECT strftime(solvedate, '%Y-%m') AS month, bucket, count(*) AS solved,
    avg(epoch_us(solvedate) - epoch_us(date)) / 3600e6 AS avg_hours,
    median((epoch_us(solvedate) - epoch_us(date)) / 3600e6) AS median_hours
FROM live WHERE solvedate IS NOT NULL AND solvedate >= date GROUP BY 1, 2
"""

WORK_AFTER_SOLUTION_SQL = BUCKETED_CTE + """
, last_task AS (SELECT tickets_id, max(date) AS last_task FROM ticket_tasks WHERE date IS NOT NULL GROUP BY 1)
SELECT strftime(l.solvedate, '%Y-%m') AS month, l.bucket, count(*) AS solved,
    count(*) FILTER (WHERE lt.last_task > l.solvedate) AS worked_after,
    CAST(count(*) FILTER (WHERE lt.last_task > l.solvedate) AS DOUBLE) / count(*) AS share_worked_after
FROM live l LEFT JOIN last_task lt ON lt.tickets_id = l.id
WHERE l.solvedate IS NOT NULL
GROUP BY 1, 2
"""

TECHNICIAN_WORKLOAD_SQL = """
WITH rows AS (
    SELECT users_id_lastupdater AS users_id, CAST(date_trunc('week', date_mod) AS DATE) AS week, 1 AS upd,
        CASE WHEN status = 6 THEN 1 ELSE 0 END AS cls, 0 AS task, 0 AS act
    FROM help_tickets WHERE is_deleted = 0 AND status BETWEEN 1 AND 6 AND date_mod IS NOT NULL
    UNION ALL
    SELECT users_id, CAST(date_trunc('week', date) AS DATE), 0, 0, 1, actiontime FROM ticket_tasks WHERE date IS NOT NULL
), agg AS (
    SELECT users_id, week, sum(upd) AS tickets_updated, sum(cls) AS closed, sum(task) AS tasks,
        coalesce(sum(act), 0) / 3600.0 AS action_hours
    FROM rows GROUP BY 1, 2
)
SELECT a.users_id, a.week, trim(u.firstname || ' ' || u.realname) AS tech_name,
    CAST(a.tickets_updated AS BIGINT) AS tickets_updated, CAST(a.closed AS BIGINT) AS closed,
    CAST(a.tasks AS BIGINT) AS tasks, CAST(a.action_hours AS DOUBLE) AS action_hours
FROM agg a LEFT JOIN desk_users u ON u.id = a.users_id
"""

DAILY_TICKET_VOLUME_SQL = """
SELECT CAST(t.date AS DATE) AS day, r.name AS request_type, count(*) AS opened,
    count(*) FILTER (WHERE CAST(t.solvedate AS DATE) = CAST(t.date AS DATE)) AS solved_same_day
FROM help_tickets t LEFT JOIN request_types r ON r.id = t.requesttypes_id
WHERE t.is_deleted = 0 AND t.status BETWEEN 1 AND 6
GROUP BY 1, 2
"""

CATEGORY_MONTHLY_PIVOT_SQL = BUCKETED_CTE + """
SELECT strftime(date, '%Y-%m') AS month,
    count(*) FILTER (WHERE bucket = 'PerúEduca') AS PeruEduca,
    count(*) FILTER (WHERE bucket = 'CUENTAS GOOGLE WORKSPACE') AS CUENTAS_GOOGLE_WORKSPACE,
    count(*) FILTER (WHERE bucket = 'OTROS MINISTERIO') AS OTROS_MINISTERIO,
    count(*) FILTER (WHERE bucket = 'TABLETAS') AS TABLETAS,
    count(*) FILTER (WHERE bucket = 'APRENDO EN CASA') AS APRENDO_EN_CASA,
    count(*) FILTER (WHERE bucket = 'SIN DEFINICION') AS SIN_DEFINICION,
    count(*) AS total
FROM live GROUP BY 1
"""

REPEAT_REQUESTERS_SQL = """
WITH req AS (
    SELECT DISTINCT
        CASE WHEN k.users_id <> 0 THEN CAST(k.users_id AS VARCHAR)
             WHEN lower(trim(k.alternative_email)) <> '' THEN lower(trim(k.alternative_email)) END AS requester,
        t.id, t.date
    FROM ticket_links k JOIN help_tickets t ON t.id = k.tickets_id
    WHERE k.type = 1 AND t.is_deleted = 0 AND t.status BETWEEN 1 AND 6
), seq AS (
    SELECT *, lag(date) OVER (PARTITION BY requester ORDER BY date, id) AS prev FROM req WHERE requester IS NOT NULL
)
SELECT requester, count(*) AS tickets,
    count(*) FILTER (WHERE prev IS NOT NULL AND epoch_us(date) - epoch_us(prev) <= 604800000000) AS repeats,
    max(date) AS last_opened
FROM seq GROUP BY requester
HAVING count(*) FILTER (WHERE prev IS NOT NULL AND epoch_us(date) - epoch_us(prev) <= 604800000000) > 0
"""

TICKET_SLA_BREACH_SQL = """
WITH lv AS (
    SELECT t.id, t.date, t.solvedate, CAST(s.number_time AS BIGINT) * CASE s.definition_time WHEN 'minute' THEN 60
        WHEN 'hour' THEN 3600 WHEN 'day' THEN 86400 END AS target_seconds
    FROM help_tickets t JOIN sla_levels s ON s.id = t.slas_id_ttr AND s.type = 0 AND t.slas_id_ttr <> 0
    WHERE t.is_deleted = 0 AND t.status BETWEEN 1 AND 6 AND t.date <= TIMESTAMP '2027-01-01 00:00:00'
), r AS (
    SELECT *, CASE WHEN solvedate IS NOT NULL AND solvedate <= TIMESTAMP '2027-01-01 00:00:00'
        THEN date_diff('second', date, solvedate) END AS resolution_seconds
    FROM lv WHERE target_seconds IS NOT NULL
)
SELECT id, target_seconds, resolution_seconds,
    CASE WHEN resolution_seconds IS NOT NULL THEN resolution_seconds > target_seconds
         ELSE (epoch_us(TIMESTAMP '2027-01-01 00:00:00') - epoch_us(date)) / 1e6 > target_seconds END AS breached
FROM r
"""

TICKET_SLA_AT_RISK_SQL = """
WITH due AS (
    SELECT t.id, t.users_id_lastupdater AS users_id, t.date + to_seconds(CAST(s.number_time AS BIGINT) *
        CASE s.definition_time WHEN 'minute' THEN 60 WHEN 'hour' THEN 3600 WHEN 'day' THEN 86400 END) AS due_at
    FROM help_tickets t JOIN sla_levels s ON s.id = t.slas_id_ttr AND s.type = 0 AND t.slas_id_ttr <> 0
    WHERE t.is_deleted = 0 AND t.status BETWEEN 1 AND 6 AND t.date <= TIMESTAMP '2026-03-02 18:00:00'
        AND coalesce(t.solvedate > TIMESTAMP '2026-03-02 18:00:00', true)
        AND coalesce(t.closedate > TIMESTAMP '2026-03-02 18:00:00', true)
)
SELECT d.id, d.users_id, u.firstname || ' ' || u.realname AS tech_name, d.due_at,
    (epoch_us(d.due_at) - epoch_us(TIMESTAMP '2026-03-02 18:00:00')) // 1000000 AS seconds_left
FROM due d LEFT JOIN desk_users u ON u.id = d.users_id
WHERE d.due_at BETWEEN TIMESTAMP '2026-03-02 18:00:00' AND TIMESTAMP '2026-03-03 18:00:00'
ORDER BY d.users_id, d.due_at, d.id
"""

TICKET_STATUS_PERIODS_SQL = """
WITH numbered AS (
    SELECT *, row_number() OVER w AS n, lag(new_status) OVER w AS before
    FROM ticket_status_changes WHERE date IS NOT NULL AND tickets_id IS NOT NULL
    WINDOW w AS (PARTITION BY tickets_id ORDER BY date, id, new_status NULLS FIRST)
), starts AS (
    SELECT * FROM numbered WHERE n = 1 OR new_status IS DISTINCT FROM before
), ended AS (
    SELECT *, lead(date) OVER (PARTITION BY tickets_id ORDER BY n) AS until FROM starts
)
SELECT tickets_id, CAST(row_number() OVER (PARTITION BY tickets_id ORDER BY n) AS INTEGER) AS period,
    new_status AS status, date AS since, until, (epoch_us(until) - epoch_us(date)) // 1000000 AS seconds
FROM ended
"""

TICKET_REOPEN_RATE_SQL = BUCKETED_CTE + """
, history AS (
    SELECT tickets_id, date, new_status, row_number() OVER (PARTITION BY tickets_id ORDER BY date, id) AS n
    FROM ticket_status_changes WHERE date IS NOT NULL
), solved AS (
    SELECT tickets_id, min(n) AS n, arg_min(date, n) AS date FROM history WHERE new_status IN (5, 6) GROUP BY 1
), marked AS (
    SELECT strftime(s.date, '%Y-%m') AS month, live.bucket, EXISTS (
        SELECT 1 FROM history h WHERE h.tickets_id = s.tickets_id AND h.n > s.n AND h.new_status BETWEEN 1 AND 4) AS again
    FROM live JOIN solved s ON s.tickets_id = live.id
)
SELECT month, bucket, count(*) AS solved, count(*) FILTER (WHERE again) AS reopened,
    count(*) FILTER (WHERE again) / count(*) AS reopen_rate
FROM marked GROUP BY 1, 2
"""

TICKET_BACKLOG_FLOW_SQL = """
WITH history AS (
    SELECT c.tickets_id, c.date, c.new_status <= 4 AS is_open,
        lag(c.new_status <= 4) OVER w AS was_open, lead(c.date) OVER w AS until
    FROM ticket_status_changes c
    WHERE c.date IS NOT NULL AND c.new_status BETWEEN 1 AND 6
        AND c.tickets_id IN (SELECT id FROM help_tickets WHERE is_deleted = 0 AND status BETWEEN 1 AND 6)
    WINDOW w AS (PARTITION BY c.tickets_id ORDER BY c.date, c.id, c.new_status)
), days AS (
    SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-12-31', INTERVAL 1 DAY)) AS DATE) AS day
), flow AS (
    SELECT CAST(date AS DATE) AS day, count(*) FILTER (WHERE was_open IS NULL AND is_open) AS arrived,
        count(*) FILTER (WHERE was_open AND NOT is_open) AS solved,
        count(*) FILTER (WHERE NOT was_open AND is_open) AS reopened
    FROM history GROUP BY 1
), standing AS (
    SELECT d.day, count(*) AS n FROM days d JOIN history h
        ON h.is_open AND h.date < d.day + 1 AND (h.until IS NULL OR h.until >= d.day + 1)
    GROUP BY 1
)
SELECT d.day, coalesce(arrived, 0) AS arrived, coalesce(solved, 0) AS solved, coalesce(reopened, 0) AS reopened,
    coalesce(n, 0) AS open_at_end
FROM days d LEFT JOIN flow f ON f.day = d.day LEFT JOIN standing s ON s.day = d.day
"""

TICKET_TASK_EFFORT_SQL = """
SELECT users_id_tech, strftime(date, '%Y-%m') AS month, count(*) AS tasks, count(DISTINCT tickets_id) AS tickets,
    coalesce(sum(actiontime), 0) / 3600.0 AS action_hours, count(*) FILTER (WHERE is_private = 1) AS private_tasks,
    count(*) FILTER (WHERE state = 2) AS done_tasks
FROM ticket_tasks WHERE users_id_tech <> 0 AND date IS NOT NULL GROUP BY 1, 2
"""

SATISFACTION_BY_CATEGORY_SQL = f"""
WITH cat AS ({CATEGORY_DIMENSION_SQL})
SELECT strftime(s.date_answered, '%Y-%m') AS month, coalesce(cat.bucket, 'SIN DEFINICION') AS bucket,
    count(*) AS surveys, avg(s.satisfaction) AS avg_score,
    avg(CASE WHEN s.satisfaction >= 4 THEN 1.0 ELSE 0.0 END) AS satisfied_share
FROM ticket_satisfactions s JOIN help_tickets t ON t.id = s.tickets_id
LEFT JOIN cat ON cat.id = t.itilcategories_id
WHERE s.satisfaction BETWEEN 1 AND 5 AND s.date_answered IS NOT NULL
GROUP BY 1, 2
"""

LOCATION_ROLLUP_SQL = """
WITH rows AS (
    SELECT trim(string_split(l.completename, '>')[1]) AS l1, trim(string_split(l.completename, '>')[2]) AS l2,
        trim(string_split(l.completename, '>')[3]) AS l3
    FROM help_tickets t LEFT JOIN ticket_locations l ON l.id = t.locations_id
    WHERE t.is_deleted = 0 AND t.status BETWEEN 1 AND 6
)
SELECT 3 AS grouping_level, l1, l2, l3, count(*) AS tickets FROM rows GROUP BY l1, l2, l3
UNION ALL SELECT 2, l1, l2, NULL, count(*) FROM rows GROUP BY l1, l2
UNION ALL SELECT 1, l1, NULL, NULL, count(*) FROM rows GROUP BY l1
UNION ALL SELECT 0, NULL, NULL, NULL, count(*) FROM rows
"""

TICKET_VALIDATION_SQL = """
WITH t AS (
    SELECT h.*, c.id IS NOT NULL AS cat_ok, l.id IS NOT NULL AS loc_ok, r.id IS NOT NULL AS rt_ok
    FROM help_tickets h
    LEFT JOIN ticket_categories c ON c.id = h.itilcategories_id
    LEFT JOIN ticket_locations l ON l.id = h.locations_id
    LEFT JOIN request_types r ON r.id = h.requesttypes_id
)
SELECT id, 'bad_status' AS issue, CAST(status AS VARCHAR) AS value FROM t WHERE status NOT BETWEEN 1 AND 6
UNION ALL SELECT id, 'bad_deleted', CAST(is_deleted AS VARCHAR) FROM t WHERE is_deleted NOT IN (0, 1)
UNION ALL SELECT id, 'no_open_date', NULL FROM t WHERE date IS NULL
UNION ALL SELECT id, 'closed_before_open', strftime(closedate, '%Y-%m-%d %H:%M:%S') FROM t WHERE closedate < date
UNION ALL SELECT id, 'solved_before_open', strftime(solvedate, '%Y-%m-%d %H:%M:%S') FROM t WHERE solvedate < date
UNION ALL SELECT id, 'unknown_category', CAST(itilcategories_id AS VARCHAR) FROM t
    WHERE itilcategories_id <> 0 AND NOT cat_ok
UNION ALL SELECT id, 'unknown_location', CAST(locations_id AS VARCHAR) FROM t WHERE locations_id <> 0 AND NOT loc_ok
UNION ALL SELECT id, 'unknown_request_type', CAST(requesttypes_id AS VARCHAR) FROM t
    WHERE requesttypes_id <> 0 AND NOT rt_ok
"""

ROSTER_VALIDATION_SQL = """
WITH r AS (
    SELECT a.*, count(*) OVER (PARTITION BY device_name) AS n FROM agent_roster a
)
SELECT device_name, agent_name, extension, 'null_device' AS issue FROM r WHERE device_name IS NULL
UNION ALL SELECT device_name, agent_name, extension, 'duplicate_device' FROM r WHERE device_name IS NOT NULL AND n > 1
UNION ALL SELECT device_name, agent_name, extension, 'lowercase_device' FROM r WHERE device_name <> upper(device_name)
UNION ALL SELECT device_name, agent_name, extension, 'missing_extension' FROM r
    WHERE extension IS NULL OR trim(extension) = ''
UNION ALL SELECT device_name, agent_name, extension, 'non_digit_extension' FROM r
    WHERE trim(extension) <> '' AND NOT regexp_matches(trim(extension), '^[0-9]+$')
UNION ALL SELECT device_name, agent_name, extension, 'padded_name' FROM r WHERE agent_name <> trim(agent_name)
"""

_WALK_SQL = """
WITH RECURSIVE walk(id, cur, ids, names, stop, cyclic) AS (
    SELECT id, {parent}, [id], [name], false, false FROM {table}
    UNION ALL
    SELECT w.id, p.{parent}, list_append(w.ids, p.id), list_prepend(p.name, w.names),
        false, false
    FROM walk w JOIN {table} p ON p.id = w.cur
    WHERE NOT w.stop AND w.cur <> 0 AND NOT list_contains(w.ids, w.cur)
), ends AS (
    SELECT w.*, (w.cur IS NOT NULL AND w.cur <> 0 AND list_contains(w.ids, w.cur)) AS is_cycle,
        row_number() OVER (PARTITION BY w.id ORDER BY len(w.ids) DESC) AS rn
    FROM walk w
), paths AS (
    SELECT id, array_to_string(names, ' > ') AS path, CAST(len(names) AS INTEGER) AS depth, ids[-1] AS root_id,
        is_cycle AS cyclic, ids
    FROM ends WHERE rn = 1
)
"""

CATEGORY_TREE_PATHS_SQL = _WALK_SQL.format(parent="itilcategories_id", table="ticket_categories") + """
SELECT p.id, p.path, p.depth, p.root_id, p.cyclic, coalesce(p.path = c.completename, false) AS matches_stored
FROM paths p JOIN ticket_categories c ON c.id = p.id
"""

LOCATION_TREE_PATHS_SQL = _WALK_SQL.format(parent="locations_id", table="ticket_locations") + """
, direct AS (
    SELECT locations_id, count(*) AS n FROM help_tickets WHERE is_deleted = 0 AND status BETWEEN 1 AND 6 GROUP BY 1
), credited AS (
    SELECT unnest(list_distinct(p.ids)) AS node, coalesce(d.n, 0) AS n FROM paths p LEFT JOIN direct d ON d.locations_id = p.id
)
SELECT p.id, p.path, p.depth, CAST(coalesce((SELECT sum(n) FROM credited WHERE node = p.id), 0) AS BIGINT) AS tickets,
    CAST(coalesce(d.n, 0) AS BIGINT) AS direct_tickets
FROM paths p LEFT JOIN direct d ON d.locations_id = p.id
"""

CALLS_NEAR_TICKETS_SQL = FACTS_CTE + """
, live AS (
    SELECT id, date FROM help_tickets WHERE is_deleted = 0 AND status BETWEEN 1 AND 6
), req AS (
    SELECT tickets_id, users_id FROM (
        SELECT *, row_number() OVER (PARTITION BY tickets_id
                                     ORDER BY users_id NULLS FIRST, alternative_email NULLS FIRST) AS rn
        FROM ticket_links WHERE type = 1
    ) WHERE rn = 1
), asked AS (
    SELECT t.id, r.users_id, trim(u.mobile) AS number, epoch_us(t.date) // 1000000 + 18000 AS opened
    FROM live t JOIN req r ON r.tickets_id = t.id JOIN desk_users u ON u.id = r.users_id
    WHERE r.users_id <> 0 AND trim(u.mobile) <> ''
), cand AS (
    SELECT a.id, a.users_id, a.opened, f.pkid, f.started,
        row_number() OVER (PARTITION BY a.id ORDER BY f.started DESC, f.pkid DESC) AS rn,
        count(*) OVER (PARTITION BY a.id) AS n
    FROM asked a JOIN facts f ON f.caller = a.number AND f.direction IN ('inbound', 'ivr')
        AND f.started BETWEEN a.opened - 3600 AND a.opened
)
SELECT id, users_id, pkid, CAST(opened - started AS BIGINT) AS seconds_before, n AS calls_in_hour
FROM cand WHERE rn = 1
"""

# History of daily reports for run dates 2026-01-01 to 2027-01-01: each ticket under the day after its opening.
TICKET_REPORT_HISTORY_SQL = "SELECT CAST(Fecha_de_apertura AS DATE) + 1 AS report_date, * FROM (" + report_sql(
    "2025-12-31 00:00:00", "2027-01-01 00:00:00"
).replace("ORDER BY t.date_mod DESC NULLS LAST, t.id", "") + ")"

TICKET_TRENDING_WORDS_SQL = r"""
WITH live AS (
    SELECT id, CAST(date AS DATE) AS day, concat_ws(chr(10), name, content) AS text
    FROM help_tickets WHERE is_deleted = 0 AND status BETWEEN 1 AND 6 AND date IS NOT NULL
), words AS (
    SELECT DISTINCT id, day, nfc_normalize(lower(unnest(regexp_extract_all(text, '[\p{L}\p{M}]+')))) AS word FROM live
), w AS (
    SELECT day, word, count(*) AS tickets FROM words GROUP BY ALL
), t AS (
    SELECT day, count(*) AS n FROM live GROUP BY day
), before AS (
    SELECT a.day, a.n, sum(b.n) AS m FROM t a JOIN t b ON b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY ALL
), counts AS (
    SELECT w.day, w.word, w.tickets, t.n, t.m,
        coalesce(sum(w.tickets) OVER (PARTITION BY w.word ORDER BY w.day
                                      RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) AS v
    FROM w LEFT JOIN before t ON t.day = w.day
), scored AS (
    SELECT *, (v + 1) / (m + 2) AS p FROM counts WHERE m > 0
)
SELECT day, word, tickets, n * p AS expected, (tickets - n * p) / sqrt(n * p * (1 - p)) AS score
FROM scored WHERE (tickets - n * p) / sqrt(n * p * (1 - p)) >= 3
"""
