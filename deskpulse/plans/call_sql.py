"""Reference SQL (DuckDB dialect) stating what the call queries return.

Each constant is a complete statement over the raw tables registered as views
under their own names; the test suite runs them with DuckDB and compares the
rows with the Spark queries.
"""

from __future__ import annotations

# Clean rows with parsed epochs, and the enriched layout (shared opening of the statements).
ENRICHED_CTE = r"""
WITH nontype AS (
    SELECT * FROM cdr_records WHERE cdrRecordType IS DISTINCT FROM 'INTEGER'
), clean AS (
    SELECT *,
        CAST(regexp_extract(dateTimeOrigination, '-?[0-9]+') AS BIGINT) AS o,
        CAST(regexp_extract(dateTimeConnect, '-?[0-9]+') AS BIGINT) AS c,
        CAST(regexp_extract(dateTimeDisconnect, '-?[0-9]+') AS BIGINT) AS d
    FROM nontype
    WHERE coalesce(regexp_matches(dateTimeOrigination, '^\s*-?[0-9]+\s*$'), false)
      AND coalesce(regexp_matches(dateTimeConnect, '^\s*-?[0-9]+\s*$'), false)
      AND coalesce(regexp_matches(dateTimeDisconnect, '^\s*-?[0-9]+\s*$'), false)
), timed AS (
    SELECT *,
        CASE WHEN c = 0 THEN d ELSE c END AS ce,
        NULLIF(d, 0) AS dd,
        CASE WHEN c = 0 THEN 0 ELSE d - c END AS talk,
        (CASE WHEN c = 0 THEN d ELSE c END) - o AS ring
    FROM clean
), parts AS (
    SELECT *,
        CASE WHEN floor(talk / 86400) BETWEEN 0 AND 500 THEN ((talk % 86400) + 86400) % 86400 END AS talk_s,
        CASE WHEN floor(ring / 86400) BETWEEN 0 AND 500 THEN ((ring % 86400) + 86400) % 86400 END AS ring_s
    FROM timed
), enriched AS (
    SELECT
        origDeviceName, destDeviceName, callingPartyNumber,
        o AS dateTimeOrigination, c AS dateTimeConnect, d AS dateTimeDisconnect,
        originalCalledPartyNumber, lastRedirectDn, originalCalledPartyPattern, lastRedirectingPartyPattern,
        finalCalledPartyNumber,
        DATE '1970-01-01' + CAST(floor((o - 18000) / 86400) AS INTEGER) AS dateTimeOrigination_date,
        printf('%02d:%02d:%02d', (((o - 18000) % 86400 + 86400) % 86400) // 3600,
               ((((o - 18000) % 86400 + 86400) % 86400) % 3600) // 60, (((o - 18000) % 86400 + 86400) % 86400) % 60)
            AS dateTimeOrigination_hour,
        DATE '1970-01-01' + CAST(floor((ce - 18000) / 86400) AS INTEGER) AS dateTimeConnect_date,
        printf('%02d:%02d:%02d', (((ce - 18000) % 86400 + 86400) % 86400) // 3600,
               ((((ce - 18000) % 86400 + 86400) % 86400) % 3600) // 60, (((ce - 18000) % 86400 + 86400) % 86400) % 60)
            AS dateTimeConnect_hour,
        DATE '1970-01-01' + CAST(floor((dd - 18000) / 86400) AS INTEGER) AS dateTimeDisconnect_date,
        CASE WHEN dd IS NOT NULL THEN
        printf('%02d:%02d:%02d', (((dd - 18000) % 86400 + 86400) % 86400) // 3600,
               ((((dd - 18000) % 86400 + 86400) % 86400) % 3600) // 60, (((dd - 18000) % 86400 + 86400) % 86400) % 60)
        END AS dateTimeDisconnect_hour,
        talk AS Disconnect_Connect,
        CAST(floor(talk / 86400) AS BIGINT) AS Disconnect_Connect_days,
        CASE WHEN talk_s IS NOT NULL THEN printf('%02d:%02d:%02d', talk_s // 3600, (talk_s % 3600) // 60, talk_s % 60) END
            AS Disconnect_Connect_time,
        talk_s AS Disconnect_Connect_seconds,
        ring AS Dur_timbrado,
        CAST(floor(ring / 86400) AS BIGINT) AS Dur_timbrado_days,
        CASE WHEN ring_s IS NOT NULL THEN printf('%02d:%02d:%02d', ring_s // 3600, (ring_s % 3600) // 60, ring_s % 60) END
            AS Dur_timbrado_time,
        ring_s AS Dur_timbrado_seconds,
        originalCalledPartyNumberPartition, callingPartyNumberPartition, finalCalledPartyNumberPartition,
        lastRedirectDnPartition, duration, pkid,
        source_file, landed_at, huntPilotDN, wasCallQueued, totalWaitTimeInQueue, globalCallID_callId
    FROM parts
)
"""

ENRICHED_COLUMNS_SQL = """
    origDeviceName, destDeviceName, callingPartyNumber, dateTimeOrigination, dateTimeConnect, dateTimeDisconnect,
    originalCalledPartyNumber, lastRedirectDn, originalCalledPartyPattern, lastRedirectingPartyPattern,
    finalCalledPartyNumber, dateTimeOrigination_date, dateTimeOrigination_hour, dateTimeConnect_date,
    dateTimeConnect_hour, dateTimeDisconnect_date, dateTimeDisconnect_hour, Disconnect_Connect,
    Disconnect_Connect_days, Disconnect_Connect_time, Disconnect_Connect_seconds, Dur_timbrado, Dur_timbrado_days,
    Dur_timbrado_time, Dur_timbrado_seconds, originalCalledPartyNumberPartition, callingPartyNumberPartition,
    finalCalledPartyNumberPartition, lastRedirectDnPartition, duration, pkid
"""

CDR_ENRICH_SQL = ENRICHED_CTE + f"SELECT {ENRICHED_COLUMNS_SQL} FROM enriched"

CDR_REJECT_ROWS_SQL = r"""
WITH nontype AS (
    SELECT *,
        coalesce(regexp_matches(dateTimeOrigination, '^\s*-?[0-9]+\s*$'), false) AS ok_o,
        coalesce(regexp_matches(dateTimeConnect, '^\s*-?[0-9]+\s*$'), false) AS ok_c,
        coalesce(regexp_matches(dateTimeDisconnect, '^\s*-?[0-9]+\s*$'), false) AS ok_d
    FROM cdr_records WHERE cdrRecordType IS DISTINCT FROM 'INTEGER'
)
SELECT pkid, source_file,
    CASE WHEN NOT ok_o THEN 'dateTimeOrigination' WHEN NOT ok_c THEN 'dateTimeConnect' ELSE 'dateTimeDisconnect' END
        AS bad_column,
    CASE WHEN NOT ok_o THEN dateTimeOrigination WHEN NOT ok_c THEN dateTimeConnect ELSE dateTimeDisconnect END
        AS bad_value
FROM nontype WHERE NOT (ok_o AND ok_c AND ok_d)
"""

ROUTE_CLASS_SQL = """CASE WHEN {p} IS NULL THEN 'CEL' WHEN contains({p}, 'PTT_CELL_HQ') THEN 'CEL'
    WHEN contains({p}, 'PTT_LDN_HQ') THEN 'DDN' WHEN contains({p}, 'PTT_LOCAL') THEN 'LOC' ELSE 'NA' END"""

IVR_REPORT_SQL = ENRICHED_CTE + """
SELECT strftime(dateTimeConnect_date, '%d/%m/%Y') AS Fecha, dateTimeConnect_hour AS Hora,
    callingPartyNumber AS Num_Origen, Dur_timbrado_seconds AS DurTimbrado_seg, Dur_timbrado_time AS DurTimbrado,
    CASE WHEN Disconnect_Connect_seconds = 0 THEN 'A' ELSE 'R' END AS Tipo_de_Respuesta,
    Disconnect_Connect_seconds AS DuracionLlamada_seg, Disconnect_Connect_time AS DuracionLlamada,
    'IVR' AS Telf_DIED
FROM enriched
WHERE contains(destDeviceName, 'P_EDU') AND length(callingPartyNumber) >= 7
ORDER BY dateTimeConnect_date, dateTimeConnect_hour, pkid
"""

OUTBOUND_REPORT_SQL = ENRICHED_CTE + f"""
SELECT strftime(e.dateTimeConnect_date, '%d/%m/%Y') AS Fecha, e.dateTimeConnect_hour AS Hora,
    r.extension AS Anexo, r.agent_name AS Nombre_Empleado, e.finalCalledPartyNumber AS Numero,
    e.Dur_timbrado_time AS Tiempo_Timbrado, 'R' AS Tipo_Resp_Llamada,
    e.Disconnect_Connect_time AS Duracion_Real, e.Disconnect_Connect_seconds AS Duracion_Llamada,
    {ROUTE_CLASS_SQL.format(p='e.finalCalledPartyNumberPartition')} AS Global
FROM enriched e JOIN agent_roster r ON e.origDeviceName = r.device_name
WHERE coalesce(e.Disconnect_Connect_seconds <> 0, true) AND length(e.finalCalledPartyNumber) >= 7
"""

EXTENSIONS_CTE = """, ext AS (
    SELECT DISTINCT trim(extension) AS extension FROM agent_roster
    WHERE extension IS NOT NULL AND trim(extension) <> ''
    UNION SELECT '30890' UNION SELECT '30990' UNION SELECT '20001'
)
"""

_INBOUND_SELECT = f"""
SELECT strftime(e.dateTimeConnect_date, '%d/%m/%Y') AS Fecha, e.dateTimeConnect_hour AS Hora,
    r.extension AS Anexo, r.agent_name AS Nombre_Empleado, e.callingPartyNumber AS Numero,
    e.Disconnect_Connect_time AS Duracion_Real, e.Disconnect_Connect_seconds AS Duracion_Llamada,
    {ROUTE_CLASS_SQL.format(p='e.finalCalledPartyNumberPartition')} AS Global,
    CASE WHEN e.Disconnect_Connect_seconds = 0 THEN 'A' ELSE 'R' END AS Tipo_Resp_Llamada,
    e.Dur_timbrado_time AS Tiempo_Timbrado,
    {{desv}} AS Desv_de_Desv_a
FROM enriched e JOIN agent_roster r ON e.destDeviceName = r.device_name
WHERE coalesce(trim(r.extension) <> '', false)
  AND e.finalCalledPartyNumber IN (SELECT extension FROM ext)
  AND e.originalCalledPartyNumber IN (SELECT extension FROM ext)
  AND length(e.callingPartyNumber) >= 7
ORDER BY e.dateTimeConnect_date, e.dateTimeConnect_hour, e.pkid
"""

INBOUND_REPORT_SQL = ENRICHED_CTE + EXTENSIONS_CTE + _INBOUND_SELECT.format(
    desv="CASE WHEN e.Disconnect_Connect_seconds = 0 THEN '' ELSE 'R' END"
)

INBOUND_DIVERSION_LABELS_SQL = ENRICHED_CTE + EXTENSIONS_CTE + _INBOUND_SELECT.format(
    desv="""CASE WHEN e.Disconnect_Connect_seconds = 0 THEN ''
        WHEN e.originalCalledPartyNumber = '30990' THEN 'CENTRAL P_EDU'
        WHEN e.originalCalledPartyNumber = '20001' THEN 'CENTRAL 6155800' ELSE '' END"""
)

EXTENSION_SET_SQL = """
SELECT DISTINCT trim(extension) AS extension FROM agent_roster
WHERE extension IS NOT NULL AND trim(extension) <> ''
UNION SELECT '30890' UNION SELECT '30990' UNION SELECT '20001'
"""

# One fact row per record id, as call_facts defines it (opening of the metric statements).
FACTS_CTE = ENRICHED_CTE + """
, firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY pkid ORDER BY landed_at, source_file) AS rn FROM clean
    ) WHERE rn = 1 AND o <> 0
), roster_dev AS (
    SELECT DISTINCT device_name AS device FROM agent_roster WHERE device_name IS NOT NULL
), facts AS (
    SELECT f.pkid, f.globalCallID_callId AS call_id, f.o AS started, NULLIF(f.d, 0) AS ended,
        DATE '1970-01-01' + CAST(floor((f.o - 18000) / 86400) AS INTEGER) AS day,
        CAST((((f.o - 18000) % 86400 + 86400) % 86400) // 3600 AS INTEGER) AS hour,
        CASE WHEN coalesce(contains(f.destDeviceName, 'P_EDU'), false) THEN 'ivr'
             WHEN rd.device IS NOT NULL AND ro.device IS NOT NULL THEN 'internal'
             WHEN rd.device IS NOT NULL THEN 'inbound'
             WHEN ro.device IS NOT NULL THEN 'outbound' ELSE 'other' END AS direction,
        CASE WHEN rd.device IS NOT NULL THEN f.destDeviceName WHEN ro.device IS NOT NULL THEN f.origDeviceName END
            AS agent_device,
        f.callingPartyNumber AS caller, f.finalCalledPartyNumber AS callee,
        f.c > 0 AS answered,
        CASE WHEN f.c > 0 THEN CASE WHEN f.c - f.o >= 0 THEN f.c - f.o END
             WHEN f.d <> 0 AND f.d - f.o >= 0 THEN f.d - f.o END AS ring_seconds,
        CASE WHEN NOT (f.c > 0) THEN 0 WHEN f.d >= f.c AND f.c > 0 THEN f.d - f.c END AS talk_seconds,
        """ + ROUTE_CLASS_SQL.format(p="f.finalCalledPartyNumberPartition") + """ AS route
    FROM firsts f
    LEFT JOIN roster_dev rd ON rd.device = f.destDeviceName
    LEFT JOIN roster_dev ro ON ro.device = f.origDeviceName
)
"""

CALL_FACTS_SQL = FACTS_CTE + """
SELECT pkid, call_id, started, ended, day, hour, direction, agent_device, caller, callee, answered,
    ring_seconds, talk_seconds, route FROM facts
"""

AGENT_DAILY_CALLS_SQL = FACTS_CTE + """
SELECT agent_device, day,
    count(*) FILTER (WHERE direction = 'inbound') AS inbound_calls,
    count(*) FILTER (WHERE direction = 'inbound' AND answered) AS inbound_answered,
    count(*) FILTER (WHERE direction = 'outbound') AS outbound_calls,
    count(*) FILTER (WHERE direction = 'outbound' AND answered) AS outbound_answered,
    CAST(coalesce(sum(talk_seconds), 0) AS BIGINT) AS talk_seconds
FROM facts WHERE direction IN ('inbound', 'outbound') GROUP BY agent_device, day
"""

AGENT_HANDLE_TIME_DAILY_SQL = FACTS_CTE + """
SELECT agent_device, day, count(*) AS answered_calls, avg(talk_seconds) AS avg_talk_seconds,
    CAST(quantile_cont(talk_seconds, 0.5) AS DOUBLE) AS median_talk_seconds,
    CAST(quantile_cont(talk_seconds, 0.9) AS DOUBLE) AS p90_talk_seconds
FROM facts
WHERE direction IN ('inbound', 'outbound') AND answered AND agent_device IS NOT NULL AND day IS NOT NULL
    AND talk_seconds IS NOT NULL
GROUP BY agent_device, day
"""

HOURLY_CALL_VOLUME_SQL = FACTS_CTE + """
SELECT day, hour, direction, count(*) AS calls, count(*) FILTER (WHERE answered) AS answered,
    CAST(coalesce(sum(talk_seconds), 0) AS BIGINT) AS talk_seconds, avg(ring_seconds) AS avg_ring_seconds
FROM facts GROUP BY day, hour, direction
"""

IVR_DAILY_SUMMARY_SQL = FACTS_CTE + """
SELECT day, count(*) AS calls, count(*) FILTER (WHERE answered) AS answered,
    count(*) FILTER (WHERE NOT answered) AS abandoned, count(DISTINCT caller) AS callers,
    avg(talk_seconds) FILTER (WHERE answered) AS avg_talk_seconds
FROM facts WHERE direction = 'ivr' GROUP BY day
"""

EXTENSION_ANSWER_RATE_SQL = FACTS_CTE + """
SELECT agent_device, count(*) AS calls, count(*) FILTER (WHERE answered) AS answered,
    count(*) FILTER (WHERE answered) / count(*) AS answer_rate
FROM facts WHERE direction = 'inbound' GROUP BY agent_device
"""

ROUTE_CLASS_MIX_SQL = FACTS_CTE + """
SELECT month, route, calls, talk_seconds, calls / sum(calls) OVER (PARTITION BY month) AS share FROM (
    SELECT strftime(day, '%Y-%m') AS month, route, count(*) AS calls,
        CAST(coalesce(sum(talk_seconds), 0) AS BIGINT) AS talk_seconds
    FROM facts WHERE direction = 'outbound' AND answered GROUP BY 1, 2
)
"""

TOP_EXTERNAL_CALLERS_SQL = FACTS_CTE + """
SELECT month, CAST(rank AS INTEGER) AS rank, caller, calls FROM (
    SELECT month, caller, calls, row_number() OVER (PARTITION BY month ORDER BY calls DESC, caller) AS rank FROM (
        SELECT strftime(day, '%Y-%m') AS month, caller, count(*) AS calls FROM facts
        WHERE direction IN ('inbound', 'ivr') AND length(caller) >= 7 GROUP BY 1, 2
    )
) WHERE rank <= 20
"""

CALL_LEG_CHAINS_SQL = FACTS_CTE + """
SELECT call_id, count(*) AS legs, array_to_string(list_sort(list(DISTINCT direction)), ',') AS directions,
    min(started) AS first_started, max(ended) AS last_ended, count(*) FILTER (WHERE answered) AS answered_legs,
    count(DISTINCT agent_device) AS agents
FROM facts GROUP BY call_id
"""

AGENT_HANDOFFS_SQL = FACTS_CTE + """
, seq AS (
    SELECT day, agent_device, lag(agent_device) OVER (PARTITION BY call_id ORDER BY started, pkid) AS prev
    FROM facts WHERE call_id IS NOT NULL AND agent_device IS NOT NULL AND started IS NOT NULL
)
SELECT strftime(day, '%Y-%m') AS month, prev AS from_device, agent_device AS to_device, count(*) AS handoffs
FROM seq WHERE prev IS NOT NULL AND prev <> agent_device GROUP BY 1, 2, 3
"""

TALK_TIME_HISTOGRAM_SQL = FACTS_CTE + """
SELECT direction, low, high, count(*) AS calls, count(*) / sum(count(*)) OVER (PARTITION BY direction) AS share
FROM (
    SELECT direction,
        CASE WHEN talk_seconds >= 3600 THEN 3600 WHEN talk_seconds >= 1800 THEN 1800 WHEN talk_seconds >= 600 THEN 600
             WHEN talk_seconds >= 300 THEN 300 WHEN talk_seconds >= 120 THEN 120 WHEN talk_seconds >= 60 THEN 60
             WHEN talk_seconds >= 30 THEN 30 WHEN talk_seconds >= 0 THEN 0 END AS low,
        CASE WHEN talk_seconds >= 3600 THEN NULL WHEN talk_seconds >= 1800 THEN 3600 WHEN talk_seconds >= 600 THEN 1800
             WHEN talk_seconds >= 300 THEN 600 WHEN talk_seconds >= 120 THEN 300 WHEN talk_seconds >= 60 THEN 120
             WHEN talk_seconds >= 30 THEN 60 WHEN talk_seconds >= 0 THEN 30 END AS high
    FROM facts WHERE answered AND talk_seconds IS NOT NULL
) WHERE low IS NOT NULL
GROUP BY direction, low, high
"""

FREQUENT_NUMBERS_SQL = FACTS_CTE + """
, occ AS (
    SELECT caller AS number FROM facts WHERE length(caller) >= 7
    UNION ALL SELECT callee FROM facts WHERE length(callee) >= 7
), counts AS (SELECT number, count(*) AS occurrences FROM occ GROUP BY number)
SELECT number, occurrences FROM counts WHERE occurrences >= 0.001 * (SELECT count(*) FROM occ)
"""

AGENT_MONTHLY_RANK_SQL = FACTS_CTE + """
SELECT month, agent_device, answered, CAST(rank() OVER (PARTITION BY month ORDER BY answered DESC) AS INTEGER) AS rank,
    talk_seconds FROM (
    SELECT strftime(day, '%Y-%m') AS month, agent_device, count(*) AS answered,
        CAST(coalesce(sum(talk_seconds), 0) AS BIGINT) AS talk_seconds
    FROM facts WHERE direction IN ('inbound', 'outbound') AND answered AND agent_device IS NOT NULL GROUP BY 1, 2
)
"""

SERVICE_LEVEL_DAILY_SQL = FACTS_CTE + """
SELECT day, count(*) AS offered, count(*) FILTER (WHERE answered) AS answered,
    count(*) FILTER (WHERE answered AND ring_seconds <= 20) AS within_threshold,
    count(*) FILTER (WHERE answered AND ring_seconds <= 20) / count(*) AS service_level
FROM facts WHERE direction = 'inbound' GROUP BY day
"""

MONTHLY_CALL_KPIS_SQL = FACTS_CTE + """
SELECT strftime(day, '%Y-%m') AS month,
    count(*) FILTER (WHERE direction = 'inbound') AS inbound_offered,
    count(*) FILTER (WHERE direction = 'inbound' AND answered)
        / nullif(count(*) FILTER (WHERE direction = 'inbound'), 0) AS inbound_answer_rate,
    count(*) FILTER (WHERE direction = 'inbound' AND answered AND ring_seconds <= 20)
        / nullif(count(*) FILTER (WHERE direction = 'inbound'), 0) AS service_level,
    avg(talk_seconds) FILTER (WHERE direction IN ('inbound', 'outbound') AND answered) AS aht_seconds,
    count(*) FILTER (WHERE direction = 'outbound' AND answered) AS outbound_answered,
    count(*) FILTER (WHERE direction = 'ivr') AS ivr_calls,
    count(*) FILTER (WHERE direction = 'ivr' AND NOT answered)
        / nullif(count(*) FILTER (WHERE direction = 'ivr'), 0) AS ivr_abandon_rate
FROM facts GROUP BY 1
"""

REPEAT_CALLERS_SQL = FACTS_CTE + """
SELECT caller, count(*) AS calls, count(*) FILTER (WHERE prev IS NOT NULL AND started - prev <= 86400) AS repeats,
    min(day) AS first_day, max(day) AS last_day
FROM (
    SELECT caller, day, started, lag(started) OVER (PARTITION BY caller ORDER BY started, pkid) AS prev
    FROM facts WHERE direction IN ('inbound', 'ivr') AND length(caller) >= 7
) GROUP BY caller HAVING count(*) FILTER (WHERE prev IS NOT NULL AND started - prev <= 86400) > 0
"""

CALLER_SESSIONS_SQL = FACTS_CTE + """
SELECT caller, min(started) AS session_start, max(started) AS session_last, count(*) AS calls,
    count(*) FILTER (WHERE answered) AS answered
FROM (
    SELECT *, sum(CASE WHEN prev IS NULL OR started - prev > 1800 THEN 1 ELSE 0 END)
        OVER (PARTITION BY caller ORDER BY started, pkid ROWS UNBOUNDED PRECEDING) AS session_no
    FROM (
        SELECT caller, pkid, started, answered, lag(started) OVER (PARTITION BY caller ORDER BY started, pkid) AS prev
        FROM facts WHERE direction IN ('inbound', 'ivr') AND length(caller) >= 7
    )
) GROUP BY caller, session_no
"""

UNANSWERED_CALLBACKS_SQL = FACTS_CTE + """
, missed AS (
    SELECT pkid, caller, started FROM facts
    WHERE direction IN ('inbound', 'ivr') AND NOT answered AND length(caller) >= 7
), cb AS (
    SELECT m.pkid, o.pkid AS cb_pkid, o.started - m.started AS delay,
        row_number() OVER (PARTITION BY m.pkid ORDER BY o.started, o.pkid) AS rn
    FROM missed m JOIN facts o ON o.direction = 'outbound' AND o.callee = m.caller
        AND o.started BETWEEN m.started AND m.started + 14400
)
SELECT m.pkid, m.caller, m.started, cb.cb_pkid IS NOT NULL AS called_back, cb.cb_pkid AS callback_pkid,
    cb.delay AS delay_seconds
FROM missed m LEFT JOIN cb ON cb.pkid = m.pkid AND cb.rn = 1
"""

AGENT_CALL_GAPS_SQL = FACTS_CTE + """
SELECT agent_device, day, count(*) AS answered_calls, avg(gap) AS avg_gap_seconds, CAST(max(gap) AS BIGINT) AS max_gap_seconds
FROM (
    SELECT agent_device, day,
        CASE WHEN prev_end IS NOT NULL THEN greatest(started + ring_seconds - prev_end, 0) END AS gap
    FROM (
        SELECT *, lag(started + ring_seconds + talk_seconds) OVER (PARTITION BY agent_device, day ORDER BY started, pkid)
            AS prev_end
        FROM facts WHERE answered AND agent_device IS NOT NULL AND talk_seconds IS NOT NULL
    )
) GROUP BY agent_device, day
"""

_PEAK_SQL = """
, ev AS (
    SELECT {keys}, s AS t, 1 AS delta FROM iv WHERE e > s
    UNION ALL SELECT {keys}, e AS t, -1 AS delta FROM iv WHERE e > s
), run AS (
    SELECT {keys}, t, sum(delta) OVER (PARTITION BY {keys} ORDER BY t, delta ROWS UNBOUNDED PRECEDING) AS open FROM ev
), best AS (
    SELECT {keys}, max(open) AS peak FROM run GROUP BY {keys}
), best_t AS (
    SELECT r.{first_key}{more}, min(r.t) AS peak_t FROM run r JOIN best b USING ({keys}) WHERE r.open = b.peak
    GROUP BY {keys}
)
"""

AGENT_PEAK_CONCURRENCY_SQL = FACTS_CTE + """
, iv AS (
    SELECT agent_device, day, started + ring_seconds AS s, started + ring_seconds + talk_seconds AS e
    FROM facts WHERE answered AND agent_device IS NOT NULL AND talk_seconds IS NOT NULL
)""" + _PEAK_SQL.format(keys="agent_device, day", first_key="agent_device", more=", r.day") + """
SELECT g.agent_device, g.day, CAST(coalesce(b.peak, 0) AS BIGINT) AS peak
FROM (SELECT DISTINCT agent_device, day FROM iv) g LEFT JOIN best b USING (agent_device, day)
"""

TRUNK_PEAK_CONCURRENCY_SQL = FACTS_CTE + """
, iv AS (
    SELECT day, started AS s, ended AS e FROM facts
    WHERE direction IN ('inbound', 'outbound', 'ivr') AND ended IS NOT NULL AND ended >= started
)""" + _PEAK_SQL.format(keys="day", first_key="day", more="") + """
SELECT g.day, CAST(coalesce(b.peak, 0) AS BIGINT) AS peak,
    TIMESTAMP '1970-01-01 00:00:00' + to_seconds(bt.peak_t - 18000) AS peak_at
FROM (SELECT DISTINCT day FROM iv) g LEFT JOIN best b USING (day) LEFT JOIN best_t bt USING (day)
"""

CALL_DURATIONS_SQL = ENRICHED_CTE + """
, firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pkid ORDER BY landed_at, source_file) AS rn FROM enriched)
    WHERE rn = 1
), ok AS (
    SELECT pkid,
        CASE WHEN Disconnect_Connect >= 0 AND Disconnect_Connect < 43286400 THEN Disconnect_Connect END AS t,
        CASE WHEN Dur_timbrado >= 0 AND Dur_timbrado < 43286400 THEN Dur_timbrado END AS r
    FROM firsts
)
SELECT pkid, t AS talk_seconds,
    CASE WHEN t IS NOT NULL THEN printf('%d:%02d:%02d', t // 3600, (t % 3600) // 60, t % 60) END AS talk_text,
    r AS ring_seconds,
    CASE WHEN r IS NOT NULL THEN printf('%d:%02d:%02d', r // 3600, (r % 3600) // 60, r % 60) END AS ring_text
FROM ok
"""

IVR_PORT_LOAD_SQL = ENRICHED_CTE + """
, firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pkid ORDER BY landed_at, source_file) AS rn FROM enriched)
    WHERE rn = 1
)
SELECT destDeviceName, strftime(dateTimeConnect_date, '%Y-%m') AS month, count(*) AS calls,
    count(*) FILTER (WHERE dateTimeConnect > 0) AS answered,
    CAST(coalesce(sum(Disconnect_Connect) FILTER (WHERE dateTimeConnect > 0 AND Disconnect_Connect >= 0), 0) AS BIGINT)
        AS talk_seconds
FROM firsts WHERE contains(destDeviceName, 'P_EDU') GROUP BY 1, 2
"""

ROSTER_UNMATCHED_DEVICES_SQL = ENRICHED_CTE + """
, firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pkid ORDER BY landed_at, source_file) AS rn FROM enriched)
    WHERE rn = 1
), seen AS (
    SELECT origDeviceName AS device, dateTimeOrigination AS o, dateTimeOrigination_date AS dd FROM firsts
    UNION ALL
    SELECT destDeviceName, dateTimeOrigination, dateTimeOrigination_date FROM firsts
    WHERE destDeviceName IS DISTINCT FROM origDeviceName
)
SELECT device, count(*) AS calls, min(dd) FILTER (WHERE o > 0) AS first_day, max(dd) FILTER (WHERE o > 0) AS last_day
FROM seen WHERE starts_with(device, 'CSF')
  AND device NOT IN (SELECT device_name FROM agent_roster WHERE device_name IS NOT NULL)
GROUP BY device
"""

QUEUE_WAIT_DAILY_SQL = ENRICHED_CTE + r"""
, firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY pkid ORDER BY landed_at, source_file) AS rn FROM clean)
    WHERE rn = 1 AND o > 0 AND wasCallQueued = '1'
)
SELECT huntPilotDN, DATE '1970-01-01' + CAST(floor((o - 18000) / 86400) AS INTEGER) AS day, count(*) AS queued,
    count(*) FILTER (WHERE c > 0) AS answered,
    avg(CASE WHEN regexp_matches(trim(totalWaitTimeInQueue), '^[0-9]+$') THEN CAST(trim(totalWaitTimeInQueue) AS BIGINT) END)
        AS avg_wait,
    max(CASE WHEN regexp_matches(trim(totalWaitTimeInQueue), '^[0-9]+$') THEN CAST(trim(totalWaitTimeInQueue) AS BIGINT) END)
        AS max_wait
FROM firsts GROUP BY 1, 2
"""

HUNT_GROUP_WAITS_SQL = ENRICHED_CTE + r"""
, firsts AS (
    SELECT *, make_timestamp((o - 18000) * 1000000) AS start,
        CASE WHEN regexp_matches(trim(totalWaitTimeInQueue), '^[0-9]+$') THEN CAST(trim(totalWaitTimeInQueue) AS BIGINT) END AS wait
    FROM (SELECT *, row_number() OVER (PARTITION BY pkid ORDER BY landed_at, source_file) AS rn FROM clean)
    WHERE rn = 1 AND o > 0 AND wasCallQueued = '1'
), grouped AS (
    SELECT DISTINCT f.pkid, f.huntPilotDN, f.c, f.wait, f.start, m.group_name
    FROM firsts f LEFT JOIN hunt_group_members m ON m.hunt_pilot = f.huntPilotDN AND trim(m.extension) = f.finalCalledPartyNumber
        AND (m.member_since IS NULL OR m.member_since <= f.start) AND (m.member_until IS NULL OR f.start < m.member_until)
)
SELECT huntPilotDN, group_name, strftime(start, '%Y-%m') AS month, count(*) AS queued, count(*) FILTER (WHERE c > 0) AS answered,
    avg(wait) AS avg_wait, max(wait) AS max_wait
FROM grouped GROUP BY 1, 2, 3
"""

CDR_DUPLICATE_RECORDS_SQL = """
SELECT pkid, count(*) AS copies, count(DISTINCT source_file) AS files,
    count(DISTINCT (cdrRecordType, globalCallID_callManagerId, globalCallID_callId, origLegCallIdentifier,
        dateTimeOrigination, callingPartyNumber, origCause_value, destLegIdentifier, originalCalledPartyNumber,
        finalCalledPartyNumber, destCause_value, dateTimeConnect, dateTimeDisconnect, lastRedirectDn, pkid,
        originalCalledPartyNumberPartition, callingPartyNumberPartition, finalCalledPartyNumberPartition,
        lastRedirectDnPartition, duration, origDeviceName, destDeviceName, comment, huntPilotDN, wasCallQueued,
        totalWaitTimeInQueue, originalCalledPartyPattern, lastRedirectingPartyPattern)) = 1 AS identical,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM cdr_records WHERE cdrRecordType IS DISTINCT FROM 'INTEGER'
GROUP BY pkid HAVING count(*) > 1
"""

LATE_CDR_ROWS_SQL = ENRICHED_CTE + """
SELECT pkid, source_file, TIMESTAMP '1970-01-01 00:00:00' + to_seconds(o - 18000) AS call_at, landed_at,
    date_diff('second', TIMESTAMP '1970-01-01 00:00:00' + to_seconds(o - 18000), landed_at) AS lateness_seconds
FROM clean
WHERE o > 0 AND date_diff('second', TIMESTAMP '1970-01-01 00:00:00' + to_seconds(o - 18000), landed_at) > 86400
"""

CDR_QUALITY_SUMMARY_SQL = r"""
WITH flagged AS (
    SELECT *,
        cdrRecordType IS NOT DISTINCT FROM 'INTEGER' AS is_type,
        coalesce(regexp_matches(dateTimeOrigination, '^\s*-?[0-9]+\s*$'), false)
            AND coalesce(regexp_matches(dateTimeConnect, '^\s*-?[0-9]+\s*$'), false)
            AND coalesce(regexp_matches(dateTimeDisconnect, '^\s*-?[0-9]+\s*$'), false) AS ok
    FROM cdr_records
), parsed AS (
    SELECT *,
        CASE WHEN ok THEN CAST(regexp_extract(dateTimeOrigination, '-?[0-9]+') AS BIGINT) END AS o,
        CASE WHEN ok THEN CAST(regexp_extract(dateTimeConnect, '-?[0-9]+') AS BIGINT) END AS c,
        CASE WHEN ok THEN CAST(regexp_extract(dateTimeDisconnect, '-?[0-9]+') AS BIGINT) END AS d
    FROM flagged
)
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE is_type) AS type_rows,
    count(*) FILTER (WHERE cdrRecordType IS NULL) AS null_type,
    count(*) FILTER (WHERE NOT is_type AND NOT ok) AS bad_epoch,
    count(*) FILTER (WHERE NOT is_type AND ok AND o = 0) AS zero_origination,
    count(*) FILTER (WHERE NOT is_type AND ok AND c = 0) AS zero_connect,
    count(*) FILTER (WHERE NOT is_type AND ok AND d = 0) AS zero_disconnect,
    count(*) FILTER (WHERE NOT is_type AND ok AND c > 0 AND d > 0 AND d < c) AS negative_talk,
    count(*) FILTER (WHERE NOT is_type AND ok AND c > 0 AND d - c >= 86400) AS long_talk
FROM parsed GROUP BY source_file
"""

CDR_FILE_AUDIT_SQL = """
SELECT regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS directory, count(DISTINCT source_file) AS files,
    count(*) AS rows, count(*) FILTER (WHERE cdrRecordType = 'INTEGER') AS type_rows,
    min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM cdr_records GROUP BY 1
"""

CDR_YEAR_SCAN_SQL = """
SELECT * FROM cdr_records WHERE starts_with(source_file, 'cdr/2026/')
"""

HOURLY_VOLUME_ANOMALIES_SQL = FACTS_CTE + """
, grid AS (
    SELECT CAST(d AS DATE) AS day, h AS hour
    FROM (SELECT min(day) AS lo, max(day) AS hi FROM facts) s,
         generate_series(s.lo, s.hi, INTERVAL 1 DAY) AS g(d), generate_series(0, 23) AS hh(h)
), series AS (
    SELECT g.day, CAST(g.hour AS INTEGER) AS hour, coalesce(c.calls, 0) AS calls
    FROM grid g LEFT JOIN (SELECT day, hour, count(*) AS calls FROM facts GROUP BY 1, 2) c
        ON c.day = g.day AND c.hour = g.hour
), hist AS (
    SELECT *, lag(calls, 7) OVER w AS h1, lag(calls, 14) OVER w AS h2, lag(calls, 21) OVER w AS h3,
        lag(calls, 28) OVER w AS h4
    FROM series WINDOW w AS (PARTITION BY hour ORDER BY day)
), stats AS (
    SELECT *, CASE WHEN h4 IS NOT NULL THEN (h1 + h2 + h3 + h4) / 4.0 END AS baseline FROM hist
), zs AS (
    SELECT *, sqrt(((h1 - baseline) ^ 2 + (h2 - baseline) ^ 2 + (h3 - baseline) ^ 2 + (h4 - baseline) ^ 2) / 4.0) AS sd
    FROM stats
)
SELECT day, hour, calls, baseline,
    CASE WHEN baseline IS NOT NULL AND sd <> 0 THEN (calls - baseline) / sd END AS z,
    coalesce(abs(CASE WHEN baseline IS NOT NULL AND sd <> 0 THEN (calls - baseline) / sd END) >= 3, false) AS anomaly
FROM zs
"""

ERLANG_STAFFING_SQL = FACTS_CTE + """
, hourly AS (
    SELECT day, hour, count(*) AS calls, avg(talk_seconds) FILTER (WHERE answered AND talk_seconds IS NOT NULL) AS aht
    FROM facts WHERE direction = 'inbound' GROUP BY 1, 2
), load AS (
    SELECT *, calls * aht / 3600.0 AS erlangs FROM hourly WHERE aht IS NOT NULL AND aht > 0
)
SELECT l.day, l.hour, l.calls, l.aht, l.erlangs, CAST(a.agents AS INTEGER) AS agents
FROM load l LEFT JOIN (
    WITH RECURSIVE er(day, hour, erlangs, aht, n, b) AS (
        SELECT day, hour, erlangs, aht, 0, CAST(1.0 AS DOUBLE) FROM load
        UNION ALL
        SELECT day, hour, erlangs, aht, n + 1, erlangs * b / ((n + 1) + erlangs * b) FROM er
        WHERE n + 1 <= ceil(erlangs + 10 * sqrt(erlangs) + 30)
    )
    SELECT day, hour, min(n) AS agents FROM er
    WHERE n > erlangs
      AND 1 - (n * b / (n - erlangs * (1 - b))) * exp(-(n - erlangs) * 20 / aht) >= 0.8
    GROUP BY 1, 2
) a ON a.day = l.day AND a.hour = l.hour
"""

ROSTER_SCAN_SQL = """
SELECT device_name, agent_name, CAST(extension AS VARCHAR) AS extension, team, shift, supervisor, start_date
FROM agent_roster
"""

_SNAPSHOT_SELECT = """
    cdrRecordType, globalCallID_callManagerId, globalCallID_callId, origLegCallIdentifier, dateTimeOrigination,
    callingPartyNumber, origCause_value, destLegIdentifier, originalCalledPartyNumber, finalCalledPartyNumber,
    destCause_value, dateTimeConnect, dateTimeDisconnect, lastRedirectDn, pkid, originalCalledPartyNumberPartition,
    callingPartyNumberPartition, finalCalledPartyNumberPartition, lastRedirectDnPartition, duration, origDeviceName,
    destDeviceName, comment, huntPilotDN, wasCallQueued, totalWaitTimeInQueue, originalCalledPartyPattern,
    lastRedirectingPartyPattern, source_file, landed_at,
    CASE WHEN regexp_matches(dateTimeOrigination, '^\\s*-?[0-9]+\\s*$')
         THEN DATE '1970-01-01' + CAST(floor((CAST(regexp_extract(dateTimeOrigination, '-?[0-9]+') AS BIGINT) - 18000)
              / 86400) AS INTEGER) END AS day
"""

CDR_INGEST_SQL = f"""
SELECT {_SNAPSHOT_SELECT} FROM cdr_records WHERE cdrRecordType IS DISTINCT FROM 'INTEGER'
"""

CDR_SNAPSHOT_MERGE_SQL = f"""
SELECT {_SNAPSHOT_SELECT} FROM (
    SELECT *, row_number() OVER (PARTITION BY pkid ORDER BY landed_at DESC, source_file DESC) AS rn
    FROM cdr_records WHERE cdrRecordType IS DISTINCT FROM 'INTEGER'
) WHERE rn = 1
"""

CDR_STREAM_INGEST_SQL = ENRICHED_CTE + f"""
SELECT {ENRICHED_COLUMNS_SQL}, source_file, landed_at FROM (
    SELECT *, row_number() OVER (PARTITION BY pkid ORDER BY landed_at, source_file) AS rn FROM enriched
) WHERE rn = 1
"""
