-- Live tickets opened the day before :run_date, per status and request channel.
SELECT t.status, r.name AS request_type, count(*) AS tickets
FROM help_tickets t
LEFT JOIN request_types r ON r.id = t.requesttypes_id
WHERE t.is_deleted = 0
  AND t.status BETWEEN 1 AND 6
  AND t.date >= CAST(date_sub(:run_date, 1) AS TIMESTAMP_NTZ)
  AND t.date < CAST(:run_date AS TIMESTAMP_NTZ)
GROUP BY t.status, r.name
