-- Live tickets not yet solved or closed as of :run_date, per location path.
SELECT l.completename AS location, count(*) AS open_tickets
FROM help_tickets t
LEFT JOIN ticket_locations l ON l.id = t.locations_id
WHERE t.is_deleted = 0
  AND t.status BETWEEN 1 AND 6
  AND CAST(t.date AS DATE) < :run_date
  AND (t.solvedate IS NULL OR CAST(t.solvedate AS DATE) >= :run_date)
  AND (t.closedate IS NULL OR CAST(t.closedate AS DATE) >= :run_date)
GROUP BY l.completename
