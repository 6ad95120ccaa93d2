-- Archive lines that are not JSON objects, with their folder.
SELECT dt, line
FROM event_archive
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false)
