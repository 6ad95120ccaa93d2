-- Location lines that give no row, with the reason and how often they occur.
WITH f AS (
  SELECT line, regexp_replace(line, ',+$', '') AS kept FROM location_lines
)
SELECT line,
       CASE WHEN kept = '' THEN 'blank' ELSE 'no_location' END AS reason,
       count(*) AS lines
FROM f
WHERE kept = '' OR len(string_split(kept, ',')) < 2
GROUP BY line, kept
