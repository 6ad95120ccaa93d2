-- Products placed on two or more location rows, with their distinct locations in binary order.
WITH f AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS parts,
         regexp_replace(line, ',+$', '') AS kept
  FROM location_lines
), loc AS (
  SELECT parts[1] AS product, parts[2] AS location FROM f WHERE kept <> '' AND len(parts) >= 2
)
SELECT product, count(*) AS rows, list_sort(list_distinct(list(location))) AS locations
FROM loc
GROUP BY product
HAVING count(*) >= 2
