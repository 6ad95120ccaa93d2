-- Product-location rows: split at commas, drop empty trailing fields, keep the first two.
WITH f AS (
  SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS parts,
         regexp_replace(line, ',+$', '') AS kept
  FROM location_lines
)
SELECT parts[1] AS product, parts[2] AS location
FROM f
WHERE kept <> '' AND len(parts) >= 2
