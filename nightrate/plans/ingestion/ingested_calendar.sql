-- The sound records of the calendar exports, typed.
WITH lines AS (
    SELECT unnest(string_split(replace(csv_text, chr(13), ''), chr(10))[2:]) AS line
    FROM calendar_files
),
records AS (
    SELECT [
        trim(field, '"') FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1)
    ] AS fields
    FROM lines
)
SELECT
    try_cast(fields[1] AS BIGINT) AS listing_id,
    try_cast(fields[2] AS DATE) AS date,
    (fields[3] = 't')::INT AS available,
    CASE WHEN regexp_full_match(digits, '[0-9]+(\.[0-9]+)?') THEN digits::DOUBLE END AS price
FROM (SELECT fields, substr(replace(fields[4], ',', ''), 2) AS digits FROM records)
WHERE len(fields) = 4
  AND regexp_full_match(fields[1], '[+-]?[0-9]+') AND listing_id IS NOT NULL
  AND regexp_full_match(fields[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND date IS NOT NULL
