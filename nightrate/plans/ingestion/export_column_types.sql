-- Which columns of the listing exports can become numbers, because every value parses.
WITH split_files AS (
    SELECT regexp_extract_all(replace(csv_text, chr(13), ''), '(?:"[^"]*"|[^"\n])+') AS lines
    FROM listing_files
),
records AS (
    SELECT header, regexp_extract_all(line || ',', '((?:"[^"]*")+|[^,]*),', 1) AS fields
    FROM (SELECT string_split(lines[1], ',') AS header, unnest(lines[2:]) AS line FROM split_files)
),
cells AS (
    SELECT column_name,
           CASE WHEN trim(field, '"') NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan')
                THEN trim(field, '"') END AS value
    FROM (
        SELECT unnest(header) AS column_name, unnest(fields) AS field
        FROM records
        WHERE len(fields) = len(header)
    )
),
counts AS (
    SELECT
        column_name,
        count(value) AS n_filled,
        count(*) FILTER (NOT regexp_full_match(value, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
            AS n_not_numeric,
        bool_and(regexp_full_match(value, '[+-]?[0-9]{1,18}')) AS all_integers,
        min(try_cast(value AS DOUBLE)) AS lowest,
        max(try_cast(value AS DOUBLE)) AS highest
    FROM cells
    GROUP BY column_name
)
SELECT
    column_name,
    CASE WHEN n_not_numeric > 0 OR column_name = 'zipcode' THEN 'string'
         WHEN all_integers THEN 'bigint'
         ELSE 'double' END AS new_type,
    n_filled,
    n_not_numeric,
    CASE WHEN new_type <> 'string' THEN lowest END AS min_value,
    CASE WHEN new_type <> 'string' THEN highest END AS max_value
FROM counts
