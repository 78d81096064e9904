-- Every business on a well-formed page, and whether it is complete.
SELECT
    page_id,
    business,
    json_extract_string(business, '$.price') IS NOT NULL AS has_price,
    json_extract_string(business, '$.price') IS NOT NULL
        AND json_exists(business, '$.name')
        AND json_exists(business, '$.rating')
        AND json_exists(business, '$.location.zip_code')
        AND json_exists(business, '$.coordinates.latitude')
        AND json_exists(business, '$.coordinates.longitude') AS is_complete
FROM (
    SELECT page_id,
           unnest(json_extract(CASE WHEN json_valid(body) THEN body END, '$.businesses[*]'))
               AS business
    FROM restaurant_pages
)
