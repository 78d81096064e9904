-- For each search response, whether it was usable and how many businesses it lost.
-- uses: page_businesses
SELECT
    page_id,
    CASE WHEN body IS NULL THEN 'missing'
         WHEN NOT json_valid(body) THEN 'malformed'
         WHEN json_type(body, '$.businesses') = 'ARRAY' THEN 'ok'
         ELSE 'no_businesses' END AS status,
    count(is_complete) AS n_businesses,
    count(*) FILTER (NOT is_complete) AS n_skipped,
    count(*) FILTER (NOT has_price) AS n_without_price
FROM restaurant_pages LEFT JOIN page_businesses USING (page_id)
GROUP BY page_id, body
