-- The rows and listings of each split at every stage of feature building.
-- uses: three_way_split as splits, seasonal_rows
WITH staged AS (
    SELECT 'raw' AS stage, split, id FROM splits
    UNION ALL SELECT 'cleaned', split, id FROM cleaned_with_split
    UNION ALL SELECT 'trimmed', split, id FROM trimmed_listings
    UNION ALL SELECT 'seasonal', split, id FROM seasonal_rows
),
wanted AS (
    SELECT stage, unnest(['train', 'validation', 'test']) AS split
    FROM (SELECT unnest(['raw', 'cleaned', 'trimmed', 'seasonal']) AS stage)
)
SELECT stage, split, count(id) AS n_rows, count(DISTINCT id) AS n_listings
FROM wanted LEFT JOIN staged USING (stage, split)
GROUP BY stage, split
