-- Each listing's 0/1 indicator for every train category.
-- uses: encoded_categories
WITH cells AS (
    SELECT id, split, column_name, value
    FROM encoded_categories UNPIVOT INCLUDE NULLS (
        value FOR column_name IN (property_type, neighbourhood, zipcode, room_type)
    )
)
SELECT id, column_name || '_' || category AS feature, split,
       coalesce(value = category, false)::INT AS indicator
FROM cells JOIN (
    SELECT DISTINCT column_name, value AS category
    FROM cells
    WHERE split = 'train' AND value IS NOT NULL
) USING (column_name)
