-- The design matrix: a label and a vector of features for each train and test row.
-- uses: feature_table, feature_catalog
WITH numbers AS (
    SELECT {'id': id, 'summer': summer, 'weekend': weekend, 'split': split, 'label': price} AS item,
           COLUMNS(* EXCLUDE (id, split, price, property_type, neighbourhood, zipcode, room_type))
               ::DOUBLE
    FROM feature_table
    WHERE price IS NOT NULL
),
cells AS (
    SELECT item, name AS feature, value FROM (UNPIVOT numbers ON COLUMNS(* EXCLUDE (item)))
    UNION ALL
    SELECT item, feature, indicator FROM numbers JOIN one_hot_indicators ON item.id = id
)
SELECT unnest(item), features
FROM (
    SELECT item, list(value ORDER BY slot) AS features
    FROM cells JOIN feature_catalog USING (feature)
    GROUP BY item
    HAVING count(value) = (SELECT count(*) FROM feature_catalog)
)
