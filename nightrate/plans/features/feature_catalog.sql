-- The model's features in vector order, each marked as original or engineered.
-- uses: clean_listings, one_hot_indicators
WITH engineered AS (
    SELECT unnest(names) AS feature, unnest(range(len(names))) AS place
    FROM (SELECT [
        'has_ac', 'has_internet', 'has_pool', 'has_tv', 'smoking_allowed', 'washer',
        'smoke_detector', 'pet_allowed', 'kitchen', 'iron', 'fireplace', 'hot_tub', 'heating',
        'gym', 'parking', 'elevator', 'doorman', 'breakfast',
        'occupancy', 'weekend', 'summer', 'num_conf', 'years_host', 'same_neighbourhood',
        'is_downtown', 'distance_to_downtown', 'avg_rating_per_zipcode', 'avg_prices_per_zipcode',
        'avg_rating_radius', 'avg_prices_radius', 'restaurants_radius'
    ] AS names)  -- The engineered features, in vector order.
),
original AS (
    SELECT name AS feature
    FROM (UNPIVOT (SELECT typeof(min(COLUMNS(* EXCLUDE (id, price)))) FROM clean_listings)
          ON COLUMNS(*))
    WHERE value <> 'VARCHAR' OR name IN ('bed_type', 'host_response_time', 'cancellation_policy')
    UNION
    SELECT feature FROM one_hot_indicators
)
SELECT feature, feature_group, (row_number() OVER (ORDER BY place, feature) - 1)::INT AS slot
FROM (
    SELECT feature, 'original' AS feature_group, -1 AS place FROM original
    UNION ALL
    SELECT feature, 'engineered', place FROM engineered
)
