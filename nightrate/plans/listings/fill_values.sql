-- The train mean or mode that fills each imputed column.
-- uses: cleaned_with_split
WITH train AS (SELECT * FROM cleaned_with_split WHERE split = 'train'),
mode_cells AS (
    SELECT column_name, number_value, NULL::VARCHAR AS text_value
    FROM train UNPIVOT INCLUDE NULLS (number_value FOR column_name IN (bathrooms, bedrooms, beds))
    UNION ALL
    SELECT column_name, NULL, text_value
    FROM train
    UNPIVOT INCLUDE NULLS (text_value FOR column_name IN (host_response_time, property_type))
),
mode_counts AS (
    SELECT column_name, number_value, text_value, count(*) AS n,
           number_value IS NULL AND text_value IS NULL AS is_gap
    FROM mode_cells
    GROUP BY column_name, number_value, text_value
)
SELECT column_name, 'mean' AS strategy, avg(value) AS number_value, NULL::VARCHAR AS text_value,
       count(*) - count(value) AS n_missing
FROM train UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    host_response_rate, reviews_per_month, review_scores_rating, review_scores_accuracy,
    review_scores_cleanliness, review_scores_checkin, review_scores_communication,
    review_scores_location, review_scores_value
))
GROUP BY column_name
UNION ALL
SELECT column_name, 'mode', number_value, text_value,
       (sum(n * is_gap::INT) OVER (PARTITION BY column_name))::BIGINT
FROM mode_counts
QUALIFY row_number() OVER (
    PARTITION BY column_name ORDER BY is_gap, n DESC, number_value, text_value
) = 1
