-- The cleaned listings, split in two, with gaps filled from train alone.
-- uses: cleaned_with_split, fill_values
SELECT cleaned_with_split.* REPLACE (
    coalesce(host_response_time, texts['host_response_time']) AS host_response_time,
    coalesce(property_type, texts['property_type']) AS property_type,
    coalesce(bathrooms, numbers['bathrooms']) AS bathrooms,
    coalesce(bedrooms, numbers['bedrooms']) AS bedrooms,
    coalesce(beds, numbers['beds']) AS beds,
    coalesce(host_response_rate, numbers['host_response_rate']) AS host_response_rate,
    coalesce(reviews_per_month, numbers['reviews_per_month']) AS reviews_per_month,
    coalesce(review_scores_rating, numbers['review_scores_rating']) AS review_scores_rating,
    coalesce(review_scores_accuracy, numbers['review_scores_accuracy']) AS review_scores_accuracy,
    coalesce(review_scores_cleanliness, numbers['review_scores_cleanliness'])
        AS review_scores_cleanliness,
    coalesce(review_scores_checkin, numbers['review_scores_checkin']) AS review_scores_checkin,
    coalesce(review_scores_communication, numbers['review_scores_communication'])
        AS review_scores_communication,
    coalesce(review_scores_location, numbers['review_scores_location']) AS review_scores_location,
    coalesce(review_scores_value, numbers['review_scores_value']) AS review_scores_value
)
FROM cleaned_with_split, (
    SELECT map_from_entries(list((column_name, number_value))) AS numbers,
           map_from_entries(list((column_name, text_value))) AS texts
    FROM fill_values
)
