-- The usable listings, with flags, money and percentages read as numbers.
SELECT
    id, last_scraped, host_since, host_response_time,
    CASE WHEN regexp_full_match(rate_text, '[0-9]+(\.[0-9]+)?') THEN rate_text::DOUBLE END
        AS host_response_rate,
    coalesce(host_is_superhost = 't', false)::INT AS host_is_superhost,
    coalesce(host_neighbourhood, 'NA') AS host_neighbourhood,
    host_listings_count, host_verifications,
    coalesce(host_has_profile_pic = 't', false)::INT AS host_has_profile_pic,
    coalesce(host_identity_verified = 't', false)::INT AS host_identity_verified,
    coalesce(neighbourhood, 'NA') AS neighbourhood,
    zipcode, latitude, longitude,
    coalesce(is_location_exact = 't', false)::INT AS is_location_exact,
    property_type, room_type, accommodates,
    CASE WHEN bathrooms = 0 AND bedrooms = 0 THEN NULL ELSE bathrooms END AS bathrooms,
    nullif(bedrooms, 0) AS bedrooms,
    beds, bed_type, amenities,
    CASE WHEN regexp_full_match(price_text, '[0-9]+(\.[0-9]+)?') THEN price_text::DOUBLE END
        AS price,
    guests_included,
    CASE WHEN regexp_full_match(extra_text, '[0-9]+(\.[0-9]+)?') THEN extra_text::DOUBLE END
        AS extra_people,
    minimum_nights, maximum_nights,
    availability_30, availability_60, availability_90, availability_365, number_of_reviews,
    review_scores_rating, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin,
    review_scores_communication, review_scores_location, review_scores_value,
    coalesce(instant_bookable = 't', false)::INT AS instant_bookable,
    cancellation_policy,
    coalesce(require_guest_profile_picture = 't', false)::INT AS require_guest_profile_picture,
    coalesce(require_guest_phone_verification = 't', false)::INT
        AS require_guest_phone_verification,
    calculated_host_listings_count, reviews_per_month
FROM (
    SELECT
        *,
        replace(host_response_rate, '%', '') AS rate_text,
        substr(replace(price, ',', ''), 2) AS price_text,
        substr(replace(extra_people, ',', ''), 2) AS extra_text
    FROM listings
)
WHERE host_since IS NOT NULL AND zipcode <> '99' || chr(10) || '98122'
