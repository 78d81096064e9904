-- The seasonal rows with every feature as a named column, filled and recoded, price last.
-- uses: engineered_features, encoded_categories
SELECT
    id, summer, weekend, engineered_features.split,
    encoded.property_type, encoded.neighbourhood, encoded.zipcode, encoded.room_type,
    trimmed_listings.* EXCLUDE (
        id, split, price, last_scraped, host_since, host_neighbourhood, host_verifications,
        amenities, property_type, neighbourhood, zipcode, room_type, bed_type, host_response_time,
        cancellation_policy
    ),
    encoded.bed_type, encoded.host_response_time, encoded.cancellation_policy,
    engineered_features.* EXCLUDE (id, summer, weekend, split, price) REPLACE (
        coalesce(avg_rating_per_zipcode, rating_per_zipcode) AS avg_rating_per_zipcode,
        coalesce(avg_prices_per_zipcode, prices_per_zipcode) AS avg_prices_per_zipcode,
        coalesce(avg_rating_radius, rating_radius) AS avg_rating_radius,
        coalesce(avg_prices_radius, prices_radius) AS avg_prices_radius
    ),
    engineered_features.price
FROM engineered_features
JOIN trimmed_listings USING (id)
JOIN encoded_categories AS encoded USING (id), (
    SELECT avg(avg_rating_per_zipcode) AS rating_per_zipcode,
           avg(avg_prices_per_zipcode) AS prices_per_zipcode,
           avg(avg_rating_radius) AS rating_radius,
           avg(avg_prices_radius) AS prices_radius
    FROM engineered_features
    WHERE split = 'train'
)
