-- Each usable new listing with its location and restaurant features.
-- uses: usable_new_listings as listings, location_features, zipcode_features, radius_features
SELECT id, zipcode, is_downtown, distance_to_downtown, avg_rating_per_zipcode,
       avg_prices_per_zipcode, avg_rating_radius, avg_prices_radius, restaurants_radius
FROM location_features JOIN zipcode_features USING (id) JOIN radius_features USING (id)
