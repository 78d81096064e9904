-- Each listing's restaurant features, from the search responses.
-- uses: restaurant_snapshot as places, zipcode_features, radius_features
SELECT * EXCLUDE (zipcode) FROM zipcode_features JOIN radius_features USING (id)
