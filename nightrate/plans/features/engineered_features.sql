-- The seasonal rows with all 31 engineered features; gaps in those are left as they are.
-- uses: seasonal_rows, amenity_flags, host_features, location_features
-- uses: zipcode_features, radius_features
SELECT
    id, summer, weekend, split, price,
    amenity_flags.* EXCLUDE (id),
    occupancy,
    host_features.* EXCLUDE (id),
    location_features.* EXCLUDE (id),
    zipcode_features.* EXCLUDE (id, zipcode),
    radius_features.* EXCLUDE (id)
FROM seasonal_rows
JOIN amenity_flags USING (id)
JOIN host_features USING (id)
JOIN location_features USING (id)
JOIN zipcode_features USING (id)
JOIN radius_features USING (id)
