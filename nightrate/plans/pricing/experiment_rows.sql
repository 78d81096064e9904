-- The feature vectors of the three-way split, with each row's fold and room type.
-- uses: three_way_split as splits, feature_vectors
SELECT feature_vectors.*, fold, room_type
FROM feature_vectors JOIN split_listings USING (id) JOIN listings USING (id)
