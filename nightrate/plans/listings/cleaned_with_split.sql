-- The cleaned listings with their split.
-- uses: clean_listings, two_way_split as splits
SELECT clean_listings.*, split FROM clean_listings JOIN splits USING (id)
