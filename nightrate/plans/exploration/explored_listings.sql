-- The trimmed and imputed train listings of the three-way split.
-- uses: three_way_split as splits, trimmed_listings
SELECT * FROM trimmed_listings WHERE split = 'train'
