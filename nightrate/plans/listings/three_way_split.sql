-- Each listing's part of the train, validation and test split.
-- uses: split_listings
SELECT id, split3 AS split FROM split_listings
