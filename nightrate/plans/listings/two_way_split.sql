-- Each listing's part of the train and test split.
-- uses: split_listings
SELECT id, split FROM split_listings
