-- The position of each listing.
SELECT id, latitude, longitude FROM listings
