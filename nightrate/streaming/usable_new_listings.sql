-- The distinct new listings that cleaning keeps.
SELECT DISTINCT *
FROM new_listings
WHERE host_since IS NOT NULL AND zipcode <> '99' || chr(10) || '98122'
