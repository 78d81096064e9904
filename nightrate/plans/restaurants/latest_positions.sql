-- The position of each listing once the new and republished ones are applied.
SELECT DISTINCT id, latitude, longitude,
       CASE WHEN id IN (SELECT id FROM listings) THEN 'updated' ELSE 'inserted' END AS origin
FROM new_listings
UNION ALL
SELECT id, latitude, longitude, 'kept' FROM listings WHERE id NOT IN (SELECT id FROM new_listings)
