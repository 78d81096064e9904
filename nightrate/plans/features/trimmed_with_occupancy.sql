-- The listings without train's price outliers, each with its share of available nights.
-- uses: trimmed_listings, clean_calendar
SELECT id, split, price,
       coalesce(share, avg(share) FILTER (split = 'train') OVER ()) AS occupancy
FROM trimmed_listings
LEFT JOIN (SELECT listing_id, avg(available) AS share FROM clean_calendar GROUP BY listing_id)
    ON id = listing_id
