-- Each listing's number of nights, share of them available and mean asked price.
-- uses: typed_calendar
SELECT listing_id, count(*) AS n_rows, sum(available)::BIGINT AS n_available,
       avg(available) AS occupancy, count(price) AS n_priced, avg(price) AS avg_price
FROM typed_calendar
WHERE date IS NOT NULL
GROUP BY listing_id
