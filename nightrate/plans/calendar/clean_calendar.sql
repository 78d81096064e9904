-- Typed nights, with gaps filled by the listing's mean price and never-priced listings gone.
-- uses: typed_calendar
SELECT listing_id, date, available, coalesce(price, mean_price) AS price
FROM (
    SELECT *, avg(price) OVER (PARTITION BY listing_id) AS mean_price
    FROM typed_calendar
    WHERE date IS NOT NULL
)
WHERE mean_price IS NOT NULL
