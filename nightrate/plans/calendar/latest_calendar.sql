-- The latest captured state of each listing and night.
-- uses: typed_calendar
SELECT listing_id, date, available, price, scraped_at
FROM typed_calendar
WHERE date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listing_id, date ORDER BY scraped_at DESC, available DESC, price DESC NULLS LAST
) = 1
