-- Each captured state of a night that differs from the one before it.
-- uses: typed_calendar
WITH states AS (
    SELECT * FROM typed_calendar
    WHERE date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_id, date, scraped_at ORDER BY available DESC, price DESC NULLS LAST
    ) = 1
),
steps AS (
    SELECT *, lag(scraped_at) OVER night AS previous_scraped_at,
           lag(available) OVER night AS was_available, lag(price) OVER night AS old_price
    FROM states
    WINDOW night AS (PARTITION BY listing_id, date ORDER BY scraped_at)
)
SELECT listing_id, date, scraped_at, previous_scraped_at,
       CASE WHEN available < was_available THEN 'closed'
            WHEN available > was_available THEN 'opened'
            ELSE 'repriced' END AS change,
       old_price, price AS new_price
FROM steps
WHERE previous_scraped_at IS NOT NULL
  AND (available != was_available OR price IS DISTINCT FROM old_price)
