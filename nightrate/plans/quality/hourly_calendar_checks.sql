-- Unreadable dates and broken rules per hour of capture.
-- uses: typed_calendar
SELECT
    date_trunc('hour', scraped_at) AS hour_start,
    count(*) AS n_rows,
    count(*) - count(date) AS n_bad_dates,
    count(*) FILTER (available = 1 AND price IS NULL) AS n_available_without_price,
    count(*) FILTER (available = 0 AND price IS NOT NULL) AS n_price_while_unavailable
FROM typed_calendar
GROUP BY hour_start
