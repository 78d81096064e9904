-- The calendar rows whose date or price cannot be read, and how often each one came.
-- uses: typed_calendar
SELECT listing_id, raw.date, raw.available, raw.price, scraped_at,
       CASE WHEN typed_calendar.date IS NULL THEN 'unreadable_date' ELSE 'unreadable_price' END
           AS reason,
       count(*) AS n_rows
FROM typed_calendar
WHERE typed_calendar.date IS NULL OR (typed_calendar.price IS NULL AND raw.price IS NOT NULL)
GROUP BY ALL
