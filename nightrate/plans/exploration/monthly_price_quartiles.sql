-- Quartiles of the asked nightly prices by room type and month, without sorting nights.
-- uses: typed_calendar
SELECT room_type, month, len(prices) AS n_rows, prices[1] AS min_price,
       prices[(n_rows + 3) // 4] AS q1, prices[(n_rows + 1) // 2] AS median,
       prices[(n_rows * 3 + 3) // 4] AS q3, prices[-1] AS max_price
FROM (
    SELECT room_type, month(date)::INT AS month, list_sort(list(typed_calendar.price)) AS prices
    FROM typed_calendar JOIN listings ON id = listing_id
    WHERE room_type IS NOT NULL AND date IS NOT NULL AND typed_calendar.price IS NOT NULL
    GROUP BY room_type, month
)
