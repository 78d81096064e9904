-- The cleaned calendar with each night's weekday, month, week, weekend and summer.
-- uses: clean_calendar
SELECT
    *,
    (isodow(date) - 1)::INT AS day_of_week,
    month(date)::INT AS month,
    week(date)::INT AS week,
    (isodow(date) >= 6)::INT AS weekend,
    (week(date) BETWEEN 23 AND 34)::INT AS summer
FROM clean_calendar
