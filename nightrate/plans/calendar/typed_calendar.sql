-- Every calendar row, typed; an unreadable date or price is null.
SELECT
    listing_id,
    CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         THEN try_cast(date AS DATE) END AS date,
    coalesce(available = 't', false)::INT AS available,
    CASE WHEN regexp_full_match(digits, '[0-9]+(\.[0-9]+)?') THEN digits::DOUBLE END AS price,
    scraped_at,
    raw
FROM (
    SELECT *, substr(replace(price, ',', ''), 2) AS digits,
           {'date': date, 'available': available, 'price': price} AS raw
    FROM calendar
)
