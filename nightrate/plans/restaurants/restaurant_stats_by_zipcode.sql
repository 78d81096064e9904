-- The number of restaurants in each zipcode, their mean rating and mean price level.
-- uses: saved_restaurants as places
SELECT zipcode, count(*) AS n_restaurants, avg(rating) AS avg_rating_per_zipcode,
       avg(prices) AS avg_prices_per_zipcode
FROM places
WHERE zipcode IS NOT NULL
GROUP BY zipcode
