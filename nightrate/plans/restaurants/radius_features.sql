-- Each listing's rating, price level and number of restaurants inside the radius.
-- uses: radius_pairs
SELECT id, avg(rating) AS avg_rating_radius, avg(prices) AS avg_prices_radius,
       count(rating) AS restaurants_radius
FROM sites LEFT JOIN radius_pairs USING (id)
GROUP BY id
