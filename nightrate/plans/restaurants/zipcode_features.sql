-- Each listing's mean restaurant rating and price level in its zipcode.
-- uses: restaurant_stats_by_zipcode
SELECT id, zipcode, avg_rating_per_zipcode, avg_prices_per_zipcode
FROM listings LEFT JOIN restaurant_stats_by_zipcode USING (zipcode)
