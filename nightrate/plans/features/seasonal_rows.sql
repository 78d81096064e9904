-- Each listing with copies for the summer and weekend periods in which its price differs.
-- uses: trimmed_with_occupancy, period_prices
SELECT id, 0 AS summer, 0 AS weekend, split, price, occupancy FROM trimmed_with_occupancy
UNION ALL
SELECT id, summer, weekend, split, period_prices.price, occupancy
FROM trimmed_with_occupancy JOIN period_prices ON id = listing_id
WHERE varies AND summer + weekend > 0
