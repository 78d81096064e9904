-- The imputed listings without train's price outliers.
-- uses: imputed_listings, price_limits
SELECT imputed_listings.*
FROM imputed_listings, price_limits
WHERE split <> 'train' OR price BETWEEN lower_bound AND upper_bound
