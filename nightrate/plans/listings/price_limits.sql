-- The mean, deviation and outlier limits of the train prices.
-- uses: cleaned_with_split
SELECT
    count(*) AS n_train,
    avg(price) AS mean_price,
    stddev_samp(price) AS std_price,
    avg(price) - 3 * stddev_samp(price) AS lower_bound,
    avg(price) + 3 * stddev_samp(price) AS upper_bound
FROM cleaned_with_split
WHERE split = 'train'
