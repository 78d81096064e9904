-- Each listing's mean price by summer and weekend, and whether it stands out.
-- uses: calendar_features
WITH periods AS (
    SELECT listing_id, summer, weekend, count(*) AS n_rows, avg(price) AS price
    FROM calendar_features
    GROUP BY listing_id, summer, weekend
)
SELECT *, abs(price - avg_price) > 1e-9 * greatest(1, avg_price) AS varies
FROM (SELECT *, avg(price) OVER (PARTITION BY listing_id) AS avg_price FROM periods)
