-- The most frequent neighbourhoods and zipcodes of the train rows, which encoding keeps.
-- uses: seasonal_rows
WITH train AS (
    SELECT neighbourhood, zipcode
    FROM seasonal_rows JOIN clean_listings USING (id)
    WHERE split = 'train'
)
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category))::INT AS rank,
       category, count(*) AS n_rows
FROM train UNPIVOT (category FOR column_name IN (neighbourhood, zipcode))
GROUP BY column_name, category
QUALIFY rank <= 5
