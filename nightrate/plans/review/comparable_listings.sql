-- Each new listing's five nearest priced listings of its kind and size, and their median price.
-- uses: clean_listings
WITH ends AS (
    SELECT site.id, place.id AS comparable_id, place.price,
           atan((1 - 1 / 298.257223563) * tan(radians(site.latitude))) AS site_lat,
           atan((1 - 1 / 298.257223563) * tan(radians(place.latitude))) AS place_lat,
           radians(place.longitude - site.longitude) AS turn
    FROM (SELECT DISTINCT ON (id) * FROM new_listings) AS site
    JOIN clean_listings AS place USING (room_type, accommodates)
    WHERE place.id != site.id AND place.price IS NOT NULL
),
distances AS (
    SELECT *, 2 * 6371.0088 * asin(chord / (2 * 6371.0088)) AS km
    FROM (
        SELECT *, 6378.137 * sqrt(
            pow(cos(site_lat) - cos(place_lat) * cos(turn), 2)
            + pow(cos(place_lat) * sin(turn), 2)
            + pow((1 - 1 / 298.257223563) * (sin(site_lat) - sin(place_lat)), 2)
        ) AS chord
        FROM ends
    )
    WHERE chord < 2 * 6371.0088 * sin(5 / (2 * 6371.0088))
),
nearest AS (
    SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(1000 * km), comparable_id)::INT
               AS rank,
           comparable_id, km, price
    FROM distances
    QUALIFY rank <= 5
)
SELECT *, median(price) OVER (PARTITION BY id) AS median_price FROM nearest
