-- Every listing with every restaurant inside the radius, and the distance between them.
-- uses: listing_positions as sites, saved_restaurants as places
-- The distance is the arc over the chord, here worked out from reduced latitudes.
WITH ends AS (
    SELECT id, places.*,
           atan((1 - 1 / 298.257223563) * tan(radians(latitude))) AS site_lat,
           atan((1 - 1 / 298.257223563) * tan(radians(lat))) AS place_lat,
           radians(lon - longitude) AS turn
    FROM sites JOIN places ON lat BETWEEN latitude - 0.05 AND latitude + 0.05
),
chords AS (
    SELECT *, 6378.137 * sqrt(
        pow(cos(site_lat) - cos(place_lat) * cos(turn), 2)
        + pow(cos(place_lat) * sin(turn), 2)
        + pow((1 - 1 / 298.257223563) * (sin(site_lat) - sin(place_lat)), 2)
    ) AS chord
    FROM ends
)
SELECT id, name, rating, zipcode, prices, lat, lon, km
FROM (SELECT *, 2 * 6371.0088 * asin(least(chord, 100) / (2 * 6371.0088)) AS km FROM chords)
WHERE km < 5
