-- Whether each listing is downtown, and its distance in degrees to the city centre.
SELECT
    id,
    coalesce(latitude BETWEEN 47.60 AND 47.66 AND longitude BETWEEN -122.40 AND -122.275, false)
        ::INT AS is_downtown,
    sqrt(pow(latitude - 47.6254, 2) + pow(longitude + 122.3355, 2)) AS distance_to_downtown
FROM listings
