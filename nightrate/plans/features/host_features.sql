-- Each listing's host: verifications, years as host, and whether they live close by.
SELECT
    id,
    len(string_split(coalesce(host_verifications, ''), ','))::INT AS num_conf,
    CASE WHEN regexp_matches(host_since, '^[0-9]{4}') THEN 2016 - left(host_since, 4)::INT END
        AS years_host,
    (coalesce(host_neighbourhood, 'NA') = coalesce(neighbourhood, 'NA'))::INT AS same_neighbourhood
FROM listings
