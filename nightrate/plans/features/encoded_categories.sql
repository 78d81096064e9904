-- Each listing's categories recoded: a bed flag, two scales, and rare values lumped.
-- uses: trimmed_listings, top_categories
SELECT
    id,
    split,
    coalesce(bed_type = 'Real Bed', false)::INT AS bed_type,
    list_position(
        ['a few days or more', 'within a day', 'within a few hours', 'within an hour'],
        host_response_time
    ) AS host_response_time,
    list_position(['flexible', 'moderate', 'strict'], cancellation_policy) AS cancellation_policy,
    CASE WHEN property_type IN ('Apartment', 'House') THEN property_type ELSE 'Other' END
        AS property_type,
    CASE WHEN neighbourhood <> 'NA' AND neighbourhood IN (
        SELECT category FROM top_categories WHERE column_name = 'neighbourhood'
    ) THEN neighbourhood ELSE 'other' END AS neighbourhood,
    CASE WHEN zipcode IN (SELECT category FROM top_categories WHERE column_name = 'zipcode')
         THEN zipcode ELSE 'other' END AS zipcode,
    room_type
FROM trimmed_listings
