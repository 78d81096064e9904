-- Each distinct, complete business of the search responses.
-- uses: page_businesses
SELECT DISTINCT
    json_extract_string(business, '$.name') AS name,
    json_extract_string(business, '$.rating')::DOUBLE AS rating,
    json_extract_string(business, '$.location.zip_code') AS zipcode,
    length(json_extract_string(business, '$.price'))::INT AS prices,
    json_extract_string(business, '$.coordinates.latitude')::DOUBLE AS lat,
    json_extract_string(business, '$.coordinates.longitude')::DOUBLE AS lon
FROM page_businesses
WHERE is_complete
