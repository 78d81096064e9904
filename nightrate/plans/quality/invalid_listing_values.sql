-- Every listing value that cannot be read; in a strict run, the first one is an error.
SELECT id, column_name, raw_value
FROM listings UNPIVOT (raw_value FOR column_name IN (
    price, extra_people, host_response_rate, host_since, host_response_time, cancellation_policy
))
WHERE NOT CASE column_name
    WHEN 'host_response_rate'
        THEN regexp_full_match(replace(raw_value, '%', ''), '[0-9]+(\.[0-9]+)?')
    WHEN 'host_since' THEN regexp_matches(raw_value, '^[0-9]{4}')
    WHEN 'host_response_time' THEN raw_value IN (
        'a few days or more', 'within a day', 'within a few hours', 'within an hour'
    )
    WHEN 'cancellation_policy' THEN raw_value IN ('flexible', 'moderate', 'strict')
    ELSE regexp_full_match(substr(replace(raw_value, ',', ''), 2), '[0-9]+(\.[0-9]+)?')
END
