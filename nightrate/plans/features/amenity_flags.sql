-- Each listing's 18 amenity flags, by the keyword that sets each.
SELECT
    id,
    contains(offered, 'conditioning')::INT AS has_ac,
    contains(offered, 'internet')::INT AS has_internet,
    contains(offered, 'pool')::INT AS has_pool,
    contains(offered, 'tv')::INT AS has_tv,
    contains(offered, 'smoking')::INT AS smoking_allowed,
    contains(offered, 'washer')::INT AS washer,
    contains(offered, 'detector')::INT AS smoke_detector,
    contains(offered, 'pet')::INT AS pet_allowed,
    contains(offered, 'kitchen')::INT AS kitchen,
    contains(offered, 'iron')::INT AS iron,
    contains(offered, 'fireplace')::INT AS fireplace,
    contains(offered, 'tub')::INT AS hot_tub,
    contains(offered, 'heating')::INT AS heating,
    contains(offered, 'gym')::INT AS gym,
    contains(offered, 'parking')::INT AS parking,
    contains(offered, 'elevator')::INT AS elevator,
    contains(offered, 'doorman')::INT AS doorman,
    contains(offered, 'breakfast')::INT AS breakfast
FROM (SELECT id, lower(coalesce(amenities, '')) AS offered FROM listings)
