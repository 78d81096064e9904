-- Each listing's two-way split, three-way split and fold, all decided by its id.
SELECT
    id,
    CASE WHEN bucket < 80 THEN 'train' ELSE 'test' END AS split,
    CASE WHEN bucket < 64 THEN 'train' WHEN bucket < 80 THEN 'validation' ELSE 'test' END AS split3,
    (('0x' || left(md5('fold:' || id), 8))::BIGINT % 5)::INT AS fold
FROM (SELECT id, ('0x' || left(md5('12:' || id), 8))::BIGINT % 100 AS bucket FROM listings)
