-- The least row of each seller.
SELECT DISTINCT ON (seller_id) *
FROM sellers_stg
WHERE seller_id IS NOT NULL
ORDER BY ALL NULLS LAST
