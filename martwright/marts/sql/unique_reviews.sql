-- The least row of each review.
SELECT DISTINCT ON (review_id) *
FROM reviews_stg
WHERE review_id IS NOT NULL
ORDER BY ALL NULLS LAST
