-- uses: unique_reviews
SELECT *
FROM unique_reviews
JOIN (SELECT review_id, count(*) AS staged_rows FROM reviews_stg GROUP BY ALL) USING (review_id)
