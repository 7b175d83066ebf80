-- uses: rfm_segments
SELECT customer_unique_id, recency_days, frequency, monetary, rfm_score
FROM rfm_segments
WHERE segment = 'At Risk' AND recency_days >= 60
