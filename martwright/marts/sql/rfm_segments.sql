-- uses: rfm_by_date
SELECT person AS customer_unique_id, recency AS recency_days, frequency,
       monetary::DOUBLE AS monetary, r AS r_score, f AS f_score, m AS m_score,
       (100 * r + 10 * f + m)::VARCHAR AS rfm_score, segment
FROM rfm_by_date
WHERE days_back = 0
