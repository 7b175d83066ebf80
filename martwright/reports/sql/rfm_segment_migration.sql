-- uses: rfm_by_date
SELECT coalesce(earlier.segment, 'None') AS from_segment, present.segment AS to_segment,
       count(*) AS customers, sum(present.monetary)::DOUBLE AS monetary
FROM (FROM rfm_by_date WHERE days_back = 0) present
LEFT JOIN (FROM rfm_by_date WHERE days_back = 90) earlier USING (person)
GROUP BY ALL
