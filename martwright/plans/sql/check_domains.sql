-- uses: staged_values
SELECT table_name, column_name, value AS bad_value,
       if(column_name = 'review_score', 'out_of_range', 'too_long') AS problem,
       count(*) AS row_count
FROM staged_values
WHERE (column_name = 'review_score' AND value NOT IN ('1', '2', '3', '4', '5'))
   OR length(value) > CASE WHEN ends_with(column_name, '_id') THEN 32
                           WHEN ends_with(column_name, '_prefix') THEN 5
                           WHEN ends_with(column_name, '_state') THEN 2
                           WHEN column_name IN ('order_status', 'payment_type') THEN 20
                           WHEN regexp_matches(column_name, '_city|category_name') THEN 50 END
GROUP BY ALL
