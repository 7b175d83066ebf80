-- uses: csv_fields
SELECT file_name, target_table,
       count(*) FILTER (record_no <> 1) AS records,
       count(*) FILTER (bad) AS bad_records,
       min(record_no::BIGINT) FILTER (bad) AS first_bad_record,
       bad_records = 0 AS accepted,
       if(accepted, records, 0) AS staged_rows,
       if(accepted, sum(if(record_no = 1, 0, len(fields) - list_count(fields))), 0)::BIGINT
           AS null_fields
FROM csv_fields
GROUP BY file_name, target_table
