-- References are at most two levels deep, so two passes find every loaded parent.
-- uses: load_candidates, staged_counts
WITH sound AS (
    SELECT * FROM load_candidates WHERE NOT (has_null OR too_long OR bad_score)
), parents AS (
    SELECT id FROM sound WHERE parent_1 IS NULL OR parent_1 IN (SELECT id FROM sound)
), loaded AS (
    SELECT table_name, count(*) AS n
    FROM sound
    WHERE (parent_1 IS NULL OR parent_1 IN (FROM parents))
      AND (parent_2 IS NULL OR parent_2 IN (FROM parents))
      AND (parent_3 IS NULL OR parent_3 IN (FROM parents))
    GROUP BY ALL
), offered AS (
    SELECT table_name, count(*) AS n, count(*) FILTER (added) AS added
    FROM load_candidates
    GROUP BY ALL
)
SELECT table_name, staged_rows,
       staged_rows - coalesce(offered.n - added, 0) AS duplicate_rows,
       coalesce(added, 0) AS added_rows,
       coalesce(offered.n, 0) - coalesce(loaded.n, 0) AS quarantined_rows,
       coalesce(loaded.n, 0) AS loaded_rows
FROM staged_counts
LEFT JOIN offered USING (table_name)
LEFT JOIN loaded USING (table_name)
