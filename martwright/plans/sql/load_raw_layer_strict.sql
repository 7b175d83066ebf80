-- uses: load_candidates, staged_counts
WITH ids AS (
    SELECT id FROM load_candidates WHERE id IS NOT NULL
), judged AS (
    SELECT *, (parent_1 IS NOT NULL AND parent_1 NOT IN (FROM ids))
           OR (parent_2 IS NOT NULL AND parent_2 NOT IN (FROM ids))
           OR (parent_3 IS NOT NULL AND parent_3 NOT IN (FROM ids)) AS orphan
    FROM load_candidates
), faults AS (
    SELECT table_name, count(has_null) AS candidate_rows,
           count(*) FILTER (has_null) AS null_rows, count(*) FILTER (too_long) AS too_long_rows,
           count(*) FILTER (bad_score) AS bad_score_rows, count(*) FILTER (orphan) AS orphan_rows,
           null_rows + too_long_rows + bad_score_rows + orphan_rows = 0 AS passes
    FROM staged_counts
    LEFT JOIN judged USING (table_name)
    GROUP BY table_name
)
SELECT *, bool_and(passes) OVER () AS published FROM faults
