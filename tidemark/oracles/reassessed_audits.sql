WITH g AS (
  SELECT trading_symbol, audit_date, count(*) AS assessments,
         min(assessed_at) AS first_assessed_at, max(assessed_at) AS last_assessed_at,
         arg_min_null(adjustment, assessed_at) AS first_adj, arg_max_null(adjustment, assessed_at) AS last_adj
  FROM assessments GROUP BY 1, 2 HAVING count(*) > 1
), s AS (
  SELECT g.*, coalesce(b.base_score, 75.00) AS base FROM g LEFT JOIN score_baselines b USING (trading_symbol)
), c AS (
  SELECT *,
    CAST(round(CASE WHEN base + first_adj < 0 THEN 0 WHEN base + first_adj > 100 THEN 100 ELSE base + first_adj END, 2) AS DECIMAL(5,2)) AS first_score,
    CAST(round(CASE WHEN base + last_adj < 0 THEN 0 WHEN base + last_adj > 100 THEN 100 ELSE base + last_adj END, 2) AS DECIMAL(5,2)) AS last_score
  FROM s
)
SELECT trading_symbol, audit_date, assessments, first_assessed_at, last_assessed_at, first_score, last_score,
  (CASE WHEN first_score >= 80 THEN 1 WHEN first_score >= 50 THEN 2 WHEN first_score IS NOT NULL THEN 3 END)
  IS DISTINCT FROM
  (CASE WHEN last_score >= 80 THEN 1 WHEN last_score >= 50 THEN 2 WHEN last_score IS NOT NULL THEN 3 END) AS tier_changed
FROM c
