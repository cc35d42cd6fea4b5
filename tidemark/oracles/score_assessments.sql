-- Latest assessment per (symbol, date); score = base (default 75) + adjustment, clamped to
-- 0..100 and rounded half up; pillars capped at 100; tiers at 80 and 50.
WITH latest AS (
  SELECT trading_symbol, audit_date,
         arg_max(adjustment, assessed_at) AS adjustment,
         arg_max(environmental_uplift, assessed_at) AS environmental_uplift,
         arg_max(social_uplift, assessed_at) AS social_uplift
  FROM (SELECT *, row_number() OVER (PARTITION BY trading_symbol, audit_date ORDER BY assessed_at DESC) AS rn
        FROM assessments) a
  WHERE rn = 1
  GROUP BY trading_symbol, audit_date
), raw AS (
  SELECT l.*, coalesce(b.base_score, 75.00) + l.adjustment AS raw_score
  FROM latest l LEFT JOIN score_baselines b USING (trading_symbol)
), s AS (
  SELECT *, CAST(round(CASE WHEN raw_score < 0 THEN 0 WHEN raw_score > 100 THEN 100 ELSE raw_score END, 2)
                 AS DECIMAL(5,2)) AS internal_score
  FROM raw
)
SELECT trading_symbol, audit_date, internal_score,
       CAST(round(CASE WHEN internal_score + environmental_uplift > 100 THEN 100
                       ELSE internal_score + environmental_uplift END, 2) AS DECIMAL(5,2)) AS environmental_score,
       CAST(round(CASE WHEN internal_score + social_uplift > 100 THEN 100
                       ELSE internal_score + social_uplift END, 2) AS DECIMAL(5,2)) AS social_score,
       internal_score AS governance_score,
       CASE WHEN internal_score >= 80 THEN 'Tier 1 - Optimal'
            WHEN internal_score >= 50 THEN 'Tier 2 - Monitor'
            WHEN internal_score IS NOT NULL THEN 'Tier 3 - Critical' END AS operational_risk_tier
FROM s
