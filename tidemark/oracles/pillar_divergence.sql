SELECT * FROM (
  SELECT trading_symbol, audit_date, internal_score, governance_score,
         CAST(governance_score - internal_score AS DECIMAL(6,2)) AS difference,
         coalesce(internal_score <> governance_score, false) AS governance_divergent,
         internal_score IS NOT NULL AND operational_risk_tier IS DISTINCT FROM
           CASE WHEN internal_score >= 80 THEN 'Tier 1 - Optimal'
                WHEN internal_score >= 50 THEN 'Tier 2 - Monitor'
                ELSE 'Tier 3 - Critical' END AS tier_mismatch
  FROM governance_audits
) x WHERE governance_divergent OR tier_mismatch
