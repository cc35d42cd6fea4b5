SELECT * FROM (
  SELECT trading_symbol, audit_date,
         lag(audit_date) OVER w AS previous_audit_date,
         lag(operational_risk_tier) OVER w AS previous_tier,
         operational_risk_tier AS tier,
         lag(internal_score) OVER w AS previous_score,
         internal_score AS score
  FROM governance_audits WHERE operational_risk_tier IS NOT NULL
  WINDOW w AS (PARTITION BY trading_symbol ORDER BY audit_date)
) x WHERE previous_audit_date IS NOT NULL AND previous_tier <> tier
