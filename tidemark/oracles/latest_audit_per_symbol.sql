SELECT g.trading_symbol, a.company_name, g.audit_date, g.internal_score, g.environmental_score,
       g.social_score, g.governance_score, g.operational_risk_tier
FROM (SELECT *, row_number() OVER (PARTITION BY trading_symbol ORDER BY audit_date DESC) AS rn
      FROM governance_audits WHERE internal_score IS NOT NULL) g
LEFT JOIN asset_master a USING (trading_symbol)
WHERE rn = 1
