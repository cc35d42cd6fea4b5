SELECT r.trading_symbol, r.trading_date, r.company_name, r.volatility_percentage,
       g.audit_date AS last_audit_date, g.internal_score AS last_score,
       date_diff('day', g.audit_date, r.trading_date) AS days_since_audit
FROM ({report_base}) r
JOIN governance_audits g ON g.trading_symbol = r.trading_symbol AND g.audit_date = (
  SELECT max(audit_date) FROM governance_audits e
  WHERE e.trading_symbol = r.trading_symbol AND e.audit_date < r.trading_date AND e.internal_score IS NOT NULL)
WHERE r.volatile AND r.internal_score IS NULL AND g.internal_score < 50
