SELECT g.trading_symbol, g.audit_date, CAST(isodow(g.audit_date) AS INTEGER) AS iso_weekday,
       g.internal_score, g.operational_risk_tier
FROM governance_audits g
WHERE NOT EXISTS (SELECT 1 FROM market_bars b
                  WHERE b.trading_symbol = g.trading_symbol AND b.trading_date = g.audit_date)
