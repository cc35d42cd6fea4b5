SELECT 'market_bars' AS table_name, trading_symbol, trading_date AS fact_date FROM market_bars b
WHERE NOT EXISTS (SELECT 1 FROM asset_master a WHERE a.trading_symbol = b.trading_symbol)
UNION ALL
SELECT 'governance_audits', trading_symbol, audit_date FROM governance_audits g
WHERE NOT EXISTS (SELECT 1 FROM asset_master a WHERE a.trading_symbol = g.trading_symbol)
