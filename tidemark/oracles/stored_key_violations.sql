SELECT 'asset_master' AS table_name, trading_symbol, CAST(NULL AS DATE) AS key_date, count(*) AS occurrences
FROM asset_master GROUP BY trading_symbol HAVING trading_symbol IS NULL OR count(*) > 1
UNION ALL
SELECT 'market_bars', trading_symbol, trading_date, count(*)
FROM market_bars GROUP BY trading_symbol, trading_date
HAVING trading_symbol IS NULL OR trading_date IS NULL OR count(*) > 1
UNION ALL
SELECT 'governance_audits', trading_symbol, audit_date, count(*)
FROM governance_audits GROUP BY trading_symbol, audit_date
HAVING trading_symbol IS NULL OR audit_date IS NULL OR count(*) > 1
