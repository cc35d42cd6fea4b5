SELECT b.trading_symbol, count(*) AS bars, count(g.audit_date) AS audited_bars,
       count(g.internal_score) AS scored_bars, max(b.trading_date) AS last_bar_date,
       max(CASE WHEN g.audit_date IS NOT NULL THEN b.trading_date END) AS last_audited_date
FROM market_bars b
LEFT JOIN governance_audits g ON g.trading_symbol = b.trading_symbol AND g.audit_date = b.trading_date
GROUP BY 1
