SELECT DISTINCT r.run_id, p.requested_symbol AS trading_symbol, r.run_date AS audit_date
FROM eod_runs r JOIN price_feed p ON p.run_id = r.run_id
