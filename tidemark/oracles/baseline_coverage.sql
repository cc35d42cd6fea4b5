SELECT w.trading_symbol, CAST(coalesce(b.base_score, 75.00) AS DECIMAL(5,2)) AS effective_base,
       b.base_score IS NULL AS defaulted, w.runs
FROM (SELECT trading_symbol, count(DISTINCT run_id) AS runs FROM watch_lists GROUP BY 1) w
LEFT JOIN score_baselines b USING (trading_symbol)
