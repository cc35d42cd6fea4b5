WITH pairs AS (
  SELECT desk, run_id, lag(run_id) OVER (PARTITION BY desk ORDER BY started_at, run_id) AS previous_run_id
  FROM eod_runs
), w AS (SELECT DISTINCT run_id, trading_symbol FROM watch_lists)
SELECT p.desk, p.run_id, p.previous_run_id, c.trading_symbol, 'added' AS change
FROM pairs p JOIN w c ON c.run_id = p.run_id
WHERE p.previous_run_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM w x WHERE x.run_id = p.previous_run_id AND x.trading_symbol = c.trading_symbol)
UNION ALL
SELECT p.desk, p.run_id, p.previous_run_id, o.trading_symbol, 'dropped'
FROM pairs p JOIN w o ON o.run_id = p.previous_run_id
WHERE NOT EXISTS (SELECT 1 FROM w x WHERE x.run_id = p.run_id AND x.trading_symbol = o.trading_symbol)
