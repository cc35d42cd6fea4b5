WITH w AS (SELECT DISTINCT run_id, trading_symbol FROM watch_lists),
     per AS (
  SELECT w.run_id, count(*) AS watched,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM asset_master a WHERE a.trading_symbol = w.trading_symbol)) AS in_dimension,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM market_bars b WHERE b.trading_symbol = w.trading_symbol)) AS with_bars,
         count(*) FILTER (WHERE EXISTS (SELECT 1 FROM score_baselines s WHERE s.trading_symbol = w.trading_symbol)) AS with_baseline
  FROM w GROUP BY 1),
     listed AS (SELECT run_id, count(*) AS n FROM watch_lists GROUP BY 1)
SELECT r.run_id, r.desk, r.run_date, coalesce(per.watched, 0) AS watched,
       coalesce(per.in_dimension, 0) AS in_dimension, coalesce(per.with_bars, 0) AS with_bars,
       coalesce(per.with_baseline, 0) AS with_baseline,
       coalesce(listed.n, 0) - coalesce(per.watched, 0) AS duplicates
FROM eod_runs r LEFT JOIN per USING (run_id) LEFT JOIN listed USING (run_id)
