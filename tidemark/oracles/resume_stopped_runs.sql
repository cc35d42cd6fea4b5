SELECT s.run_id, s.desk, s.run_date, w.trading_symbol,
       (SELECT min_by(r.run_id, r.run_id) FROM eod_runs r
        WHERE r.desk = s.desk AND r.run_date = s.run_date
          AND r.started_at = (SELECT min(q.started_at) FROM eod_runs q
                              WHERE q.desk = s.desk AND q.run_date = s.run_date AND q.started_at > s.started_at)
       ) AS restart_run_id
FROM eod_runs s
JOIN (SELECT DISTINCT run_id, trading_symbol FROM watch_lists) w ON w.run_id = s.run_id
WHERE s.finished_at IS NULL
  AND NOT EXISTS (SELECT 1 FROM price_feed p WHERE p.run_id = s.run_id AND p.requested_symbol = w.trading_symbol)
