WITH p AS (
  SELECT payload_id, min(run_id) AS run_id, min(requested_symbol) AS requested_symbol,
         min(landed_at) AS landed_at
  FROM price_feed GROUP BY 1
)
SELECT p.payload_id, p.run_id, p.requested_symbol, p.landed_at, r.finished_at,
       CAST(floor(epoch_us(p.landed_at - r.finished_at) / 1000000.0) AS BIGINT) AS delay_seconds
FROM p JOIN eod_runs r USING (run_id)
WHERE r.finished_at IS NOT NULL AND p.landed_at > r.finished_at
