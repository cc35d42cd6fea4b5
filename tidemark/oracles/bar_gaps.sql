SELECT * FROM (
  SELECT trading_symbol, trading_date AS gap_start,
         lead(trading_date) OVER (PARTITION BY trading_symbol ORDER BY trading_date) AS gap_end,
         CAST(date_diff('day', trading_date,
              lead(trading_date) OVER (PARTITION BY trading_symbol ORDER BY trading_date)) AS INTEGER) AS calendar_days
  FROM market_bars
) x WHERE calendar_days > 5
