SELECT trading_symbol, min(trading_date) AS first_date, max(trading_date) AS last_date,
       count(*) AS bars, count(*) FILTER (WHERE close_price IS NULL) AS null_closes,
       min(close_price) AS min_close, max(close_price) AS max_close,
       CAST(sum(volume) AS DECIMAL(38,4)) AS total_volume
FROM market_bars GROUP BY 1
