WITH last AS (SELECT trading_symbol, max(trading_date) AS last_bar_date FROM market_bars GROUP BY 1),
     d AS (SELECT max(trading_date) AS latest FROM market_bars)
SELECT w.trading_symbol, l.last_bar_date,
       CAST(date_diff('day', l.last_bar_date, d.latest) AS INTEGER) AS days_behind
FROM (SELECT DISTINCT trading_symbol FROM watch_lists) w
LEFT JOIN last l USING (trading_symbol), d
WHERE l.last_bar_date IS NULL OR date_diff('day', l.last_bar_date, d.latest) > 14
