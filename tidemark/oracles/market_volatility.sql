SELECT trading_symbol, trading_date, close_price,
       stddev_samp(close_price) OVER f AS stddev_30d,
       sum(CAST(close_price * 10000 AS HUGEINT)) OVER f / count(close_price) OVER f / 10000.0 AS avg_30d
FROM market_bars
WINDOW f AS (PARTITION BY trading_symbol ORDER BY trading_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
