-- Every later split of a symbol scales its earlier closes.
WITH p AS (
  SELECT trading_symbol, trading_date, close_price AS c,
         lag(close_price) OVER (PARTITION BY trading_symbol ORDER BY trading_date) AS b
  FROM market_bars WHERE close_price > 0
), s AS (
  SELECT trading_symbol, trading_date, CASE WHEN c < b THEN 1.0 / k ELSE k END AS ratio
  FROM p JOIN (VALUES (2), (3), (4), (5), (10), (20)) v(k)
    ON greatest(c, b) * 100 BETWEEN 95 * k * least(c, b) AND 105 * k * least(c, b)
), x AS (
  SELECT m.trading_symbol, m.trading_date, m.close_price, coalesce(product(s.ratio), 1) AS split_factor
  FROM market_bars m LEFT JOIN s ON s.trading_symbol = m.trading_symbol AND s.trading_date > m.trading_date
  GROUP BY ALL
), w AS (
  SELECT trading_symbol, trading_date, split_factor, close_price * split_factor AS adjusted_close,
         max(split_factor) OVER f > min(split_factor) OVER f * 1.0001 AS split,
         CASE WHEN avg(close_price * split_factor) OVER f = 0 THEN 0
              ELSE stddev_samp(close_price * split_factor) OVER f / avg(close_price * split_factor) OVER f * 100 END AS volatility
  FROM x
  WINDOW f AS (PARTITION BY trading_symbol ORDER BY trading_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT r.trading_symbol, r.company_name, r.trading_date, r.close_price, w.split_factor, w.adjusted_close,
       CASE WHEN w.split THEN w.volatility ELSE r.volatility_percentage END AS volatility_percentage, r.internal_score,
       CASE WHEN CASE WHEN w.split THEN w.volatility > 15 ELSE r.volatile END AND r.internal_score < 50
            THEN 1 ELSE 0 END AS is_compliance_violation,
       r.is_compliance_violation AS raw_violation
FROM ({report_base}) r JOIN w USING (trading_symbol, trading_date)
