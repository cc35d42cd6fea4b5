-- Exception report with the exact "volatility above 15" test as column `volatile`.
-- Closes are exact integer ticks (close * 10^4): with n, S, Q the count, sum and
-- sum of squares over the 30-row frame, volatility > 15 (mean > 0) exactly when
-- 400 * n * (n*Q - S^2) > 9 * (n - 1) * S^2.
WITH t AS (
  SELECT trading_symbol, trading_date, close_price,
         CAST(close_price * 10000 AS HUGEINT) AS u
  FROM market_bars
), w AS (
  SELECT trading_symbol, trading_date, close_price,
         stddev_samp(close_price) OVER f AS stddev_30d,
         count(u) OVER f AS n,
         sum(u) OVER f AS s,
         sum(u * u) OVER f AS q
  FROM t
  WINDOW f AS (PARTITION BY trading_symbol ORDER BY trading_date
               ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
), v AS (
  SELECT *, CAST(s AS DOUBLE) / n / 10000 AS avg_30d,
         coalesce(n >= 2 AND s > 0
                  AND 400 * CAST(n AS HUGEINT) * (n * q - s * s) > 9 * (n - 1) * s * s, false) AS volatile
  FROM w
)
SELECT v.trading_symbol, a.company_name, v.trading_date, v.close_price, v.stddev_30d, v.avg_30d,
       CASE WHEN v.s = 0 THEN 0.0 ELSE v.stddev_30d / v.avg_30d * 100 END AS volatility_percentage,
       g.internal_score, g.operational_risk_tier,
       CASE WHEN v.volatile AND g.internal_score < 50 THEN 1 ELSE 0 END AS is_compliance_violation,
       v.volatile
FROM v
JOIN asset_master a ON a.trading_symbol = v.trading_symbol
LEFT JOIN governance_audits g ON g.trading_symbol = v.trading_symbol AND g.audit_date = v.trading_date
