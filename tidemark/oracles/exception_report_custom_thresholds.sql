-- 60-row frame; volatility above 20 exactly when 10^4 * n * (nQ - S^2) > 400 * (n - 1) * S^2,
-- i.e. 25 * n * (nQ - S^2) > (n - 1) * S^2; score below 45.
WITH t AS (
  SELECT trading_symbol, trading_date, close_price, CAST(close_price * 10000 AS HUGEINT) AS u
  FROM market_bars
), w AS (
  SELECT trading_symbol, trading_date, close_price,
         stddev_samp(close_price) OVER f AS stddev_window,
         count(u) OVER f AS n, sum(u) OVER f AS s, sum(u * u) OVER f AS q
  FROM t
  WINDOW f AS (PARTITION BY trading_symbol ORDER BY trading_date
               ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
), v AS (
  SELECT *, CAST(s AS DOUBLE) / n / 10000 AS avg_window,
         coalesce(n >= 2 AND s > 0
                  AND 25 * CAST(n AS HUGEINT) * (n * q - s * s) > (n - 1) * s * s, false) AS volatile
  FROM w
)
SELECT v.trading_symbol, a.company_name, v.trading_date, v.close_price, v.stddev_window, v.avg_window,
       CASE WHEN v.s = 0 THEN 0.0 ELSE v.stddev_window / v.avg_window * 100 END AS volatility_percentage,
       g.internal_score, g.operational_risk_tier,
       CASE WHEN v.volatile AND g.internal_score < 45 THEN 1 ELSE 0 END AS is_compliance_violation
FROM v
JOIN asset_master a ON a.trading_symbol = v.trading_symbol
LEFT JOIN governance_audits g ON g.trading_symbol = v.trading_symbol AND g.audit_date = v.trading_date
