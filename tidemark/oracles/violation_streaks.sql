WITH r AS (
  SELECT trading_symbol, trading_date, is_compliance_violation,
         row_number() OVER (PARTITION BY trading_symbol ORDER BY trading_date) AS rn
  FROM ({report_base}) x
), f AS (
  SELECT *, rn - row_number() OVER (PARTITION BY trading_symbol ORDER BY trading_date) AS island
  FROM r WHERE is_compliance_violation = 1
)
SELECT trading_symbol, min(trading_date) AS start_date, max(trading_date) AS end_date, count(*) AS bars
FROM f GROUP BY trading_symbol, island
