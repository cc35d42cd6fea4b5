SELECT trading_date, CAST(rnk AS INTEGER) AS rank, trading_symbol, company_name,
       volatility_percentage, is_compliance_violation
FROM (
  SELECT *, rank() OVER (PARTITION BY trading_date ORDER BY volatility_percentage DESC) AS rnk
  FROM ({report_base}) r WHERE volatility_percentage IS NOT NULL
) x WHERE rnk <= 10
