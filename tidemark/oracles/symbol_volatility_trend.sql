SELECT trading_symbol, CAST(date_trunc('month', trading_date) AS DATE) AS month, count(*) AS bars,
       avg(volatility_percentage) AS mean_volatility, max(volatility_percentage) AS max_volatility,
       count(*) FILTER (WHERE is_compliance_violation = 1) AS violation_days
FROM ({report_base}) r GROUP BY 1, 2
