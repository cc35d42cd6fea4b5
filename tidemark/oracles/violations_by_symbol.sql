SELECT trading_symbol, any_value(company_name) AS company_name,
       count(*) FILTER (WHERE is_compliance_violation = 1) AS violation_days,
       count(*) AS bars,
       min(trading_date) FILTER (WHERE is_compliance_violation = 1) AS first_violation_date,
       max(trading_date) FILTER (WHERE is_compliance_violation = 1) AS last_violation_date,
       max(volatility_percentage) FILTER (WHERE is_compliance_violation = 1) AS max_volatility
FROM ({report_base}) r
GROUP BY trading_symbol
HAVING count(*) FILTER (WHERE is_compliance_violation = 1) > 0
