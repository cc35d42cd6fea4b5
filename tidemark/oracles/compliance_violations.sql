SELECT trading_symbol, company_name, trading_date, close_price, stddev_30d, avg_30d,
       volatility_percentage, internal_score, operational_risk_tier, is_compliance_violation
FROM ({report_base}) r WHERE is_compliance_violation = 1
