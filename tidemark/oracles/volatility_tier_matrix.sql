SELECT CAST(date_trunc('month', trading_date) AS DATE) AS month, operational_risk_tier, volatile,
       count(*) AS rows, count(*) FILTER (WHERE is_compliance_violation = 1) AS violations
FROM ({report_base}) r GROUP BY 1, 2, 3
