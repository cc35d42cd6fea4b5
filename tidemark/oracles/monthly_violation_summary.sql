SELECT CAST(date_trunc('month', trading_date) AS DATE) AS month,
       count(*) AS bars,
       count(internal_score) AS audited_bars,
       count(*) FILTER (WHERE is_compliance_violation = 1) AS violations,
       count(DISTINCT CASE WHEN is_compliance_violation = 1 THEN trading_symbol END) AS symbols_in_violation
FROM ({report_base}) r GROUP BY 1
