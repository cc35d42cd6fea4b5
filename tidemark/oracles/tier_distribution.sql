SELECT audit_date, operational_risk_tier, count(*) AS audits, min(internal_score) AS min_score,
       max(internal_score) AS max_score, avg(CAST(internal_score AS DOUBLE)) AS avg_score
FROM governance_audits GROUP BY 1, 2
