SELECT 'asset_master' AS table_name, pipeline_run_id, count(*) AS rows,
       min(created_at_timestamp) AS first_created, max(created_at_timestamp) AS last_created
FROM asset_master GROUP BY 2
UNION ALL
SELECT 'market_bars', pipeline_run_id, count(*), min(created_at_timestamp), max(created_at_timestamp)
FROM market_bars GROUP BY 2
UNION ALL
SELECT 'governance_audits', pipeline_run_id, count(*), min(created_at_timestamp), max(created_at_timestamp)
FROM governance_audits GROUP BY 2
