-- Clean seeds: well-formed keys (lower-case canonical UUID) with a timestamp, since the cutoff.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), logs AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key, UpdateTimestamp, load_ts FROM project_changes
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id, UpdateTimestamp, load_ts FROM supplier_changes
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id, UpdateTimestamp, load_ts FROM contract_changes
)
SELECT table_name, key, max(UpdateTimestamp) AS last_update, count(*) AS n_changes
FROM logs, cutoff
WHERE key IS NOT NULL AND UpdateTimestamp IS NOT NULL AND UpdateTimestamp >= cutoff.ts
  AND regexp_full_match(key, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
GROUP BY table_name, key
