-- Changed keys plus keys changed before the cutoff that landed after it.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), logs AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key, UpdateTimestamp, load_ts FROM project_changes
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id, UpdateTimestamp, load_ts FROM supplier_changes
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id, UpdateTimestamp, load_ts FROM contract_changes
)
SELECT DISTINCT table_name, key FROM logs, cutoff
WHERE key IS NOT NULL AND (UpdateTimestamp >= cutoff.ts OR (UpdateTimestamp < cutoff.ts AND load_ts >= cutoff.ts))
