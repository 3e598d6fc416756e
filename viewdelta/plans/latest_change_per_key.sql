-- Each whole log compacted to one row per non-null key.
WITH logs AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key, UpdateTimestamp, load_ts FROM project_changes
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id, UpdateTimestamp, load_ts FROM supplier_changes
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id, UpdateTimestamp, load_ts FROM contract_changes
)
SELECT table_name, key, count(*) AS n_changes, min(UpdateTimestamp) AS first_update,
       max(UpdateTimestamp) AS last_update, max(load_ts) AS last_load
FROM logs WHERE key IS NOT NULL GROUP BY table_name, key
