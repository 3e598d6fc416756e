-- Every log row since the last refresh as (table_name, key); null keys and repeats kept.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
)
SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key
FROM project_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts
UNION ALL
SELECT 'supplier_profiles', header_supplier_supplierprofile__id FROM supplier_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts
UNION ALL
SELECT 'contract_details', header_contract_clmdetails__id FROM contract_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts
