-- Distinct non-null changed keys per module table since the last successful refresh.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
)
SELECT DISTINCT 'project_documents' AS table_name, header_project_projectdocument__id AS key
FROM project_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts AND header_project_projectdocument__id IS NOT NULL
UNION
SELECT 'supplier_profiles', header_supplier_supplierprofile__id
FROM supplier_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts AND header_supplier_supplierprofile__id IS NOT NULL
UNION
SELECT 'contract_details', header_contract_clmdetails__id
FROM contract_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts AND header_contract_clmdetails__id IS NOT NULL
