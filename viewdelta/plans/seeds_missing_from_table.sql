-- Changed keys with no current row, labelled variant, deleted or unknown.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), seeds AS (
  SELECT DISTINCT 'project_documents' AS table_name, header_project_projectdocument__id AS key
  FROM project_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts AND header_project_projectdocument__id IS NOT NULL
  UNION SELECT 'supplier_profiles', header_supplier_supplierprofile__id
  FROM supplier_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts AND header_supplier_supplierprofile__id IS NOT NULL
  UNION SELECT 'contract_details', header_contract_clmdetails__id
  FROM contract_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts AND header_contract_clmdetails__id IS NOT NULL
), existing AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key FROM project_documents
  UNION SELECT 'supplier_profiles', header_supplier_supplierprofile__id FROM supplier_profiles
  UNION SELECT 'contract_details', header_contract_clmdetails__id FROM contract_details
), viewkeys AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key FROM contract_view
  UNION SELECT 'supplier_profiles', header_supplier_supplierprofile__id FROM contract_view
  UNION SELECT 'contract_details', header_contract_clmdetails__id FROM contract_view
)
SELECT s.table_name, s.key,
  CASE WHEN EXISTS (SELECT 1 FROM existing e WHERE e.table_name = s.table_name
                      AND e.key = lower(regexp_replace(s.key, '^\s+|\s+$', '', 'g'))) THEN 'variant'
       WHEN EXISTS (SELECT 1 FROM viewkeys v WHERE v.table_name = s.table_name AND v.key = s.key) THEN 'deleted'
       ELSE 'unknown' END AS reason
FROM seeds s
WHERE NOT EXISTS (SELECT 1 FROM existing e WHERE e.table_name = s.table_name AND e.key = s.key)
