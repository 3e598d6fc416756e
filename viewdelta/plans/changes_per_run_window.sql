-- Log rows and distinct keys inside each succeeded contract_view run window, zeros included.
WITH runs AS (
  SELECT run_id, since_ts, until_ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), logs AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key, UpdateTimestamp FROM project_changes
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id, UpdateTimestamp FROM supplier_changes
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id, UpdateTimestamp FROM contract_changes
), grid AS (
  SELECT run_id, since_ts, until_ts, t.table_name FROM runs,
    (VALUES ('project_documents'), ('supplier_profiles'), ('contract_details')) t(table_name)
)
SELECT g.run_id, g.table_name, count(l.UpdateTimestamp) AS n_rows, count(DISTINCT l.key) AS n_keys
FROM grid g LEFT JOIN logs l
  ON l.table_name = g.table_name AND l.UpdateTimestamp >= g.since_ts AND l.UpdateTimestamp < g.until_ts
GROUP BY g.run_id, g.table_name
