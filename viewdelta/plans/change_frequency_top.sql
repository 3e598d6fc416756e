-- The ten most changed keys per log since the cutoff (ties: key ascending).
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), logs AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key, UpdateTimestamp FROM project_changes
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id, UpdateTimestamp FROM supplier_changes
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id, UpdateTimestamp FROM contract_changes
), counts AS (
  SELECT table_name, key, count(*) AS n_changes FROM logs, cutoff
  WHERE key IS NOT NULL AND UpdateTimestamp >= cutoff.ts GROUP BY table_name, key
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_name ORDER BY n_changes DESC, key ASC) AS INTEGER) AS rank
  FROM counts
)
SELECT table_name, rank, key, n_changes FROM ranked WHERE rank <= 10
