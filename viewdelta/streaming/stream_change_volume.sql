-- Rows per log and hour of change time; rows without a change time count nowhere.
WITH logs AS (
  SELECT 'project_documents' AS table_name, UpdateTimestamp FROM project_changes
  UNION ALL SELECT 'supplier_profiles', UpdateTimestamp FROM supplier_changes
  UNION ALL SELECT 'contract_details', UpdateTimestamp FROM contract_changes
)
SELECT table_name, date_trunc('hour', UpdateTimestamp) AS window_start, count(*) AS n_rows
FROM logs WHERE UpdateTimestamp IS NOT NULL GROUP BY 1, 2
