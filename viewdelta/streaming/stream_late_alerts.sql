-- Distinct change rows that landed more than 24 hours after they happened.
WITH logs AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key, UpdateTimestamp, load_ts FROM project_changes
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id, UpdateTimestamp, load_ts FROM supplier_changes
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id, UpdateTimestamp, load_ts FROM contract_changes
)
SELECT DISTINCT table_name, key, UpdateTimestamp, load_ts,
       (epoch_us(load_ts) - epoch_us(UpdateTimestamp)) / 3600000000.0 AS lag_hours
FROM logs
WHERE key IS NOT NULL AND UpdateTimestamp IS NOT NULL
  AND (epoch_us(load_ts) - epoch_us(UpdateTimestamp)) > 24 * 3600 * 1000000::BIGINT
