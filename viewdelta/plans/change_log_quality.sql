-- One health row per change log.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), logs AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key, UpdateTimestamp, load_ts FROM project_changes
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id, UpdateTimestamp, load_ts FROM supplier_changes
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id, UpdateTimestamp, load_ts FROM contract_changes
), existing AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key FROM project_documents
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id FROM supplier_profiles
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id FROM contract_details
), base AS (
  SELECT table_name, count(*) AS rows,
         count(*) FILTER (WHERE key IS NULL) AS null_keys,
         count(*) FILTER (WHERE UpdateTimestamp IS NULL) AS null_timestamps,
         count(*) FILTER (WHERE key IS NOT NULL AND NOT regexp_full_match(key, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')) AS malformed_keys,
         count(*) FILTER (WHERE UpdateTimestamp < cutoff.ts AND load_ts >= cutoff.ts) AS late_rows
  FROM logs, cutoff GROUP BY table_name
), dist AS (
  SELECT table_name, count(*) AS n FROM (SELECT DISTINCT * FROM logs) GROUP BY table_name
), unknown AS (
  SELECT table_name, count(*) AS unknown_keys FROM (
    SELECT DISTINCT l.table_name, l.key FROM logs l
    WHERE l.key IS NOT NULL AND regexp_full_match(l.key, '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}')
      AND NOT EXISTS (SELECT 1 FROM existing e WHERE e.table_name = l.table_name AND e.key = l.key)
  ) GROUP BY table_name
)
SELECT b.table_name, b.rows, b.null_keys, b.null_timestamps, b.rows - d.n AS repeated_rows,
       b.malformed_keys, coalesce(u.unknown_keys, 0) AS unknown_keys, b.late_rows
FROM base b JOIN dist d USING (table_name) LEFT JOIN unknown u USING (table_name)
