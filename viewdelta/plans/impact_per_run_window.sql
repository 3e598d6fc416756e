-- Seeds and impacted keys per table for every succeeded contract_view run window.
WITH RECURSIVE runs AS (
  SELECT run_id, since_ts, until_ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), logs AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key, UpdateTimestamp FROM project_changes
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id, UpdateTimestamp FROM supplier_changes
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id, UpdateTimestamp FROM contract_changes
), seed(scope, table_name, key) AS (
  SELECT DISTINCT r.run_id, l.table_name, l.key FROM runs r JOIN logs l
    ON l.UpdateTimestamp >= r.since_ts AND l.UpdateTimestamp < r.until_ts WHERE l.key IS NOT NULL
), link(t1, k1, t2, k2) AS (
  SELECT 'project_documents', p.header_project_projectdocument__id, 'supplier_profiles', s.header_supplier_supplierprofile__id
  FROM project_documents p JOIN supplier_profiles s
    ON p.header_project_projectdocument__supplier_id = s.header_supplier_supplierprofile__id
  UNION
  SELECT 'project_documents', p.header_project_projectdocument__id, 'contract_details', c.header_contract_clmdetails__id
  FROM project_documents p JOIN contract_details c
    ON p.header_project_projectdocument__id = c.header_contract_clmdetails__project_id
), edge AS (SELECT t1, k1, t2, k2 FROM link UNION SELECT t2, k2, t1, k1 FROM link),
reach(scope, table_name, key) AS (
  SELECT scope, table_name, key FROM seed
  UNION
  SELECT r.scope, e.t2, e.k2 FROM reach r JOIN edge e ON r.table_name = e.t1 AND r.key = e.k1
), grid AS (
  SELECT run_id, t.table_name FROM runs,
    (VALUES ('project_documents'), ('supplier_profiles'), ('contract_details')) t(table_name)
)
SELECT g.run_id, g.table_name,
  (SELECT count(*) FROM seed s WHERE s.scope = g.run_id AND s.table_name = g.table_name) AS seed_keys,
  (SELECT count(*) FROM reach x WHERE x.scope = g.run_id AND x.table_name = g.table_name) AS impacted_keys
FROM grid g
