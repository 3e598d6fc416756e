-- For every impacted key, which change logs' seeds reach it.
WITH RECURSIVE cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), seed(table_name, key) AS (
  SELECT 'project_documents', header_project_projectdocument__id FROM project_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_project_projectdocument__id IS NOT NULL
  UNION
  SELECT 'supplier_profiles', header_supplier_supplierprofile__id FROM supplier_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_supplier_supplierprofile__id IS NOT NULL
  UNION
  SELECT 'contract_details', header_contract_clmdetails__id FROM contract_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_contract_clmdetails__id IS NOT NULL
), link(t1, k1, t2, k2) AS (
  SELECT 'project_documents', p.header_project_projectdocument__id,
         'supplier_profiles', s.header_supplier_supplierprofile__id
  FROM project_documents p JOIN supplier_profiles s
    ON p.header_project_projectdocument__supplier_id = s.header_supplier_supplierprofile__id
  UNION
  SELECT 'project_documents', p.header_project_projectdocument__id,
         'contract_details', c.header_contract_clmdetails__id
  FROM project_documents p JOIN contract_details c
    ON p.header_project_projectdocument__id = c.header_contract_clmdetails__project_id
), edge AS (
  SELECT t1, k1, t2, k2 FROM link UNION SELECT t2, k2, t1, k1 FROM link
), reach(scope, table_name, key) AS (
  SELECT table_name, table_name, key FROM seed
  UNION
  SELECT r.scope, e.t2, e.k2 FROM reach r JOIN edge e ON r.table_name = e.t1 AND r.key = e.k1
)
SELECT table_name, key, bool_or(scope = 'project_documents') AS from_project_changes,
       bool_or(scope = 'supplier_profiles') AS from_supplier_changes,
       bool_or(scope = 'contract_details') AS from_contract_changes
FROM reach GROUP BY table_name, key
