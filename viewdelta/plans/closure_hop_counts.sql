-- Keys per table at each distance from the seeds, with running totals.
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
), walk(table_name, key, hops) AS (
  SELECT table_name, key, 0 FROM seed
  UNION
  SELECT e.t2, e.k2, w.hops + 1 FROM walk w JOIN edge e ON w.table_name = e.t1 AND w.key = e.k1 WHERE w.hops < 40
), d AS (SELECT table_name, key, min(hops) AS hops FROM walk GROUP BY table_name, key),
c AS (SELECT CAST(hops AS INTEGER) AS hops, table_name, count(*) AS n_keys FROM d GROUP BY 1, 2)
SELECT hops, table_name, n_keys, sum(n_keys) OVER (PARTITION BY table_name ORDER BY hops) AS cumulative_keys FROM c
