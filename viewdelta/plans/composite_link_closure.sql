-- Project and contract changes propagated through the two-column contract-project link.
WITH RECURSIVE cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), seed(table_name, key) AS (
  SELECT 'project_documents', header_project_projectdocument__id FROM project_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_project_projectdocument__id IS NOT NULL
  UNION
  SELECT 'contract_details', header_contract_clmdetails__id FROM contract_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_contract_clmdetails__id IS NOT NULL
), link(t1, k1, t2, k2) AS (
  SELECT 'contract_details', c.header_contract_clmdetails__id, 'project_documents', p.header_project_projectdocument__id
  FROM contract_details c JOIN project_documents p
    ON c.header_contract_clmdetails__project_id = p.header_project_projectdocument__id
   AND c.header_contract_clmdetails__supplier_id = p.header_project_projectdocument__supplier_id
  WHERE c.header_contract_clmdetails__id IS NOT NULL
), edge AS (
  SELECT t1, k1, t2, k2 FROM link UNION SELECT t2, k2, t1, k1 FROM link
), reach(table_name, key) AS (
  SELECT table_name, key FROM seed
  UNION
  SELECT e.t2, e.k2 FROM reach r JOIN edge e ON r.table_name = e.t1 AND r.key = e.k1
)
SELECT table_name, key FROM reach
