-- Changed projects joined to all contracts, stacked with changed contracts joined to all projects.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), kp AS (
  SELECT DISTINCT header_project_projectdocument__id AS key FROM project_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_project_projectdocument__id IS NOT NULL
), kc AS (
  SELECT DISTINCT header_contract_clmdetails__id AS key FROM contract_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_contract_clmdetails__id IS NOT NULL
), p AS (
  SELECT header_project_projectdocument__id, header_project_projectdocument__supplier_id FROM project_documents
), c AS (
  SELECT header_contract_clmdetails__id, header_contract_clmdetails__project_id FROM contract_details
)
SELECT p.header_project_projectdocument__id, p.header_project_projectdocument__supplier_id,
       c.header_contract_clmdetails__id, c.header_contract_clmdetails__project_id
FROM p LEFT JOIN c ON c.header_contract_clmdetails__project_id = p.header_project_projectdocument__id
WHERE p.header_project_projectdocument__id IN (SELECT key FROM kp)
UNION ALL
SELECT p.header_project_projectdocument__id, p.header_project_projectdocument__supplier_id,
       c.header_contract_clmdetails__id, c.header_contract_clmdetails__project_id
FROM c LEFT JOIN p ON c.header_contract_clmdetails__project_id = p.header_project_projectdocument__id
WHERE c.header_contract_clmdetails__id IN (SELECT key FROM kc)
