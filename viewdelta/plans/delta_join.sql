-- Changed contracts joined to all projects on (project, supplier); unmatched kept with nulls.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), k AS (
  SELECT DISTINCT header_contract_clmdetails__id AS key FROM contract_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_contract_clmdetails__id IS NOT NULL
), c AS (
  SELECT header_contract_clmdetails__id, header_contract_clmdetails__project_id, header_contract_clmdetails__supplier_id
  FROM contract_details WHERE header_contract_clmdetails__id IN (SELECT key FROM k)
)
SELECT c.*, p.header_project_projectdocument__id, p.header_project_projectdocument__supplier_id
FROM c LEFT JOIN project_documents p
  ON c.header_contract_clmdetails__project_id = p.header_project_projectdocument__id
 AND c.header_contract_clmdetails__supplier_id = p.header_project_projectdocument__supplier_id
