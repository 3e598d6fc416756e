-- Current rows of changed project keys; a key with no row appears once with nulls.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), k AS (
  SELECT DISTINCT header_project_projectdocument__id AS key FROM project_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_project_projectdocument__id IS NOT NULL
)
SELECT k.key AS header_project_projectdocument__id, p.header_project_projectdocument__name,
       p.header_project_projectdocument__supplier_id, p.header_project_projectdocument__objectcode,
       p.header_project_projectdocument__status, p.header_project_projectdocument__budget,
       p.header_project_projectdocument__currency, p.header_project_projectdocument__description,
       p.header_project_projectdocument__tags, p.header_project_projectdocument__created_at,
       p.header_project_projectdocument__modified_at
FROM k LEFT JOIN project_documents p ON p.header_project_projectdocument__id = k.key
