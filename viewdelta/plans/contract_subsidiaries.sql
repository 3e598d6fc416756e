-- Contracts with their project and, if they went to a subsidiary of the project's supplier, that supplier.
WITH RECURSIVE cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), rows_ AS (
  SELECT p.*, c.header_contract_clmdetails__id, c.header_contract_clmdetails__title, c.header_contract_clmdetails__value,
    c.header_contract_clmdetails__currency, s.header_supplier_supplierprofile__id, s.header_supplier_supplierprofile__name
  FROM (SELECT DISTINCT header_project_projectdocument__id, header_project_projectdocument__name,
          header_project_projectdocument__supplier_id FROM project_documents) p
  JOIN contract_details c ON p.header_project_projectdocument__id = c.header_contract_clmdetails__project_id
  LEFT JOIN supplier_profiles s ON c.header_contract_clmdetails__supplier_id = s.header_supplier_supplierprofile__id
    AND p.header_project_projectdocument__supplier_id = s.header_supplier_supplierprofile__parent_id
), pairs AS (
  SELECT 'P' || header_project_projectdocument__id AS a, 'C' || header_contract_clmdetails__id AS b FROM rows_
  UNION SELECT 'P' || header_project_projectdocument__id, 'S' || header_supplier_supplierprofile__id FROM rows_
    WHERE header_supplier_supplierprofile__id IS NOT NULL
), edges AS (
  SELECT a, b FROM pairs UNION SELECT b, a FROM pairs
), reach(node) AS (
  SELECT 'P' || header_project_projectdocument__id FROM project_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts
  UNION SELECT 'S' || header_supplier_supplierprofile__id FROM supplier_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts
  UNION SELECT 'C' || header_contract_clmdetails__id FROM contract_changes, cutoff WHERE UpdateTimestamp >= cutoff.ts
  UNION
  SELECT e.b FROM reach r JOIN edges e ON e.a = r.node
)
SELECT header_project_projectdocument__id, header_project_projectdocument__name, header_project_projectdocument__supplier_id,
  header_contract_clmdetails__id, header_contract_clmdetails__title, header_contract_clmdetails__value,
  header_contract_clmdetails__currency, header_supplier_supplierprofile__id, header_supplier_supplierprofile__name,
  'P' || header_project_projectdocument__id IN (SELECT node FROM reach WHERE node IS NOT NULL) AS impacted
FROM rows_
