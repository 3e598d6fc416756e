-- contract_view rows holding at least one impacted key.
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
), reach(table_name, key) AS (
  SELECT table_name, key FROM seed
  UNION
  SELECT e.t2, e.k2 FROM reach r JOIN edge e ON r.table_name = e.t1 AND r.key = e.k1
), fresh AS (
  SELECT p.header_project_projectdocument__id, p.header_project_projectdocument__name,
         p.header_project_projectdocument__supplier_id, p.header_project_projectdocument__status,
         s.header_supplier_supplierprofile__id, s.header_supplier_supplierprofile__name, s.header_supplier_supplierprofile__country,
         c.header_contract_clmdetails__id, c.header_contract_clmdetails__project_id, c.header_contract_clmdetails__supplier_id,
         c.header_contract_clmdetails__value, c.header_contract_clmdetails__status
  FROM project_documents p
  LEFT JOIN supplier_profiles s ON p.header_project_projectdocument__supplier_id = s.header_supplier_supplierprofile__id
  LEFT JOIN contract_details c ON p.header_project_projectdocument__id = c.header_contract_clmdetails__project_id
)
SELECT * FROM fresh f WHERE (EXISTS (SELECT 1 FROM reach r WHERE r.table_name = 'project_documents' AND r.key = f.header_project_projectdocument__id)
    OR EXISTS (SELECT 1 FROM reach r WHERE r.table_name = 'supplier_profiles' AND r.key = f.header_supplier_supplierprofile__id)
    OR EXISTS (SELECT 1 FROM reach r WHERE r.table_name = 'contract_details' AND r.key = f.header_contract_clmdetails__id))
