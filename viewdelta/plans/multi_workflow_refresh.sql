-- Impacted keys per current valid workflow, each walked over its own links. The links are those
-- of the newest valid document of each workflow (contract_view, supplier_contracts,
-- project_catalog, supplier_tree, matched_supplier, full_chain); seeds are the changed keys of
-- the tables each workflow names.
WITH RECURSIVE cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), seed0(table_name, key) AS (
  SELECT 'project_documents', header_project_projectdocument__id FROM project_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_project_projectdocument__id IS NOT NULL
  UNION SELECT 'supplier_profiles', header_supplier_supplierprofile__id FROM supplier_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_supplier_supplierprofile__id IS NOT NULL
  UNION SELECT 'contract_details', header_contract_clmdetails__id FROM contract_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_contract_clmdetails__id IS NOT NULL
), named(w, table_name) AS (
  VALUES ('contract_view', 'project_documents'), ('contract_view', 'supplier_profiles'), ('contract_view', 'contract_details'),
         ('supplier_contracts', 'contract_details'), ('supplier_contracts', 'supplier_profiles'),
         ('project_catalog', 'project_documents'), ('project_catalog', 'object_codes'), ('project_catalog', 'contract_details'),
         ('supplier_tree', 'supplier_profiles'),
         ('matched_supplier', 'contract_details'), ('matched_supplier', 'project_documents'),
         ('full_chain', 'project_documents'), ('full_chain', 'supplier_profiles'), ('full_chain', 'contract_details')
), ps AS (
  SELECT 'project_documents' AS t1, p.header_project_projectdocument__id AS k1, 'supplier_profiles' AS t2, s.header_supplier_supplierprofile__id AS k2
  FROM project_documents p JOIN supplier_profiles s ON p.header_project_projectdocument__supplier_id = s.header_supplier_supplierprofile__id
), pc AS (
  SELECT 'project_documents' AS t1, p.header_project_projectdocument__id AS k1, 'contract_details' AS t2, c.header_contract_clmdetails__id AS k2
  FROM project_documents p JOIN contract_details c ON p.header_project_projectdocument__id = c.header_contract_clmdetails__project_id
), cs AS (
  SELECT 'contract_details' AS t1, c.header_contract_clmdetails__id AS k1, 'supplier_profiles' AS t2, s.header_supplier_supplierprofile__id AS k2
  FROM contract_details c JOIN supplier_profiles s ON c.header_contract_clmdetails__supplier_id = s.header_supplier_supplierprofile__id
), po AS (
  SELECT 'project_documents' AS t1, p.header_project_projectdocument__id AS k1, 'object_codes' AS t2, o.objectcode AS k2
  FROM project_documents p JOIN object_codes o ON p.header_project_projectdocument__objectcode = o.objectcode
), st AS (
  SELECT 'supplier_profiles' AS t1, c.header_supplier_supplierprofile__id AS k1, 'supplier_profiles' AS t2, p.header_supplier_supplierprofile__id AS k2
  FROM supplier_profiles c JOIN supplier_profiles p ON c.header_supplier_supplierprofile__parent_id = p.header_supplier_supplierprofile__id
), cp2 AS (
  SELECT 'contract_details' AS t1, c.header_contract_clmdetails__id AS k1, 'project_documents' AS t2, p.header_project_projectdocument__id AS k2
  FROM contract_details c JOIN project_documents p
    ON c.header_contract_clmdetails__project_id = p.header_project_projectdocument__id
   AND c.header_contract_clmdetails__supplier_id = p.header_project_projectdocument__supplier_id
), link(w, t1, k1, t2, k2) AS (
  SELECT 'contract_view', * FROM ps UNION SELECT 'contract_view', * FROM pc
  UNION SELECT 'supplier_contracts', * FROM cs
  UNION SELECT 'project_catalog', * FROM po UNION SELECT 'project_catalog', * FROM pc
  UNION SELECT 'supplier_tree', * FROM st
  UNION SELECT 'matched_supplier', * FROM cp2
  UNION SELECT 'full_chain', * FROM ps UNION SELECT 'full_chain', * FROM pc UNION SELECT 'full_chain', * FROM cs
), edge AS (
  SELECT w, t1, k1, t2, k2 FROM link UNION SELECT w, t2, k2, t1, k1 FROM link
), reach(w, table_name, key) AS (
  SELECT n.w, s.table_name, s.key FROM seed0 s JOIN named n ON s.table_name = n.table_name
  UNION
  SELECT r.w, e.t2, e.k2 FROM reach r JOIN edge e ON r.w = e.w AND r.table_name = e.t1 AND r.key = e.k1
)
SELECT w AS workflow_name, table_name, key FROM reach
