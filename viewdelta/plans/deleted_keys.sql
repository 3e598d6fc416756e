-- Keys in the stored result whose rows are gone from the module tables.
SELECT DISTINCT 'project_documents' AS table_name, header_project_projectdocument__id AS key FROM contract_view
WHERE header_project_projectdocument__id IS NOT NULL
  AND header_project_projectdocument__id NOT IN (SELECT header_project_projectdocument__id FROM project_documents WHERE header_project_projectdocument__id IS NOT NULL)
UNION
SELECT DISTINCT 'supplier_profiles', header_supplier_supplierprofile__id FROM contract_view
WHERE header_supplier_supplierprofile__id IS NOT NULL
  AND header_supplier_supplierprofile__id NOT IN (SELECT header_supplier_supplierprofile__id FROM supplier_profiles WHERE header_supplier_supplierprofile__id IS NOT NULL)
UNION
SELECT DISTINCT 'contract_details', header_contract_clmdetails__id FROM contract_view
WHERE header_contract_clmdetails__id IS NOT NULL
  AND header_contract_clmdetails__id NOT IN (SELECT header_contract_clmdetails__id FROM contract_details WHERE header_contract_clmdetails__id IS NOT NULL)
