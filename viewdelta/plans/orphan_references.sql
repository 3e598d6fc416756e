-- References whose non-null value matches no target row (exact text).
SELECT DISTINCT * FROM (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key,
         'header_project_projectdocument__supplier_id' AS column_name, header_project_projectdocument__supplier_id AS value
  FROM project_documents WHERE header_project_projectdocument__supplier_id IS NOT NULL
    AND header_project_projectdocument__supplier_id NOT IN (SELECT header_supplier_supplierprofile__id FROM supplier_profiles WHERE header_supplier_supplierprofile__id IS NOT NULL)
  UNION ALL
  SELECT 'project_documents', header_project_projectdocument__id, 'header_project_projectdocument__objectcode', header_project_projectdocument__objectcode
  FROM project_documents WHERE header_project_projectdocument__objectcode IS NOT NULL
    AND header_project_projectdocument__objectcode NOT IN (SELECT objectcode FROM object_codes WHERE objectcode IS NOT NULL)
  UNION ALL
  SELECT 'contract_details', header_contract_clmdetails__id, 'header_contract_clmdetails__project_id', header_contract_clmdetails__project_id
  FROM contract_details WHERE header_contract_clmdetails__project_id IS NOT NULL
    AND header_contract_clmdetails__project_id NOT IN (SELECT header_project_projectdocument__id FROM project_documents WHERE header_project_projectdocument__id IS NOT NULL)
  UNION ALL
  SELECT 'contract_details', header_contract_clmdetails__id, 'header_contract_clmdetails__supplier_id', header_contract_clmdetails__supplier_id
  FROM contract_details WHERE header_contract_clmdetails__supplier_id IS NOT NULL
    AND header_contract_clmdetails__supplier_id NOT IN (SELECT header_supplier_supplierprofile__id FROM supplier_profiles WHERE header_supplier_supplierprofile__id IS NOT NULL)
  UNION ALL
  SELECT 'supplier_profiles', header_supplier_supplierprofile__id, 'header_supplier_supplierprofile__parent_id', header_supplier_supplierprofile__parent_id
  FROM supplier_profiles WHERE header_supplier_supplierprofile__parent_id IS NOT NULL
    AND header_supplier_supplierprofile__parent_id NOT IN (SELECT header_supplier_supplierprofile__id FROM supplier_profiles WHERE header_supplier_supplierprofile__id IS NOT NULL)
)
