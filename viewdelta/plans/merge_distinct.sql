-- The stacked project and supplier key frames with duplicate rows removed.
SELECT DISTINCT * FROM (
  SELECT header_project_projectdocument__id, header_project_projectdocument__supplier_id,
         NULL::VARCHAR AS header_supplier_supplierprofile__id, NULL::VARCHAR AS header_supplier_supplierprofile__parent_id
  FROM project_documents
  UNION ALL
  SELECT NULL, NULL, header_supplier_supplierprofile__id, header_supplier_supplierprofile__parent_id FROM supplier_profiles
)
