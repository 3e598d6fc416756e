-- Project and supplier key frames stacked by name; missing columns null; duplicates kept.
SELECT header_project_projectdocument__id, header_project_projectdocument__supplier_id,
       NULL::VARCHAR AS header_supplier_supplierprofile__id, NULL::VARCHAR AS header_supplier_supplierprofile__parent_id
FROM project_documents
UNION ALL
SELECT NULL, NULL, header_supplier_supplierprofile__id, header_supplier_supplierprofile__parent_id FROM supplier_profiles
