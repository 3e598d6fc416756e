-- Row and top-level column counts of the module tables and the stored result.
SELECT 'project_documents' AS table_name, count(*) AS row_count, 11 AS column_count FROM project_documents
UNION ALL SELECT 'supplier_profiles', count(*), 9 FROM supplier_profiles
UNION ALL SELECT 'contract_details', count(*), 13 FROM contract_details
UNION ALL SELECT 'contract_view', count(*), 13 FROM contract_view
