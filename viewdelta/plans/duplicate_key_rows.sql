-- Keys held by two or more rows, with the count of distinct row versions.
SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM project_documents d WHERE d.header_project_projectdocument__id = p.header_project_projectdocument__id)) AS n_distinct_rows
FROM project_documents p WHERE header_project_projectdocument__id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'supplier_profiles', header_supplier_supplierprofile__id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM supplier_profiles d WHERE d.header_supplier_supplierprofile__id = p.header_supplier_supplierprofile__id))
FROM supplier_profiles p WHERE header_supplier_supplierprofile__id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
UNION ALL
SELECT 'contract_details', header_contract_clmdetails__id, count(*),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_details d WHERE d.header_contract_clmdetails__id = p.header_contract_clmdetails__id))
FROM contract_details p WHERE header_contract_clmdetails__id IS NOT NULL GROUP BY 2 HAVING count(*) > 1
