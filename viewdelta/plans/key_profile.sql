-- Per module table: rows, distinct keys (null as one value), null keys, repeated keys, exact copies.
WITH t AS (
  SELECT 'project_documents' AS table_name, count(*) AS row_count,
    count(DISTINCT header_project_projectdocument__id) + max(CASE WHEN header_project_projectdocument__id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
    count(*) FILTER (WHERE header_project_projectdocument__id IS NULL) AS null_keys,
    (SELECT count(*) FROM (SELECT header_project_projectdocument__id FROM project_documents WHERE header_project_projectdocument__id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS repeated_keys,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM project_documents)) AS exact_repeats
  FROM project_documents
  UNION ALL
  SELECT 'supplier_profiles', count(*),
    count(DISTINCT header_supplier_supplierprofile__id) + max(CASE WHEN header_supplier_supplierprofile__id IS NULL THEN 1 ELSE 0 END),
    count(*) FILTER (WHERE header_supplier_supplierprofile__id IS NULL),
    (SELECT count(*) FROM (SELECT header_supplier_supplierprofile__id FROM supplier_profiles WHERE header_supplier_supplierprofile__id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM supplier_profiles))
  FROM supplier_profiles
  UNION ALL
  SELECT 'contract_details', count(*),
    count(DISTINCT header_contract_clmdetails__id) + max(CASE WHEN header_contract_clmdetails__id IS NULL THEN 1 ELSE 0 END),
    count(*) FILTER (WHERE header_contract_clmdetails__id IS NULL),
    (SELECT count(*) FROM (SELECT header_contract_clmdetails__id FROM contract_details WHERE header_contract_clmdetails__id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)),
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM contract_details))
  FROM contract_details
)
SELECT * FROM t
