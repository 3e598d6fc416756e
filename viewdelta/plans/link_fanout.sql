-- Rows meeting on each join value of each contract_view link.
WITH ps AS (
  SELECT coalesce(l.v, r.v) AS join_value, coalesce(l.n, 0) AS n_left, coalesce(r.n, 0) AS n_right FROM
    (SELECT header_project_projectdocument__supplier_id AS v, count(*) AS n FROM project_documents WHERE header_project_projectdocument__supplier_id IS NOT NULL GROUP BY 1) l
    FULL JOIN (SELECT header_supplier_supplierprofile__id AS v, count(*) AS n FROM supplier_profiles WHERE header_supplier_supplierprofile__id IS NOT NULL GROUP BY 1) r ON l.v = r.v
), pc AS (
  SELECT coalesce(l.v, r.v) AS join_value, coalesce(l.n, 0) AS n_left, coalesce(r.n, 0) AS n_right FROM
    (SELECT header_project_projectdocument__id AS v, count(*) AS n FROM project_documents WHERE header_project_projectdocument__id IS NOT NULL GROUP BY 1) l
    FULL JOIN (SELECT header_contract_clmdetails__project_id AS v, count(*) AS n FROM contract_details WHERE header_contract_clmdetails__project_id IS NOT NULL GROUP BY 1) r ON l.v = r.v
)
SELECT 'project_supplier' AS link, join_value, n_left, n_right, n_left * n_right AS n_pairs FROM ps
UNION ALL
SELECT 'contract_view', join_value, n_left, n_right, n_left * n_right FROM pc
