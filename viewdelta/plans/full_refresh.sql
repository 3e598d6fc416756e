-- contract_view recomputed over all current rows (a bag).
SELECT p.header_project_projectdocument__id, p.header_project_projectdocument__name,
       p.header_project_projectdocument__supplier_id, p.header_project_projectdocument__status,
       s.header_supplier_supplierprofile__id, s.header_supplier_supplierprofile__name, s.header_supplier_supplierprofile__country,
       c.header_contract_clmdetails__id, c.header_contract_clmdetails__project_id, c.header_contract_clmdetails__supplier_id,
       c.header_contract_clmdetails__value, c.header_contract_clmdetails__status
FROM project_documents p
LEFT JOIN supplier_profiles s ON p.header_project_projectdocument__supplier_id = s.header_supplier_supplierprofile__id
LEFT JOIN contract_details c ON p.header_project_projectdocument__id = c.header_contract_clmdetails__project_id
