-- Projects re-pointed to another supplier, contracts to another project, since the stored result.
SELECT DISTINCT 'project_documents' AS table_name, v.header_project_projectdocument__id AS key,
       v.header_project_projectdocument__supplier_id AS old_ref, p.header_project_projectdocument__supplier_id AS new_ref
FROM contract_view v JOIN project_documents p ON v.header_project_projectdocument__id = p.header_project_projectdocument__id
WHERE v.header_project_projectdocument__supplier_id IS DISTINCT FROM p.header_project_projectdocument__supplier_id
UNION
SELECT DISTINCT 'contract_details', v.header_contract_clmdetails__id, v.header_contract_clmdetails__project_id,
       c.header_contract_clmdetails__project_id
FROM contract_view v JOIN contract_details c ON v.header_contract_clmdetails__id = c.header_contract_clmdetails__id
WHERE v.header_contract_clmdetails__project_id IS DISTINCT FROM c.header_contract_clmdetails__project_id
