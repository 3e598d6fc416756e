-- project_documents narrowed to its key and supplier link; every row kept.
SELECT header_project_projectdocument__id, header_project_projectdocument__supplier_id FROM project_documents
