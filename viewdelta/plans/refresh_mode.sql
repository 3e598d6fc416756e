-- Incremental or full refresh, by the share of rows the closure touches (threshold 0.5).
WITH RECURSIVE cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), seed(table_name, key) AS (
  SELECT 'project_documents', header_project_projectdocument__id FROM project_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_project_projectdocument__id IS NOT NULL
  UNION
  SELECT 'supplier_profiles', header_supplier_supplierprofile__id FROM supplier_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_supplier_supplierprofile__id IS NOT NULL
  UNION
  SELECT 'contract_details', header_contract_clmdetails__id FROM contract_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_contract_clmdetails__id IS NOT NULL
), link(t1, k1, t2, k2) AS (
  SELECT 'project_documents', p.header_project_projectdocument__id,
         'supplier_profiles', s.header_supplier_supplierprofile__id
  FROM project_documents p JOIN supplier_profiles s
    ON p.header_project_projectdocument__supplier_id = s.header_supplier_supplierprofile__id
  UNION
  SELECT 'project_documents', p.header_project_projectdocument__id,
         'contract_details', c.header_contract_clmdetails__id
  FROM project_documents p JOIN contract_details c
    ON p.header_project_projectdocument__id = c.header_contract_clmdetails__project_id
), edge AS (
  SELECT t1, k1, t2, k2 FROM link UNION SELECT t2, k2, t1, k1 FROM link
), reach(table_name, key) AS (
  SELECT table_name, key FROM seed
  UNION
  SELECT e.t2, e.k2 FROM reach r JOIN edge e ON r.table_name = e.t1 AND r.key = e.k1
), rows AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS key FROM project_documents
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id FROM supplier_profiles
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id FROM contract_details
), stats AS (
  SELECT n.table_name,
    (SELECT count(*) FROM seed s WHERE s.table_name = n.table_name) AS seed_keys,
    (SELECT count(*) FROM reach r WHERE r.table_name = n.table_name) AS impacted_keys,
    (SELECT count(*) FROM rows x WHERE x.table_name = n.table_name
       AND EXISTS (SELECT 1 FROM reach r WHERE r.table_name = x.table_name AND r.key = x.key)) AS impacted_rows,
    (SELECT count(*) FROM rows x WHERE x.table_name = n.table_name) AS total_rows
  FROM (VALUES ('project_documents'), ('supplier_profiles'), ('contract_details')) n(table_name)
), tot AS (SELECT sum(impacted_rows) AS impacted_rows, sum(total_rows) AS total_rows FROM stats)
SELECT CAST(impacted_rows AS BIGINT) AS impacted_rows, CAST(total_rows AS BIGINT) AS total_rows,
       impacted_rows / total_rows AS impacted_share, 0.5 AS threshold,
       CASE WHEN impacted_rows / total_rows > 0.5 THEN 'full' ELSE 'incremental' END AS mode FROM tot
