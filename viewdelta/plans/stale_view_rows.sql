-- Rows where the incremental refresh and a full recompute disagree, with the change-log defect
-- that explains each: late change, key variant, null timestamp, or unlogged.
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
  UNION
  SELECT 'project_documents', header_project_projectdocument__id, 'supplier_profiles', header_supplier_supplierprofile__id
  FROM contract_view WHERE header_project_projectdocument__id IS NOT NULL AND header_supplier_supplierprofile__id IS NOT NULL
  UNION
  SELECT 'project_documents', header_project_projectdocument__id, 'contract_details', header_contract_clmdetails__id
  FROM contract_view WHERE header_project_projectdocument__id IS NOT NULL AND header_contract_clmdetails__id IS NOT NULL
  UNION
  SELECT 'supplier_profiles', header_supplier_supplierprofile__id, 'contract_details', header_contract_clmdetails__id
  FROM contract_view WHERE header_supplier_supplierprofile__id IS NOT NULL AND header_contract_clmdetails__id IS NOT NULL
), edge AS (
  SELECT t1, k1, t2, k2 FROM link UNION SELECT t2, k2, t1, k1 FROM link
), reach(table_name, key) AS (
  SELECT table_name, key FROM seed
  UNION
  SELECT e.t2, e.k2 FROM reach r JOIN edge e ON r.table_name = e.t1 AND r.key = e.k1
), fresh AS (
  SELECT p.header_project_projectdocument__id, p.header_project_projectdocument__name,
         p.header_project_projectdocument__supplier_id, p.header_project_projectdocument__status,
         s.header_supplier_supplierprofile__id, s.header_supplier_supplierprofile__name, s.header_supplier_supplierprofile__country,
         c.header_contract_clmdetails__id, c.header_contract_clmdetails__project_id, c.header_contract_clmdetails__supplier_id,
         c.header_contract_clmdetails__value, c.header_contract_clmdetails__status
  FROM project_documents p
  LEFT JOIN supplier_profiles s ON p.header_project_projectdocument__supplier_id = s.header_supplier_supplierprofile__id
  LEFT JOIN contract_details c ON p.header_project_projectdocument__id = c.header_contract_clmdetails__project_id
), refreshed AS (
  SELECT header_project_projectdocument__id, header_project_projectdocument__name,
  header_project_projectdocument__supplier_id, header_project_projectdocument__status,
  header_supplier_supplierprofile__id, header_supplier_supplierprofile__name, header_supplier_supplierprofile__country,
  header_contract_clmdetails__id, header_contract_clmdetails__project_id, header_contract_clmdetails__supplier_id,
  header_contract_clmdetails__value, header_contract_clmdetails__status FROM contract_view v WHERE NOT (EXISTS (SELECT 1 FROM reach r WHERE r.table_name = 'project_documents' AND r.key = v.header_project_projectdocument__id)
    OR EXISTS (SELECT 1 FROM reach r WHERE r.table_name = 'supplier_profiles' AND r.key = v.header_supplier_supplierprofile__id)
    OR EXISTS (SELECT 1 FROM reach r WHERE r.table_name = 'contract_details' AND r.key = v.header_contract_clmdetails__id))
  UNION ALL
  SELECT * FROM fresh f WHERE (EXISTS (SELECT 1 FROM reach r WHERE r.table_name = 'project_documents' AND r.key = f.header_project_projectdocument__id)
    OR EXISTS (SELECT 1 FROM reach r WHERE r.table_name = 'supplier_profiles' AND r.key = f.header_supplier_supplierprofile__id)
    OR EXISTS (SELECT 1 FROM reach r WHERE r.table_name = 'contract_details' AND r.key = f.header_contract_clmdetails__id))
), tagged AS (
  SELECT *, 1 AS a, 0 AS b FROM refreshed UNION ALL SELECT *, 0, 1 FROM fresh
), diff AS (
SELECT header_project_projectdocument__id, header_project_projectdocument__name,
  header_project_projectdocument__supplier_id, header_project_projectdocument__status,
  header_supplier_supplierprofile__id, header_supplier_supplierprofile__name, header_supplier_supplierprofile__country,
  header_contract_clmdetails__id, header_contract_clmdetails__project_id, header_contract_clmdetails__supplier_id,
  header_contract_clmdetails__value, header_contract_clmdetails__status, sum(a) AS n_refreshed, sum(b) AS n_full
FROM tagged GROUP BY ALL HAVING sum(a) <> sum(b)
), logs AS (
  SELECT 'project_documents' AS table_name, header_project_projectdocument__id AS raw, UpdateTimestamp, load_ts FROM project_changes
  UNION ALL SELECT 'supplier_profiles', header_supplier_supplierprofile__id, UpdateTimestamp, load_ts FROM supplier_changes
  UNION ALL SELECT 'contract_details', header_contract_clmdetails__id, UpdateTimestamp, load_ts FROM contract_changes
), causes AS (
  SELECT table_name, lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AS key,
    min(CASE WHEN UpdateTimestamp < cutoff.ts AND load_ts >= cutoff.ts THEN 1
             WHEN raw <> lower(regexp_replace(raw, '^\s+|\s+$', '', 'g')) AND UpdateTimestamp >= cutoff.ts THEN 2
             WHEN UpdateTimestamp IS NULL AND load_ts >= cutoff.ts THEN 3 END) AS cause
  FROM logs, cutoff WHERE raw IS NOT NULL GROUP BY 1, 2
), labelled AS (
  SELECT d.*, list_min([cp.cause, cs.cause, cc.cause]) AS cause FROM diff d
  LEFT JOIN causes cp ON cp.table_name = 'project_documents' AND cp.key = d.header_project_projectdocument__id
  LEFT JOIN causes cs ON cs.table_name = 'supplier_profiles' AND cs.key = d.header_supplier_supplierprofile__id
  LEFT JOIN causes cc ON cc.table_name = 'contract_details' AND cc.key = d.header_contract_clmdetails__id
)
SELECT header_project_projectdocument__id, header_project_projectdocument__name,
  header_project_projectdocument__supplier_id, header_project_projectdocument__status,
  header_supplier_supplierprofile__id, header_supplier_supplierprofile__name, header_supplier_supplierprofile__country,
  header_contract_clmdetails__id, header_contract_clmdetails__project_id, header_contract_clmdetails__supplier_id,
  header_contract_clmdetails__value, header_contract_clmdetails__status,
  CASE WHEN n_refreshed > n_full THEN 'refreshed' ELSE 'full' END AS side,
  CAST(abs(n_refreshed - n_full) AS BIGINT) AS n,
  CASE cause WHEN 1 THEN 'late_change' WHEN 2 THEN 'key_variant' WHEN 3 THEN 'null_timestamp' ELSE 'unlogged' END AS reason
FROM labelled
