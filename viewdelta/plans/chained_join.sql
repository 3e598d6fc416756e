-- One propagation round over the contract_view joins, links in order.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), sp AS (
  SELECT DISTINCT header_project_projectdocument__id AS key FROM project_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_project_projectdocument__id IS NOT NULL
), ss AS (
  SELECT DISTINCT header_supplier_supplierprofile__id AS key FROM supplier_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_supplier_supplierprofile__id IS NOT NULL
), sc AS (
  SELECT DISTINCT header_contract_clmdetails__id AS key FROM contract_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_contract_clmdetails__id IS NOT NULL
), kpp AS (
  SELECT header_project_projectdocument__id AS pid, header_project_projectdocument__supplier_id AS psup FROM project_documents
), kps AS (
  SELECT header_supplier_supplierprofile__id AS sid FROM supplier_profiles
), kpc AS (
  SELECT header_contract_clmdetails__id AS cid, header_contract_clmdetails__project_id AS cproj FROM contract_details
), ap AS (
  SELECT sp.key AS pid, kpp.psup FROM sp LEFT JOIN kpp ON kpp.pid = sp.key
), as_ AS (
  SELECT ss.key AS sid FROM ss LEFT JOIN kps ON kps.sid = ss.key
), ac AS (
  SELECT sc.key AS cid, kpc.cproj FROM sc LEFT JOIN kpc ON kpc.cid = sc.key
), m1 AS (
  SELECT ap.pid, ap.psup, kps.sid FROM ap LEFT JOIN kps ON ap.psup = kps.sid
  UNION ALL
  SELECT kpp.pid, kpp.psup, as_.sid FROM as_ LEFT JOIN kpp ON as_.sid = kpp.psup
), ps AS (
  SELECT kpp.pid, kpp.psup, kps.sid FROM kpp LEFT JOIN kps ON kpp.psup = kps.sid
)
SELECT m1.pid AS header_project_projectdocument__id, m1.psup AS header_project_projectdocument__supplier_id,
       m1.sid AS header_supplier_supplierprofile__id, kpc.cid AS header_contract_clmdetails__id,
       kpc.cproj AS header_contract_clmdetails__project_id
FROM m1 LEFT JOIN kpc ON m1.pid = kpc.cproj
UNION ALL
SELECT ps.pid, ps.psup, ps.sid, ac.cid, ac.cproj FROM ac LEFT JOIN ps ON ac.cproj = ps.pid
