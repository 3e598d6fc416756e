-- Supplier changes propagated through the parent-child self join.
WITH RECURSIVE cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
), seed(key) AS (
  SELECT header_supplier_supplierprofile__id FROM supplier_changes, cutoff
  WHERE UpdateTimestamp >= cutoff.ts AND header_supplier_supplierprofile__id IS NOT NULL
), link(a, b) AS (
  SELECT c.header_supplier_supplierprofile__id, p.header_supplier_supplierprofile__id
  FROM supplier_profiles c JOIN supplier_profiles p
    ON c.header_supplier_supplierprofile__parent_id = p.header_supplier_supplierprofile__id
  WHERE c.header_supplier_supplierprofile__id IS NOT NULL
), edge AS (SELECT a, b FROM link UNION SELECT b, a FROM link),
reach(key) AS (SELECT key FROM seed UNION SELECT e.b FROM reach r JOIN edge e ON r.key = e.a)
SELECT key AS header_supplier_supplierprofile__id FROM reach
