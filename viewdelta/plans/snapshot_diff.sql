-- Contracts in the stored result versus the contract table.
WITH o AS (
  SELECT DISTINCT header_contract_clmdetails__id AS id, header_contract_clmdetails__project_id AS a,
         header_contract_clmdetails__supplier_id AS b, header_contract_clmdetails__value AS c, header_contract_clmdetails__status AS d
  FROM contract_view WHERE header_contract_clmdetails__id IS NOT NULL
), n AS (
  SELECT DISTINCT header_contract_clmdetails__id AS id, header_contract_clmdetails__project_id AS a,
         header_contract_clmdetails__supplier_id AS b, header_contract_clmdetails__value AS c, header_contract_clmdetails__status AS d
  FROM contract_details WHERE header_contract_clmdetails__id IS NOT NULL
), og AS (SELECT id, count(*) AS k, min(a) a, min(b) b, min(c) c, min(d) d FROM o GROUP BY id),
   ng AS (SELECT id, count(*) AS k, min(a) a, min(b) b, min(c) c, min(d) d FROM n GROUP BY id)
SELECT coalesce(og.id, ng.id) AS header_contract_clmdetails__id,
  CASE WHEN ng.id IS NULL THEN 'delete' WHEN og.id IS NULL THEN 'insert'
       WHEN og.k > 1 OR ng.k > 1 THEN 'conflict'
       WHEN og.a IS DISTINCT FROM ng.a OR og.b IS DISTINCT FROM ng.b OR og.c IS DISTINCT FROM ng.c
            OR og.d IS DISTINCT FROM ng.d THEN 'update' ELSE 'unchanged' END AS change
FROM og FULL JOIN ng ON og.id = ng.id
