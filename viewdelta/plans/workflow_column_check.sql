-- For valid documents: does every column a join step names exist in the table it names?
-- A derived target has the columns of every table it was made from, transitively.
WITH RECURSIVE d AS (
  SELECT doc_id, CAST(body AS JSON) AS j FROM workflow_documents WHERE json_valid(body)
), a AS (
  SELECT doc_id, r.i AS action_pos, json_extract(j, '$.AdditionalAttributes[' || r.i || ']') AS act
  FROM d, LATERAL range(CAST(coalesce(json_array_length(j, '$.AdditionalAttributes'), 0) AS BIGINT)) r(i)
), s AS (
  SELECT doc_id, action_pos, r.k AS step_pos, json_extract_string(act, '$.TargetName') AS target_name,
         json_extract(act, '$.Steps[' || r.k || ']') AS st
  FROM a, LATERAL range(CAST(coalesce(json_array_length(act, '$.Steps'), 0) AS BIGINT)) r(k)
  WHERE json_extract_string(act, '$.Action') = 'Join'
), steps AS (
SELECT doc_id, CAST(action_pos AS INTEGER) AS action_pos, CAST(step_pos AS INTEGER) AS step_pos, target_name,
       json_extract_string(st, '$.LeftTable') AS left_table,
       CAST(json_extract(st, '$.LeftColumnName') AS VARCHAR[]) AS left_columns,
       json_extract_string(st, '$.RightTable') AS right_table,
       CAST(json_extract(st, '$.RightColumnName') AS VARCHAR[]) AS right_columns,
       json_extract_string(st, '$.JoinType') AS join_type
FROM s
), ordered AS (
  SELECT *, list(target_name) OVER (PARTITION BY doc_id ORDER BY action_pos, step_pos
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS made_before
  FROM steps
), flags AS (
  SELECT doc_id, count(*) AS n,
    bool_or(coalesce(len(left_columns), 0) <> coalesce(len(right_columns), 0)) AS unequal,
    bool_or(coalesce(len(left_columns), 0) = 0 OR coalesce(len(right_columns), 0) = 0) AS empty,
    bool_or((left_table NOT IN ('project_documents', 'supplier_profiles', 'contract_details', 'object_codes')
             AND NOT coalesce(list_contains(made_before, left_table), false))
         OR (right_table NOT IN ('project_documents', 'supplier_profiles', 'contract_details', 'object_codes')
             AND NOT coalesce(list_contains(made_before, right_table), false))) AS unknown
  FROM ordered GROUP BY doc_id
), status AS (
  SELECT w.doc_id, w.workflow_name, w.version, json_valid(w.body) AS ok, f.n, f.unequal, f.empty, f.unknown
  FROM workflow_documents w LEFT JOIN flags f USING (doc_id)
), reasoned AS (
  SELECT *, CASE WHEN NOT ok THEN 'unparseable' WHEN coalesce(n, 0) = 0 THEN 'no_join_steps'
                 WHEN unequal THEN 'unequal_columns' WHEN empty THEN 'empty_columns'
                 WHEN unknown THEN 'unknown_table' END AS reason
  FROM status
), ingest AS (
SELECT doc_id, workflow_name, version, CASE WHEN reason IS NULL THEN 'valid' ELSE 'invalid' END AS status, reason,
       CASE WHEN ok THEN CAST(coalesce(n, 0) AS INTEGER) END AS n_steps,
       version = max(version) OVER (PARTITION BY workflow_name) AS latest
FROM reasoned
), valid_steps AS (
  SELECT s.* FROM steps s JOIN ingest i USING (doc_id) WHERE i.status = 'valid'
), made(doc_id, target, base, action_pos, step_pos) AS (
  SELECT doc_id, target_name, t.tbl, action_pos, step_pos
  FROM valid_steps, LATERAL (VALUES (left_table), (right_table)) t(tbl)
  UNION
  SELECT m.doc_id, m.target, m2.base, m.action_pos, m.step_pos
  FROM made m JOIN made m2 ON m.doc_id = m2.doc_id AND m.base = m2.target
   AND (m2.action_pos, m2.step_pos) < (m.action_pos, m.step_pos)
), columns_of AS (
  SELECT table_name, column_name FROM information_schema.columns
  WHERE table_name IN ('project_documents', 'supplier_profiles', 'contract_details', 'object_codes')
), named AS (
  SELECT doc_id, action_pos, step_pos, 'left' AS side, CAST(r.p AS INTEGER) AS pair_pos, left_table AS table_name,
         left_columns[r.p + 1] AS column_name
  FROM valid_steps, LATERAL range(CAST(len(left_columns) AS BIGINT)) r(p)
  UNION ALL
  SELECT doc_id, action_pos, step_pos, 'right', CAST(r.p AS INTEGER), right_table, right_columns[r.p + 1]
  FROM valid_steps, LATERAL range(CAST(len(right_columns) AS BIGINT)) r(p)
)
SELECT n.doc_id, n.action_pos, n.step_pos, n.side, n.pair_pos, n.table_name, n.column_name,
  EXISTS (SELECT 1 FROM columns_of c WHERE c.table_name = n.table_name AND c.column_name = n.column_name)
  OR EXISTS (SELECT 1 FROM made m JOIN columns_of c ON c.table_name = m.base
             WHERE m.doc_id = n.doc_id AND m.target = n.table_name AND c.column_name = n.column_name) AS found
FROM named n
