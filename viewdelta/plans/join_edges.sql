-- Column lineage of join steps with equal, non-empty column lists: each pair in both directions.
WITH d AS (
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
), pairs AS (
  SELECT doc_id, action_pos, step_pos, left_table, right_table, CAST(r.p AS INTEGER) AS pair_pos,
         left_columns[r.p + 1] AS l, right_columns[r.p + 1] AS r
  FROM steps, LATERAL range(CAST(len(left_columns) AS BIGINT)) r(p)
  WHERE len(left_columns) = len(right_columns) AND len(left_columns) > 0
)
SELECT doc_id, action_pos, step_pos, pair_pos, 'forward' AS direction, left_table AS from_table, l AS from_column,
       right_table AS to_table, r AS to_column FROM pairs
UNION ALL
SELECT doc_id, action_pos, step_pos, pair_pos, 'backward', right_table, r, left_table, l FROM pairs
