-- Each workflow document parsed into its nested actions and steps; unknown fields are dropped and
-- unparseable bodies give null.
SELECT doc_id, json_valid(body) AS parse_ok,
  CASE WHEN json_valid(body) THEN json_transform(body, '{"AdditionalAttributes": [{"Action": "VARCHAR",
    "TargetName": "VARCHAR", "Steps": [{"LeftTable": "VARCHAR", "LeftColumnName": ["VARCHAR"],
    "RightTable": "VARCHAR", "RightColumnName": ["VARCHAR"], "JoinType": "VARCHAR"}]}]}').AdditionalAttributes
  END AS attributes
FROM workflow_documents
