-- Per workflow: last successful run, where the next run resumes, and runs abandoned since.
WITH ok AS (
  SELECT workflow_name, run_id, until_ts, started_at,
         row_number() OVER (PARTITION BY workflow_name ORDER BY until_ts DESC, run_id DESC) AS r
  FROM refresh_runs WHERE status = 'succeeded'
), last AS (SELECT * FROM ok WHERE r = 1), names AS (SELECT DISTINCT workflow_name FROM refresh_runs)
SELECT n.workflow_name, l.run_id AS last_success_run_id, l.until_ts AS resume_since,
  (SELECT count(*) FROM refresh_runs x WHERE x.workflow_name = n.workflow_name AND x.status <> 'succeeded'
     AND (l.started_at IS NULL OR x.started_at > l.started_at)) AS abandoned_runs
FROM names n LEFT JOIN last l USING (workflow_name)
