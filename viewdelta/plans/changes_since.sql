-- Contract log keys changed in [last refresh, 2025-11-30 00:00), repeats and odd keys kept.
WITH cutoff AS (
  SELECT max(until_ts) AS ts FROM refresh_runs WHERE workflow_name = 'contract_view' AND status = 'succeeded'
)
SELECT header_contract_clmdetails__id FROM contract_changes, cutoff
WHERE UpdateTimestamp >= cutoff.ts AND UpdateTimestamp < TIMESTAMP '2025-11-30 00:00:00'
