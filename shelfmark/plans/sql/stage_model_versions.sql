WITH runs AS (SELECT *, coalesce(args.registered_model, model_type) AS model_name FROM training_runs),
pending AS (
    SELECT run_id, model_name, row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS turn,
        count(*) OVER (PARTITION BY model_name) AS n_turns
    FROM runs
    WHERE run_status = 'FINISHED' AND args.set_staging AND registry_version IS NULL
)
SELECT run_id, model_name, registry_version,
    if(registry_stage = 'Staging' AND model_name IN (SELECT model_name FROM pending), 'Archived',
        registry_stage) AS registry_stage,
    false AS is_new
FROM runs WHERE registry_version IS NOT NULL
UNION ALL
SELECT run_id, model_name,
    turn + (SELECT coalesce(max(registry_version), 0) FROM runs WHERE runs.model_name = pending.model_name),
    if(turn = n_turns, 'Staging', 'Archived'), true
FROM pending
