WITH versions AS (
    SELECT coalesce(args.registered_model, model_type) AS model_name, registry_stage, registry_version, run_id,
        count(*) OVER (PARTITION BY model_name, registry_stage) AS n_in_stage,
        rank() OVER (PARTITION BY model_name ORDER BY registry_version DESC) - 1 AS n_newer
    FROM training_runs WHERE registry_version IS NOT NULL
)
SELECT * FROM versions
WHERE registry_stage IN ('Staging', 'Production')
QUALIFY row_number() OVER (PARTITION BY model_name, registry_stage ORDER BY registry_version DESC, run_id) = 1
