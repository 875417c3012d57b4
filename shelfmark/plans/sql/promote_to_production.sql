WITH versions AS (
    SELECT run_id, coalesce(args.registered_model, model_type) AS model_name, registry_version,
        registry_stage AS old_stage
    FROM training_runs WHERE registry_version IS NOT NULL
),
candidates AS (
    SELECT * FROM versions WHERE old_stage = 'Staging'
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY registry_version DESC, run_id) = 1
),
promoted AS (
    SELECT * FROM candidates WHERE NOT EXISTS (
        SELECT 1 FROM versions
        WHERE versions.model_name = candidates.model_name AND versions.old_stage = 'Production'
            AND versions.registry_version >= candidates.registry_version)
),
moved AS (
    SELECT *, CASE WHEN run_id IN (SELECT run_id FROM promoted) THEN 'Production'
        WHEN old_stage = 'Production' AND model_name IN (SELECT model_name FROM promoted) THEN 'Archived'
        ELSE old_stage END AS new_stage
    FROM versions
)
SELECT *, new_stage IS NOT DISTINCT FROM 'Production'
    AND row_number() OVER (PARTITION BY model_name, new_stage ORDER BY registry_version DESC, run_id) = 1 AS is_served
FROM moved
