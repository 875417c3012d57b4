WITH texts AS (
    SELECT run_id, model_type AS type,
        coalesce(args.batch_size, 96)::VARCHAR AS batch_size,
        coalesce(args.train_patience, 10)::VARCHAR AS train_patience,
        coalesce(args.epochs, 100)::VARCHAR AS epochs,
        coalesce(args.set_staging, false)::VARCHAR AS set_staging,
        coalesce(args.registered_model, model_type) AS registered_model
    FROM training_runs
),
numbers AS (
    SELECT run_id, nb_train::DOUBLE AS nb_train, nb_test::DOUBLE AS nb_test,
        history[-1].loss AS loss, history[-1].accuracy AS accuracy,
        history[-1].val_loss AS val_loss, history[-1].val_accuracy AS val_accuracy
    FROM training_runs
)
SELECT run_id, if(entry_name = 'type', 'tag', 'param') AS kind, entry_name, text_value, NULL::DOUBLE AS number_value
FROM texts UNPIVOT (text_value FOR entry_name IN (COLUMNS(* EXCLUDE run_id)))
UNION ALL
SELECT run_id, 'metric', entry_name, NULL, number_value
FROM numbers UNPIVOT (number_value FOR entry_name IN (COLUMNS(* EXCLUDE run_id)))
WHERE NOT isnan(number_value)
