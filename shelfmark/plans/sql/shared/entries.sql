raw_entries AS (
    SELECT run_id, generate_subscripts(history, 1)::INT AS entry_no, unnest(history) AS entry FROM training_runs
),
entries AS (
    SELECT run_id, entry_no, entry.epoch AS epoch,
        if(isnan(entry.loss), NULL, entry.loss) AS loss,
        if(isnan(entry.accuracy), NULL, entry.accuracy) AS accuracy,
        if(isnan(entry.val_loss), NULL, entry.val_loss) AS val_loss,
        if(isnan(entry.val_accuracy), NULL, entry.val_accuracy) AS val_accuracy,
        max(if(isnan(entry.val_accuracy), NULL, entry.val_accuracy)) OVER (
            PARTITION BY run_id ORDER BY entry_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best_before
    FROM raw_entries
)
