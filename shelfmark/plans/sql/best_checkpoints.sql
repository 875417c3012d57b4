WITH ${entries},
last_saved AS (
    SELECT entries.*, count(*) OVER (PARTITION BY run_id) AS n_saved
    FROM entries JOIN training_runs USING (run_id)
    WHERE val_accuracy IS NOT NULL
        AND coalesce(val_accuracy > greatest(best_before, if(isnan(initial_val_accuracy), NULL, initial_val_accuracy)),
            true)
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY run_id)
)
SELECT run_id, coalesce(n_saved, 0)::INT AS n_saved, entry_no AS best_entry, epoch AS best_epoch, val_accuracy, val_loss
FROM training_runs LEFT JOIN last_saved USING (run_id)
