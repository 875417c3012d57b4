WITH ${entries},
runs AS (
    SELECT run_id, greatest(coalesce(args.train_patience, 10), 1) AS patience,
        coalesce(len(history), 0)::INT AS n_entries
    FROM training_runs
),
waits AS (
    SELECT *, entry_no - max(if(val_accuracy IS NOT NULL AND coalesce(val_accuracy > best_before, true), entry_no, 0))
        OVER (PARTITION BY run_id ORDER BY entry_no) AS waited
    FROM entries
),
stops AS (
    SELECT run_id, entry_no AS stop_entry, epoch AS stop_epoch
    FROM waits JOIN runs USING (run_id)
    WHERE waited = patience
    QUALIFY entry_no = min(entry_no) OVER (PARTITION BY run_id)
)
SELECT *, coalesce(n_entries - stop_entry, 0) AS n_spared FROM runs LEFT JOIN stops USING (run_id)
