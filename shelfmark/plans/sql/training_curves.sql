WITH ${entries}
SELECT * EXCLUDE (best_before), count(val_accuracy) OVER (PARTITION BY run_id) AS n_validated,
    greatest(best_before, val_accuracy) AS best_so_far
FROM entries
