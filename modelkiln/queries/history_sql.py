"""DuckDB SQL for training log analysis.

Early stopping and reduce-on-plateau scheduling are replayed epoch by epoch with recursive CTEs.
"""

EPOCH_METRICS = """
SELECT run_id, epoch,
    count(*) FILTER (phase = 'train') AS train_batches,
    avg(loss) FILTER (phase = 'train') AS train_loss,
    100 * sum(correct) FILTER (phase = 'train')
        / nullif(sum(total) FILTER (phase = 'train'), 0) AS train_accuracy,
    count(*) FILTER (phase = 'val') AS val_batches,
    avg(loss) FILTER (phase = 'val') AS val_loss,
    100 * sum(correct) FILTER (phase = 'val')
        / nullif(sum(total) FILTER (phase = 'val'), 0) AS val_accuracy
FROM (SELECT DISTINCT * FROM batch_history WHERE phase IN ('train', 'val'))
GROUP BY run_id, epoch"""

BATCH_PROGRESS = """
SELECT run_id, epoch, batch, count(*) OVER so_far AS n_batches,
    avg(loss) OVER so_far AS running_loss,
    100 * sum(correct) OVER so_far / nullif(sum(total) OVER so_far, 0) AS running_accuracy
FROM (SELECT DISTINCT * FROM batch_history WHERE phase = 'train')
WINDOW so_far AS (PARTITION BY run_id, epoch ORDER BY batch)
QUALIFY (batch + 1) % 5 = 0"""

_VALIDATED = f"""epochs AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY epoch) AS i,
        count(*) OVER (PARTITION BY run_id) AS n
    FROM ({EPOCH_METRICS}) WHERE val_batches > 0
)"""

EARLY_STOPPING = f"""
WITH RECURSIVE {_VALIDATED},
replay(run_id, i, n, epoch, waiting, best) AS (
    SELECT DISTINCT run_id, 0::BIGINT, n, NULL::INT, 0,
        NULL::STRUCT(epoch INT, loss DOUBLE, accuracy DOUBLE)
    FROM epochs
    UNION ALL
    SELECT run_id, i, n, epoch, if(improves, 0, waiting + 1),
        if(improves, {{'epoch': epoch, 'loss': val_loss, 'accuracy': val_accuracy}}, best)
    FROM (
        SELECT e.*, waiting, best, isfinite(val_loss)
            AND (best IS NULL OR round(val_loss, 9) < round(best.loss, 9)) AS improves
        FROM replay r JOIN epochs e ON e.run_id = r.run_id AND e.i = r.i + 1 WHERE waiting < 8
    )
)
SELECT DISTINCT ON (run_id) run_id, if(waiting = 8, epoch, NULL) AS stop_epoch,
    n - i AS epochs_saved, best.epoch AS best_epoch, best.loss AS best_val_loss,
    best.accuracy AS best_val_accuracy
FROM replay ORDER BY i DESC"""

PLATEAU_LEARNING_RATES = f"""
WITH RECURSIVE {_VALIDATED},
replay(run_id, i, epoch, val_loss, best, bad, cuts, reduced) AS (
    SELECT DISTINCT run_id, 0::BIGINT, 0, 0::DOUBLE, 'inf'::DOUBLE, 0, 0, false FROM epochs
    UNION ALL
    SELECT run_id, i, epoch, val_loss, if(improves, val_loss, best),
        if(improves OR bad = 5, 0, bad + 1), cuts + cut::INT, cut
    FROM (
        SELECT e.*, best, bad, cuts, e.val_loss < best * 0.9999 AS improves,
            NOT improves AND bad = 5 AND cuts < 5 AS cut
        FROM replay r JOIN epochs e ON e.run_id = r.run_id AND e.i = r.i + 1
    )
)
SELECT run_id, epoch, val_loss, bad AS bad_epochs, 0.001 * pow(0.1, cuts) AS learning_rate, reduced
FROM replay WHERE i > 0"""
