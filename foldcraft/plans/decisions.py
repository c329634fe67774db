"""From held-out scores to decisions: calibrated probabilities and tuned thresholds.

Scores of some models are no probabilities, such as the scaled margins of a support
vector machine, and 0.5 is a poor threshold where failures are rare.  Both jobs learn
from the scores that classifier runs have stored for rows they had not trained on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldcraft.functions.metrics import hard_label, metric_agg
from foldcraft.operators.calibration import best_thresholds, calibrate
from foldcraft.operators.ranking import join_on
from foldcraft.plans.heldout import CLASSIFIER_DATASET, scored_rows


def calibrate_heldout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrated failure probability of every held-out row of each classifier run."""
    rows = scored_rows(spark, data_dir, CLASSIFIER_DATASET)
    return calibrate(rows, ["run_id"]).select("run_id", "fold", "row_id", "y_proba", "calibrated")


def tune_threshold_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per classifier run and fold, F1 at a threshold chosen on the run's other folds.

    ``f1_default`` is F1 at 0.5.  A run's only fold has neither threshold nor ``f1``.
    """
    rows = scored_rows(spark, data_dir, CLASSIFIER_DATASET).where("y_proba is not null")
    keys = ["run_id", "fold"]
    rows = join_on(rows, best_thresholds(rows, ["run_id"]), keys, "left")
    rows = rows.withColumns({"_tuned": (F.col("y_proba") > F.col("threshold")).cast("double"),
                             "_default": hard_label(F.col("y_proba"))})
    tuned = F.when(F.max("threshold").isNotNull(), metric_agg("f1", pred="_tuned"))
    return rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.max("threshold").alias("threshold"), tuned.alias("f1"),
        metric_agg("f1", pred="_default").alias("f1_default"))


# Reference SQL (DuckDB dialect).

_LATEST_SQL = """
latest AS (SELECT DISTINCT run_id, fold, row_id, y_true, y_proba FROM heldout_scores h
           WHERE run_id IN (SELECT run_id FROM cv_runs WHERE dataset = 'sensor_train')
           AND written_at = (SELECT max(written_at) FROM heldout_scores g WHERE g.run_id = h.run_id
                             AND g.fold = h.fold AND g.row_id = h.row_id))"""

# The least-squares rising function is the largest, over starts at or before a score, of
# the smallest mean up to any end at or after it.
CALIBRATE_HELDOUT_SCORES_SQL = "WITH " + _LATEST_SQL + """,
c AS (SELECT *, row_number() OVER w AS i, sum(n) OVER w AS cn, sum(p) OVER w AS cp
      FROM (SELECT run_id, y_proba, count(*) AS n, count(*) FILTER (y_true = 1) AS p
            FROM latest WHERE y_proba IS NOT NULL GROUP BY ALL)
      WINDOW w AS (PARTITION BY run_id ORDER BY y_proba)),
m AS (SELECT a.run_id, b.y_proba, min((b.cp - a.cp + a.p) / (b.cn - a.cn + a.n))
             OVER (PARTITION BY a.run_id, a.i ORDER BY b.i DESC) AS lowest
      FROM c a JOIN c b ON a.run_id = b.run_id AND a.i <= b.i),
v AS (SELECT run_id, y_proba, max(lowest) AS calibrated FROM m GROUP BY ALL)
SELECT l.run_id, fold, row_id, l.y_proba, calibrated
FROM latest l LEFT JOIN v ON l.run_id = v.run_id AND l.y_proba = v.y_proba"""

TUNE_THRESHOLD_BY_FOLD_SQL = "WITH " + _LATEST_SQL + """,
s AS (SELECT * FROM latest WHERE y_proba IS NOT NULL),
f AS (SELECT run_id, fold, count(*) AS n, count(*) FILTER (y_true = 1) AS p FROM s GROUP BY ALL),
o AS (SELECT f.run_id, f.fold, s.y_proba, count(*) AS n, count(*) FILTER (s.y_true = 1) AS p
      FROM f JOIN s ON f.run_id = s.run_id AND f.fold <> s.fold GROUP BY ALL),
r AS (SELECT run_id, fold, y_proba, sum(p) OVER (PARTITION BY run_id, fold) AS truths,
             coalesce(sum(n) OVER w, 0) AS above, coalesce(sum(p) OVER w, 0) AS hits FROM o
      WINDOW w AS (PARTITION BY run_id, fold ORDER BY y_proba DESC
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
q AS (SELECT *, CASE WHEN above + truths = 0 THEN 0 ELSE 2 * hits / (above + truths) END AS f1 FROM r),
t AS (SELECT run_id, fold, y_proba AS threshold FROM q
      QUALIFY row_number() OVER (PARTITION BY run_id, fold ORDER BY f1 DESC, y_proba DESC) = 1),
d AS (SELECT s.*, threshold, y_proba > threshold AS tuned, y_proba > 0.5 AS plain
      FROM s LEFT JOIN t ON s.run_id = t.run_id AND s.fold = t.fold)
SELECT run_id, fold, count(*) AS n, max(threshold) AS threshold,
       CASE WHEN max(threshold) IS NOT NULL THEN coalesce(2 * count(*) FILTER (tuned AND y_true = 1)
            / nullif(count(*) FILTER (tuned) + count(*) FILTER (y_true = 1), 0), 0) END AS f1,
       coalesce(2 * count(*) FILTER (plain AND y_true = 1)
            / nullif(count(*) FILTER (plain) + count(*) FILTER (y_true = 1), 0), 0) AS f1_default
FROM d GROUP BY run_id, fold"""
