"""Jobs over stored held-out (out-of-fold) scores of cross-validation runs.

Scores are written by runs fold by fold; a fold run again after a stop writes
its rows again with a later ``written_at``.  Every job here first keeps the
latest row per (run_id, fold, row_id), then joins the (small) run settings to
learn each run's task and evaluation metric.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from foldcraft.functions.metrics import (HIGHER_IS_BETTER, METRICS, auc_by_group,
                                         invalid_log_count, metric_agg,
                                         metric_value_by_name)
from foldcraft.operators.dedupe import latest_scores
from foldcraft.operators.ranking import broadcast_if_small, prefix_sum_within
from foldcraft.sources.tables import read_table
from foldcraft.sources.store import write_snapshot

CLASSIFIER_DATASET = "sensor_train"
REGRESSOR_DATASET = "specimen_train"
GROUP = ["run_id", "fold"]


def run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run settings, broadcast when (as usual) the table is small."""
    runs = read_table(spark, data_dir, "cv_runs").select(
        "run_id", "model", "dataset", "target", "n_folds",
        F.col("fold").alias("run_fold"), F.col("eval_metric").alias("metric"), "version")
    return broadcast_if_small(runs)


def scored_rows(spark: SparkSession, data_dir: str, dataset: str | None = None) -> DataFrame:
    """Latest held-out rows joined with their run's settings.

    Runs are selected before the upsert: the upsert key contains run_id, so
    dropping whole runs first is equivalent and shrinks the aggregation.
    """
    runs = run_settings(spark, data_dir)
    if dataset is not None:
        runs = runs.where(F.col("dataset") == dataset)
    raw = read_table(spark, data_dir, "heldout_scores")
    wanted = raw.join(runs.select("run_id"), "run_id", "left_semi")
    return latest_scores(wanted).join(runs, "run_id", "inner")


def _single_metric(spark: SparkSession, data_dir: str, metric: str, dataset: str) -> DataFrame:
    rows = scored_rows(spark, data_dir, dataset)
    if metric == "auc":
        counts = rows.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
        return counts.join(auc_by_group(rows, GROUP), GROUP, "left").select(*GROUP, "n", "auc")
    aggs = [F.count(F.lit(1)).alias("n")]
    if metric == "rmsle":
        aggs.append(invalid_log_count().alias("n_invalid"))
    aggs.append(metric_agg(metric).alias(metric))
    return rows.groupBy(*GROUP).agg(*aggs)


def metric_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of held-out hard labels equal to the truth, per classifier run and fold."""
    return _single_metric(spark, data_dir, "accuracy", CLASSIFIER_DATASET)


def metric_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary precision (positive class 1) of hard labels per classifier run and fold."""
    return _single_metric(spark, data_dir, "precision", CLASSIFIER_DATASET)


def metric_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary recall (positive class 1) of hard labels per classifier run and fold."""
    return _single_metric(spark, data_dir, "recall", CLASSIFIER_DATASET)


def metric_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive-class F1 of hard labels per classifier run and fold."""
    return _single_metric(spark, data_dir, "f1", CLASSIFIER_DATASET)


def metric_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC of held-out scores per classifier run and fold, ties half."""
    return _single_metric(spark, data_dir, "auc", CLASSIFIER_DATASET)


def metric_logloss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped log loss of class-1 scores per classifier run and fold."""
    return _single_metric(spark, data_dir, "logloss", CLASSIFIER_DATASET)


def metric_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error per regressor run and fold."""
    return _single_metric(spark, data_dir, "rmse", REGRESSOR_DATASET)


def metric_rmsle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared log error (no root) per regressor run and fold, null when undefined."""
    return _single_metric(spark, data_dir, "rmsle", REGRESSOR_DATASET)


def fold_values(rows: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each group's value of its run's own metric: (by..., metric, n, value).

    All aggregate metrics are computed in one pass; the exact AUC pass only
    reads rows of runs whose metric is auc.
    """
    by = by or GROUP
    aggs = [F.count(F.lit(1)).alias("n")]
    aggs += [metric_agg(m).alias(m) for m in METRICS if m != "auc"]
    result = rows.groupBy(*by, "metric").agg(*aggs)
    auc = auc_by_group(rows.where(F.col("metric") == "auc"), by)
    result = result.join(auc, by, "left")
    return result.select(*by, "metric", "n", metric_value_by_name(F.col("metric")).alias("value"))


def evaluate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (run, fold): the run's own evaluation metric on its latest held-out rows."""
    rows = scored_rows(spark, data_dir)
    return fold_values(rows).select("run_id", "fold", "metric", "n", "value")


def oof_overall_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, metrics over all its held-out rows pooled across folds."""
    rows = scored_rows(spark, data_dir)
    is_clf = F.first(F.col("dataset") == CLASSIFIER_DATASET)
    base = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("fold").cast("int").alias("n_folds"),
        is_clf.alias("_clf"),
        metric_agg("logloss").alias("logloss"),
        metric_agg("accuracy").alias("accuracy"),
        metric_agg("rmse").alias("rmse"))
    auc = auc_by_group(rows.where(F.col("dataset") == CLASSIFIER_DATASET), ["run_id"])
    out = base.join(auc, "run_id", "left")
    clf = F.col("_clf")
    return out.select(
        "run_id", "n", "n_folds",
        F.when(clf, F.col("auc")).alias("auc"),
        F.when(clf, F.col("logloss")).alias("logloss"),
        F.when(clf, F.col("accuracy")).alias("accuracy"),
        F.when(~clf, F.col("rmse")).alias("rmse"))


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank runs per (dataset, metric) by the mean of their fold metric values."""
    rows = scored_rows(spark, data_dir)
    per_fold = fold_values(rows)
    runs = run_settings(spark, data_dir).select("run_id", "dataset", "model", "version")
    per_run = per_fold.groupBy("run_id", "metric").agg(
        F.when(F.count(F.when(F.col("value").isNull(), 1)) == 0, F.avg("value"))
        .alias("mean_value"))
    board = per_run.join(runs, "run_id", "inner")
    higher = F.col("metric").isin(sorted(HIGHER_IS_BETTER))
    key = F.when(higher, -F.col("mean_value")).otherwise(F.col("mean_value"))
    # One row per run: a small table, so this window is cheap.
    w = Window.partitionBy("dataset", "metric").orderBy(key.asc_nulls_last())
    return board.withColumn("rank", F.rank().over(w).cast("int")).select(
        "dataset", "metric", "run_id", "model", "version", "mean_value", "rank")


def fold_metric_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, how its evaluation metric varies over folds."""
    per_fold = fold_values(scored_rows(spark, data_dir))
    return per_fold.groupBy("run_id", "metric").agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("stddev"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))


def rmsle_invalid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest held-out rows of regressor runs where log1p is undefined (<= -1)."""
    rows = scored_rows(spark, data_dir, REGRESSOR_DATASET)
    return rows.where((F.col("y_true") <= -1) | (F.col("y_pred") <= -1)).select(
        "run_id", "fold", "row_id", "y_true", "y_pred")


def heldout_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run with stored scores: are all expected folds present, and how many rows
    did restarts supersede."""
    raw = read_table(spark, data_dir, "heldout_scores")
    runs = run_settings(spark, data_dir).select("run_id", "n_folds", "run_fold")
    per_fold = raw.groupBy("run_id", "fold").agg(
        F.count(F.lit(1)).alias("_raw"), F.countDistinct("row_id").alias("_rows"))
    joined = per_fold.join(runs, "run_id", "left")
    expected_fold = F.when(F.col("run_fold").isNotNull(), F.col("fold") == F.col("run_fold")) \
        .otherwise(F.col("fold").between(F.lit(0), F.col("n_folds") - 1))
    out = joined.groupBy("run_id").agg(
        F.first(F.when(F.col("run_fold").isNotNull(), F.lit(1)).otherwise(F.col("n_folds")),
                ignorenulls=False).cast("int").alias("folds_expected"),
        F.count(F.lit(1)).cast("int").alias("folds_present"),
        F.sum(F.when(F.coalesce(expected_fold, F.lit(False)), 0).otherwise(1)).alias("_bad"),
        F.sum("_raw").alias("raw_rows"),
        F.sum("_rows").alias("rows"))
    complete = (F.col("folds_present") == F.col("folds_expected")) & (F.col("_bad") == 0)
    return out.select(
        "run_id", "folds_expected", "folds_present",
        F.coalesce(complete, F.lit(False)).alias("complete"),
        F.col("raw_rows").cast("long"), F.col("rows").cast("long"),
        (F.col("raw_rows") - F.col("rows")).cast("long").alias("superseded"))


def merge_heldout_scores(spark: SparkSession, data_dir: str,
                         out_dir: str | None = None) -> DataFrame:
    """Upsert held-out scores into a merged table: one row per (run, fold, row).

    The merged table is written as a new snapshot; merging the same rows again
    gives the same table.
    """
    merged = latest_scores(read_table(spark, data_dir, "heldout_scores"))
    return write_snapshot(spark, merged, "merged_heldout_scores", out_dir,
                          keys=["run_id", "fold", "row_id"], version_col="written_at")


# Approximate, single-pass summaries ------------------------------------------------

AUC_BINS = 1 << 16
AUC_TOLERANCE = 0.005


def approx_auc_by_run(spark: SparkSession, data_dir: str, bins: int = AUC_BINS,
                      tolerance: float = AUC_TOLERANCE) -> DataFrame:
    """Pooled out-of-fold AUC per classifier run from a fixed score histogram.

    One pass builds (run, bin) counts of positives and negatives plus the
    bin's score range.  Pairs in different bins are ordered exactly; pairs in
    one bin count half, which is exact when the bin holds a single score.  The
    worst-case error is therefore bounded by half the share of pairs in bins
    that hold more than one score; runs whose bound exceeds ``tolerance`` are
    recomputed exactly.
    """
    scored = scored_rows(spark, data_dir, CLASSIFIER_DATASET)
    counted = scored.groupBy("run_id").agg(F.count("*").alias("n"))
    rows = scored.where(F.col("y_proba").isNotNull())
    binned = rows.withColumn(
        "_bin", F.least(F.floor(F.col("y_proba") * bins), F.lit(bins - 1)).cast("int"))
    hist = binned.groupBy("run_id", "_bin").agg(
        F.sum(F.when(F.col("y_true") == 1, 1).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("y_true") != 1, 1).otherwise(0)).alias("_neg"),
        (F.min("y_proba") < F.max("y_proba")).alias("_mixed"))
    ranked = prefix_sum_within(hist, "_bin", ["_neg"], within=["run_id"])
    pairs = F.col("_pos").cast("double") * (F.col("_neg_before") + F.col("_neg") / 2.0)
    mixed_pairs = F.when(F.col("_mixed"), F.col("_pos").cast("double") * F.col("_neg")) \
        .otherwise(0.0)
    per_run = ranked.groupBy("run_id").agg(
        F.sum(pairs).alias("_num"), F.sum(mixed_pairs).alias("_mixed_pairs"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    denom = F.col("_p").cast("double") * F.col("_n")
    per_run = per_run.select(
        "run_id",
        F.when(denom > 0, F.col("_num") / denom).alias("auc"),
        F.when(denom > 0, 0.5 * F.col("_mixed_pairs") / denom).otherwise(0.0).alias("_bound"))
    per_run = per_run.checkpoint()
    loose = [r["run_id"] for r in per_run.where(F.col("_bound") > tolerance)
             .select("run_id").collect()]
    # Rows without a score count, though they have no place in the ranking.
    result = counted.join(per_run.drop("_bound"), "run_id", "left")
    if loose:
        exact = auc_by_group(rows.where(F.col("run_id").isin(loose)), ["run_id"],
                             out="_exact")
        result = result.join(exact, "run_id", "left").select(
            "run_id", "n", F.coalesce(F.col("_exact"), F.col("auc")).alias("auc"))
    return result


def score_quantiles_by_run(spark: SparkSession, data_dir: str,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of each run's held-out scores.

    ``percentile_approx`` with accuracy A has a rank error of at most n / A.
    """
    rows = scored_rows(spark, data_dir)
    score = F.when(F.col("dataset") == CLASSIFIER_DATASET, F.col("y_proba")) \
        .otherwise(F.col("y_pred"))
    q = rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(score, [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return q.select("run_id", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"))


def approx_distinct_rows_by_run(spark: SparkSession, data_dir: str,
                                rsd: float = 0.01) -> DataFrame:
    """Stored rows per run and a HyperLogLog++ estimate of distinct (fold, row_id)."""
    raw = read_table(spark, data_dir, "heldout_scores")
    return raw.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.approx_count_distinct(F.struct("fold", "row_id"), rsd).cast("long")
        .alias("distinct_rows"))


# Reference SQL (DuckDB dialect) stating what the jobs above return, over views
# named like the tables.  Tests compare the jobs with these.

LATEST_SCORES_SQL = """
latest AS (
  SELECT run_id, fold, row_id, y_true, y_pred, y_proba, written_at FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, fold, row_id
                                 ORDER BY written_at DESC) AS rn
    FROM heldout_scores) WHERE rn = 1),
scored AS (
  SELECT l.*, r.dataset, r.eval_metric AS metric
  FROM latest l JOIN cv_runs r USING (run_id))"""

_AUC_PARTS_SQL = """
aucc AS (
  SELECT {by}, y_proba AS s,
         sum(CASE WHEN y_true = 1 THEN 1 ELSE 0 END) AS pos,
         sum(CASE WHEN y_true <> 1 THEN 1 ELSE 0 END) AS neg
  FROM {src} WHERE y_proba IS NOT NULL GROUP BY {by}, y_proba),
aucr AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY {by} ORDER BY s
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM aucc),
auc AS (
  SELECT {by}, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(pos * (nb + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS auc
  FROM aucr GROUP BY {by})"""

_METRIC_EXPRS_SQL = {
    "accuracy": "avg(CASE WHEN y_pred = y_true THEN 1.0 ELSE 0.0 END)",
    "precision": "CASE WHEN sum(CASE WHEN y_pred = 1 THEN 1 ELSE 0 END) = 0 THEN 0.0 ELSE "
                 "sum(CASE WHEN y_pred = 1 AND y_true = 1 THEN 1 ELSE 0 END)::DOUBLE / "
                 "sum(CASE WHEN y_pred = 1 AND y_true IN (0, 1) THEN 1 ELSE 0 END) END",
    "recall": "CASE WHEN sum(CASE WHEN y_true = 1 AND y_pred IN (0, 1) THEN 1 ELSE 0 END) = 0 "
              "THEN 0.0 ELSE sum(CASE WHEN y_pred = 1 AND y_true = 1 THEN 1 ELSE 0 END)::DOUBLE"
              " / sum(CASE WHEN y_true = 1 AND y_pred IN (0, 1) THEN 1 ELSE 0 END) END",
    "f1": "CASE WHEN sum(CASE WHEN (y_pred = 1 AND y_true IN (0, 1)) OR (y_true = 1 AND "
          "y_pred = 0) THEN 1 ELSE 0 END) + sum(CASE WHEN y_pred = 1 AND y_true = 1 THEN 1 "
          "ELSE 0 END) = 0 THEN 0.0 ELSE 2.0 * sum(CASE WHEN y_pred = 1 AND y_true = 1 THEN 1 "
          "ELSE 0 END) / (sum(CASE WHEN y_pred = 1 AND y_true = 1 THEN 1 ELSE 0 END) + sum("
          "CASE WHEN (y_pred = 1 AND y_true IN (0, 1)) OR (y_true = 1 AND y_pred = 0) THEN 1 "
          "ELSE 0 END)) END",
    "logloss": "avg(-(y_true * ln(least(greatest(y_proba, 2.220446049250313e-16), "
               "1 - 2.220446049250313e-16)) + (1 - y_true) * ln(1 - least(greatest(y_proba, "
               "2.220446049250313e-16), 1 - 2.220446049250313e-16))))",
    "rmse": "sqrt(avg((y_true - y_pred) * (y_true - y_pred)))",
    "rmsle": "CASE WHEN sum(CASE WHEN y_true <= -1 OR y_pred <= -1 THEN 1 ELSE 0 END) = 0 "
             "THEN avg(power(ln(1 + greatest(y_true, -0.999999)) - ln(1 + greatest(y_pred, "
             "-0.999999)), 2)) END",
}


def _metric_sql(metric: str, dataset: str) -> str:
    src = f"(SELECT * FROM scored WHERE dataset = '{dataset}')"
    if metric == "auc":
        return ("WITH " + LATEST_SCORES_SQL + ",\n" + _AUC_PARTS_SQL.format(by="run_id, fold",
                                                                        src=src) +
                f"\nSELECT run_id, fold, count(*) AS n, auc.auc FROM {src} g "
                "LEFT JOIN auc USING (run_id, fold) GROUP BY run_id, fold, auc.auc")
    extra = ("sum(CASE WHEN y_true <= -1 OR y_pred <= -1 THEN 1 ELSE 0 END) AS n_invalid, "
             if metric == "rmsle" else "")
    return ("WITH " + LATEST_SCORES_SQL +
            f"\nSELECT run_id, fold, count(*) AS n, {extra}"
            f"{_METRIC_EXPRS_SQL[metric]} AS {metric} FROM {src} g GROUP BY run_id, fold")


METRIC_ACCURACY_SQL = _metric_sql("accuracy", CLASSIFIER_DATASET)
METRIC_PRECISION_SQL = _metric_sql("precision", CLASSIFIER_DATASET)
METRIC_RECALL_SQL = _metric_sql("recall", CLASSIFIER_DATASET)
METRIC_F1_SQL = _metric_sql("f1", CLASSIFIER_DATASET)
METRIC_AUC_SQL = _metric_sql("auc", CLASSIFIER_DATASET)
METRIC_LOGLOSS_SQL = _metric_sql("logloss", CLASSIFIER_DATASET)
METRIC_RMSE_SQL = _metric_sql("rmse", REGRESSOR_DATASET)
METRIC_RMSLE_SQL = _metric_sql("rmsle", REGRESSOR_DATASET)

_FOLD_VALUES_SQL = ("WITH " + LATEST_SCORES_SQL + ",\n" +
                    _AUC_PARTS_SQL.format(by="run_id, fold", src="scored") + """,
agg AS (
  SELECT run_id, fold, metric, count(*) AS n, """ + ",\n         ".join(
                        f"{e} AS m_{m}" for m, e in _METRIC_EXPRS_SQL.items()) + """
  FROM scored GROUP BY run_id, fold, metric),
fv AS (
  SELECT a.run_id, a.fold, a.metric, a.n, CASE a.metric """ + " ".join(
                        f"WHEN '{m}' THEN m_{m}" for m in _METRIC_EXPRS_SQL) +
                    """ WHEN 'auc' THEN auc.auc END AS value
  FROM agg a LEFT JOIN auc USING (run_id, fold))""")

EVALUATE_RUNS_SQL = _FOLD_VALUES_SQL + "\nSELECT run_id, fold, metric, n, value FROM fv"

FOLD_METRIC_SPREAD_SQL = _FOLD_VALUES_SQL + """
SELECT run_id, metric, count(*)::INT AS n_folds, avg(value) AS mean,
       stddev_pop(value) AS stddev, min(value) AS min, max(value) AS max
FROM fv GROUP BY run_id, metric"""

CV_LEADERBOARD_SQL = _FOLD_VALUES_SQL + """,
pr AS (
  SELECT run_id, metric, CASE WHEN count(*) = count(value) THEN avg(value) END AS mean_value
  FROM fv GROUP BY run_id, metric),
b AS (SELECT r.dataset, pr.metric, pr.run_id, r.model, r.version, pr.mean_value,
             CASE WHEN pr.metric IN ('accuracy','precision','recall','f1','auc')
                  THEN -pr.mean_value ELSE pr.mean_value END AS k
      FROM pr JOIN cv_runs r USING (run_id))
SELECT dataset, metric, run_id, model, version, mean_value,
       (rank() OVER (PARTITION BY dataset, metric ORDER BY k ASC NULLS LAST))::INT AS rank
FROM b"""

OOF_OVERALL_METRICS_SQL = ("WITH " + LATEST_SCORES_SQL + ",\n" +
                           _AUC_PARTS_SQL.format(
                               by="run_id",
                               src="(SELECT * FROM scored WHERE dataset = 'sensor_train')") + """
SELECT s.run_id, count(*) AS n, count(DISTINCT fold)::INT AS n_folds,
       CASE WHEN any_value(dataset) = 'sensor_train' THEN any_value(auc.auc) END AS auc,
       CASE WHEN any_value(dataset) = 'sensor_train' THEN """ + _METRIC_EXPRS_SQL["logloss"] + """
            END AS logloss,
       CASE WHEN any_value(dataset) = 'sensor_train' THEN """ + _METRIC_EXPRS_SQL["accuracy"] + """
            END AS accuracy,
       CASE WHEN any_value(dataset) <> 'sensor_train' THEN """ + _METRIC_EXPRS_SQL["rmse"] + """
            END AS rmse
FROM scored s LEFT JOIN auc USING (run_id) GROUP BY s.run_id""")

RMSLE_INVALID_ROWS_SQL = "WITH " + LATEST_SCORES_SQL + """
SELECT run_id, fold, row_id, y_true, y_pred FROM scored
WHERE dataset = 'specimen_train' AND (y_true <= -1 OR y_pred <= -1)"""

HELDOUT_COVERAGE_CHECK_SQL = """
WITH pf AS (
  SELECT run_id, fold, count(*) AS raw, count(DISTINCT row_id) AS rws
  FROM heldout_scores GROUP BY run_id, fold),
j AS (SELECT pf.*, r.n_folds, r.fold AS run_fold FROM pf LEFT JOIN cv_runs r USING (run_id))
SELECT run_id,
       any_value(CASE WHEN run_fold IS NOT NULL THEN 1 ELSE n_folds END)::INT AS folds_expected,
       count(*)::INT AS folds_present,
       coalesce(count(*) = any_value(CASE WHEN run_fold IS NOT NULL THEN 1 ELSE n_folds END)
         AND sum(CASE WHEN coalesce(CASE WHEN run_fold IS NOT NULL THEN fold = run_fold
                 ELSE fold BETWEEN 0 AND n_folds - 1 END, false) THEN 0 ELSE 1 END) = 0,
         false) AS complete,
       sum(raw)::BIGINT AS raw_rows, sum(rws)::BIGINT AS rows,
       (sum(raw) - sum(rws))::BIGINT AS superseded
FROM j GROUP BY run_id"""

MERGE_HELDOUT_SCORES_SQL = "WITH " + LATEST_SCORES_SQL + """
SELECT run_id, fold, row_id, y_true, y_pred, y_proba, written_at FROM latest"""
