"""Physical plans: no Python in linear scoring, pruned scans, partitioned windows."""

import contextlib
import io

from foldcraft.operators.folds import kfold_contiguous
from foldcraft.plans import heldout, stored_models
from foldcraft.sources.tables import read_table


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_linear_scoring_stays_in_the_jvm(spark, sf_dir):
    text = plan_text(stored_models.score_logistic_folds(spark, sf_dir))
    assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert "MapInPandas" not in text and "Exchange" not in text


def test_fold_assignment_moves_no_rows(spark, sf_dir):
    table = read_table(spark, sf_dir, "specimen_train").dropDuplicates(["id"]).checkpoint()
    text = plan_text(kfold_contiguous(table, 5))
    assert "Window" not in text and "Sort" not in text
    assert "Exchange" not in text.replace("BroadcastExchange", "")


def test_metric_scan_is_pruned_and_filtered(spark, sf_dir):
    text = plan_text(heldout.metric_rmse(spark, sf_dir))
    assert "y_proba" not in text.split("ReadSchema:")[1].split("\n")[0]
    assert "EqualTo(dataset,specimen_train)" in text
    assert "SortAggregate" not in text
