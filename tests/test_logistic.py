"""Tests for the Newton logistic regression solver used on large inputs, compared with MLlib."""

import numpy
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from cartcast.models import learners, logistic
from cartcast.models.learners import Logistic
from cartcast.models.reorder_model import ReorderModel
from tests.test_boosting import FEATURES, make_synthetic_pairs, score_pairs


def forbid_mllib_fit(monkeypatch):
    monkeypatch.setattr(
        LogisticRegression, "fit", lambda *_: pytest.fail("rows were cached")
    )


def test_large_input_is_fitted_on_all_rows_without_caching(spark, monkeypatch):
    forbid_mllib_fit(monkeypatch)
    pairs_df = make_synthetic_pairs(spark, 1_000_000)
    scored_df = ReorderModel.fit(Logistic(), pairs_df, FEATURES).score(pairs_df)
    expected, actual = scored_df.agg(
        F.sum("label"), F.sum("reorder_probability")
    ).first()
    assert actual == pytest.approx(expected, abs=0.01)


def test_newton_solver_converges_to_mllib_solution(spark, monkeypatch, tmp_path):
    edge_case_cols = {
        "copy": F.col("smooth") * 1e6 + 1e7,
        "rare": F.expr("int(user_id = 77)"),
    }
    pairs_df = make_synthetic_pairs(spark, 8_000).withColumns(edge_case_cols)
    features = [*FEATURES, *edge_case_cols]
    expected = ReorderModel.fit(
        Logistic(penalty=30.0, tolerance=1e-13), pairs_df, features
    )
    forbid_mllib_fit(monkeypatch)
    monkeypatch.setattr(learners, "MIN_ROWS_FOR_NEWTON", 0)
    monkeypatch.setattr(logistic, "ROWS_FOR_START", 200)
    ReorderModel.fit(Logistic(penalty=30.0), pairs_df, features).save(
        spark, str(tmp_path)
    )
    actual = ReorderModel.load(spark, str(tmp_path))

    numpy.testing.assert_allclose(
        score_pairs(actual, pairs_df), score_pairs(expected, pairs_df), atol=1e-6
    )
    assert actual.classifier.coefficients[features.index("constant")] == 0
    with pytest.raises(PySparkException, match="null or NaN"):
        score_pairs(actual, pairs_df.withColumn("steps", F.nullif("steps", F.lit(2))))


def test_single_class_input_predicts_that_class(spark, monkeypatch):
    monkeypatch.setattr(learners, "MIN_ROWS_FOR_NEWTON", 0)
    pairs_df = make_synthetic_pairs(spark, 100).withColumn("label", F.lit(0))
    assert (
        score_pairs(ReorderModel.fit(Logistic(), pairs_df, FEATURES), pairs_df) == 0
    ).all()
