import numpy as np
import pandas as pd
import pytest

from strata.ml.boosted_classifier import BoostedClassifier, Encoder, Setting, fit, ranking_score, searched
from strata.session import run_dir
from strata.sources.tables import read_table


@pytest.fixture(scope="module")
def rows():
    draw = np.random.default_rng(3)
    size = draw.normal(size=600)
    size[::50] = np.nan
    kind = draw.choice(["a", "b", "c", None], 600)
    label = ((np.nan_to_num(size) > 0.3) ^ (kind == "b")).astype(int)
    return pd.DataFrame({"size": size, "kind": kind, "label": label})


def encoded(rows):
    encoder = Encoder.fitted(rows, ["size"], ["kind"])
    return encoder, encoder.cells(rows), rows["label"].to_numpy()


def test_trees_learn_numbers_and_levels(rows):
    encoder, cells, labels = encoded(rows)
    model = fit(encoder, cells[:400], labels[:400], Setting(max_depth=3))
    assert ranking_score(model.margins(cells[400:]), labels[400:]) > 0.97


def test_first_split_has_the_largest_gain(rows, monkeypatch):
    monkeypatch.setattr("strata.ml.boosted_classifier.ROW_SHARE", 1.1)
    monkeypatch.setattr("strata.ml.boosted_classifier.COLUMN_SHARE", 1.0)
    encoder, cells, labels = encoded(rows)
    model = fit(encoder, cells, labels, Setting(max_depth=1, learning_rate=1.0, reg_lambda=2.0), rounds=1)
    gradient = 0.5 - labels

    def value(part):
        return gradient[part].sum() ** 2 / (0.25 * part.sum() + 2.0)

    sides = [rows["size"].to_numpy() > edge for edge in encoder.edges["size"]] + [(rows["kind"] == k).to_numpy() for k in "abc"]
    best = max(sides, key=lambda right: value(right) + value(~right))
    expected = np.where(best, -gradient[best].sum() / (0.25 * best.sum() + 2.0), -gradient[~best].sum() / (0.25 * (~best).sum() + 2.0))
    assert np.allclose(model.margins(cells), expected)


def test_gamma_stops_growth_and_weight_favours_the_positive_class(rows):
    encoder, cells, labels = encoded(rows)
    assert set(sum(fit(encoder, cells, labels, Setting(gamma=1e6), rounds=3).splits, [])) == {-1}
    plain, heavy = (fit(encoder, cells, labels, Setting(scale_pos_weight=w), rounds=10).margins(cells).mean() for w in (1.0, 5.0))
    assert heavy > plain


def test_ranking_score_counts_pairs():
    assert ranking_score(np.array([1.0, 2.0, 2.0, 3.0]), np.array([0, 0, 1, 1])) == 3.5 / 4
    assert ranking_score(np.array([1.0, 2.0]), np.array([1, 1])) is None


def test_saved_model_scores_alike(spark, rows):
    encoder, cells, labels = encoded(rows)
    model = fit(encoder, cells, labels, Setting(), rounds=5)
    path = run_dir(spark, "boosted_classifier_test") + "/model"
    model.save(spark, path)
    scored = BoostedClassifier.load(spark, path).scored(spark.createDataFrame(rows.assign(row=range(len(rows))))).toPandas()
    found = scored.sort_values("row")["probability"].to_numpy()
    assert np.allclose(found, 1 / (1 + np.exp(-model.margins(cells))))


def test_search_scores_every_setting_and_skips_one_class_folds(spark, rows):
    encoder, cells, labels = encoded(rows)
    grid = [Setting(learning_rate=rate) for rate in (0.01, 0.1)]
    folds = np.arange(len(rows)) % 3
    scores = {r["learning_rate"]: r["mean_auc"] for r in searched(spark, grid, encoder, cells, labels, folds, 10).collect()}
    assert set(scores) == {0.01, 0.1} and all(0.5 < s <= 1 for s in scores.values())
    same = searched(spark, grid, encoder, cells, np.zeros(len(rows), int), folds, 10).collect()
    assert [r["mean_auc"] for r in same] == [None, None]
