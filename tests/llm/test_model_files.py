"""Round-trip tests for model serialization. All models and files here are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from tallyard.llm.kernels.crf import ChainModel
from tallyard.llm.model_files import load_model, save_model
from tallyard.llm.personal_data import Tagger
from tallyard.llm.quality import RuleEnsemble


def test_rules_round_trip_exactly_and_are_never_overwritten(spark, tmp_path):
    tree_path = (np.int64(2), np.True_, np.float64(0.1) * 3), (0, False, 1e-300)
    rules = RuleEnsemble(-1 / 3, ((2 / 7, tree_path),))
    model_path = f"{tmp_path}/models/rules.json"
    save_model(spark, rules, model_path)
    with pytest.raises(FileExistsError):
        save_model(spark, RuleEnsemble(0.0), model_path)
    assert load_model(spark, model_path) == rules


def test_round_trip_preserves_array_values_shapes_and_dtypes(spark, tmp_path):
    rng = np.random.default_rng(0)
    model_path = f"file://{tmp_path}/tagger.json"
    chain = ChainModel(rng.random((50, 3), np.float32), rng.random((3, 3)).T)
    save_model(spark, Tagger(("straße",), chain), model_path)
    loaded = load_model(spark, model_path)
    assert loaded.kinds == ("straße",)
    np.testing.assert_array_equal(loaded.chain.weights, chain.weights, strict=True)
    np.testing.assert_array_equal(
        loaded.chain.transitions, chain.transitions, strict=True
    )


@pytest.mark.parametrize(
    "text", ["", "[1]", '{"class": "Folder", "fields": {"path": "/"}}']
)
def test_rejects_invalid_model_files(spark, tmp_path, text):
    (tmp_path / "other.json").write_text(text)
    with pytest.raises(ValueError):
        load_model(spark, f"{tmp_path}/other.json")
