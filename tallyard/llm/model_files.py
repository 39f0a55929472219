"""Save and load fitted models so that later corpora can be scored with the same model.

Models are stored as JSON containing only data. Unlike unpickling, loading executes no code from
the file.
"""

from __future__ import annotations

import json
import zlib
from base64 import b64decode, b64encode
from dataclasses import fields
from io import BytesIO

import numpy as np
from pyspark.sql import SparkSession

from tallyard.llm.kernels.crf import ChainModel
from tallyard.llm.kernels.window_classifier import (
    NetworkSettings,
    Vocabulary,
    WindowClassifier,
)
from tallyard.llm.personal_data import Tagger
from tallyard.llm.quality import RuleEnsemble
from tallyard.sources.folders import Folder

Model = RuleEnsemble | Tagger | WindowClassifier

_SERIALIZABLE_CLASSES = (
    RuleEnsemble,
    Tagger,
    ChainModel,
    WindowClassifier,
    NetworkSettings,
    Vocabulary,
)
_CLASSES_BY_NAME = {cls.__name__: cls for cls in _SERIALIZABLE_CLASSES}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Atomically write the model to a new file on any file system that Spark supports."""
    folder, name = _split_path(spark, path)
    folder.publish_text(name, json.dumps(model, default=_described))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a saved model, which gives identical results. Raise ``ValueError`` for other files."""
    folder, name = _split_path(spark, path)
    model = _restored(json.loads(folder.read_text(name)))
    if not isinstance(model, Model):
        raise ValueError(f"{path} holds no saved model.")
    return model


def _split_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    folder, separator, name = path.rpartition("/")
    return Folder(spark, folder or separator or "."), name


def _described(value: object) -> object:
    if isinstance(value, np.generic):
        return value.item()
    if isinstance(value, np.ndarray):
        np.save(buffer := BytesIO(), value, allow_pickle=False)
        return {"array": b64encode(zlib.compress(buffer.getvalue())).decode()}
    field_values = {field.name: getattr(value, field.name) for field in fields(value)}
    return {"class": type(value).__name__, "fields": field_values}


def _restored(value: object) -> object:
    match value:
        case {"array": str(encoded)}:
            return np.load(
                BytesIO(zlib.decompress(b64decode(encoded))), allow_pickle=False
            )
        case {"class": str(name), "fields": dict(field_values)} if (
            name in _CLASSES_BY_NAME
        ):
            return _CLASSES_BY_NAME[name](**_restored(field_values))
        case dict():
            return {key: _restored(item) for key, item in value.items()}
        case list():
            return tuple(map(_restored, value))
    return value
