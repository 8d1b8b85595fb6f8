"""Stored models: publishing, adding documents, and the model that a stream keeps."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from conceptlens.plans.model import LsaModel
from conceptlens.streaming import comments

DOCS = "doc_id long, label string, terms array<string>"
# Made-up training lines.
TEXTS = [("sara", "api marah api"), ("sara", "marah benci"), ("normal", "kopi pagi"), ("normal", "pagi api kopi")]


@pytest.fixture(scope="module")
def fitted(spark):
    return LsaModel.fit(spark.createDataFrame([(i, label, text.split()) for i, (label, text) in enumerate(TEXTS)], DOCS), k=3)


def vectors(model):
    return {r.doc_id: (r.label, np.round(r.vec, 9).tolist()) for r in model.doc_vectors.collect()}


def test_positions_of_a_saved_model_are_stored_once(spark, tmp_path):
    docs = spark.createDataFrame([(i, label, text.split()) for i, (label, text) in enumerate(TEXTS)], DOCS)
    model = LsaModel.fit(docs, k=2)
    assert not (model.documents.storageLevel.useMemory or model.documents.storageLevel.useDisk)
    model.save(str(tmp_path / "model"))
    files = model.doc_vectors.inputFiles()
    assert files and all(str(tmp_path / "model" / "doc_vectors") in f for f in files)
    assert vectors(model) == vectors(LsaModel.load(spark, str(tmp_path / "model"))) == vectors(LsaModel.fit(docs, k=2))


def test_stream_keeps_its_model(spark, fitted, tmp_path):
    first = comments.lasting_model(spark, str(tmp_path / "model"), lambda: fitted)
    turned = fitted.with_documents(fitted.doc_vectors.withColumn("label", F.lit("sara")))
    again = comments.lasting_model(spark, str(tmp_path / "model"), lambda: turned)
    assert vectors(again) == vectors(first) == vectors(fitted)
