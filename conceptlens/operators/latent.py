"""Truncated SVD of the tf-idf matrix and the concept-space embeddings.

The decomposition asks MLlib's ``RowMatrix.computeSVD`` for the singular values
S and the right singular vectors V only. For a large vocabulary MLlib runs
ARPACK with one distributed pass over A per iteration (a tree aggregate of
``A^T A v``), so the documents are never collected. Only vocabulary-sized data
(V is M x k, bounded by the vocabulary cap) reaches the driver.

U is never materialised by MLlib: document positions are ``U S = A V``, for each
document the sum of its words' rows of V times their idf. Each task adds up its own
documents, so none of them moves.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import DenseVector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word vectors are added up in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Singular values below this fraction of the largest are treated as zero.
RELATIVE_SIGMA_FLOOR = 1e-6
# Vector lengths below this are treated as zero (no direction).
ZERO_NORM = 1e-12


def tfidf_vectors(docs: DataFrame, vocab_terms: list[str], idf: list[float]) -> DataFrame:
    """One sparse ``mllib`` vector per document (tf times idf), computed in the JVM.

    The vocabulary order fixes the column ids; the vectors stay sparse.
    """
    cv = CountVectorizerModel.from_vocabulary(vocab_terms, inputCol="terms", outputCol="tf_vec")
    scale = ElementwiseProduct(scalingVec=DenseVector(idf), inputCol="tf_vec", outputCol="vec")
    vecs = scale.transform(cv.transform(docs.select("terms"))).select("vec")
    return MLUtils.convertVectorColumnsFromML(vecs, "vec")


def fix_signs(v: np.ndarray) -> np.ndarray:
    """Flip each column so its largest-magnitude entry is positive (first index on ties)."""
    v = v.copy()
    for c in range(v.shape[1]):
        i = int(np.argmax(np.abs(v[:, c])))
        if v[i, c] < 0:
            v[:, c] = -v[:, c]
    return v


def truncated_svd(vectors: DataFrame, k: int, n_rows: int, n_cols: int) -> tuple[np.ndarray, np.ndarray]:
    """Leading singular values and signed right singular vectors of A.

    ``vectors`` holds one ``mllib`` vector per row of A and should be persisted
    (ARPACK passes over it once per iteration). ``k`` is clamped to
    ``min(n_rows, n_cols)``; values below ``RELATIVE_SIGMA_FLOOR`` times the
    largest are dropped, so the returned rank may be smaller than ``k``.
    """
    k_eff = min(k, n_rows, n_cols)
    if k_eff <= 0:
        return np.zeros(0), np.zeros((n_cols, 0))
    svd = RowMatrix(vectors, numRows=n_rows, numCols=n_cols).computeSVD(k_eff, computeU=False, rCond=1e-9)
    s = np.asarray(svd.s.toArray(), dtype=float)
    v = np.asarray(svd.V.toArray(), dtype=float).reshape(n_cols, -1)
    order = np.argsort(-s, kind="stable")
    s, v = s[order], v[:, order]
    if s.size:
        keep = s >= RELATIVE_SIGMA_FLOOR * s[0]
        s, v = s[keep], v[:, keep]
    return s, fix_signs(v)


def term_vector_frame(
    spark: SparkSession, term_ids: np.ndarray, terms: list[str], v: np.ndarray
) -> DataFrame:
    """``(term_id, term, vec)`` from the driver-side V (vocabulary-sized)."""
    pdf = pd.DataFrame(
        {"term_id": term_ids.astype("int32"), "term": terms, "vec": [row.tolist() for row in np.asarray(v)]}
    )
    schema = T.StructType(
        [
            T.StructField("term_id", T.IntegerType()),
            T.StructField("term", T.StringType()),
            T.StructField("vec", T.ArrayType(T.DoubleType())),
        ]
    )
    return spark.createDataFrame(pdf, schema=schema)


def unrolled_weighted_sum(weight: str, vec: str, k: int) -> F.Column:
    """``array(sum(w * vec[0]), ..., sum(w * vec[k-1]))`` as k plain aggregates."""
    return F.array(*[F.sum(F.col(weight) * F.col(vec)[c]) for c in range(k)])


def _adder(terms: pa.Array, vectors: np.ndarray):
    def run(batches):
        for batch in batches:
            *keys, words = batch.columns
            place = pc.index_in(words.flatten(), value_set=terms, skip_nulls=True)
            row = np.repeat(np.arange(len(words)), pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False))
            known = place.is_valid().to_numpy(zero_copy_only=False)
            place = place.drop_null().to_numpy()
            rows, starts = np.unique(row[known], return_index=True)
            sums = np.zeros((len(rows), vectors.shape[1]))
            for c in range(vectors.shape[1] if len(rows) else 0):
                sums[:, c] = np.add.reduceat(vectors[place, c], starts)
            has = np.bincount(rows, minlength=len(words))
            ends = np.append(0, np.cumsum(has)) * vectors.shape[1]
            sums = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(sums.ravel()), mask=pa.array(has == 0))
            yield pa.RecordBatch.from_arrays([*keys, sums], [*batch.schema.names[:-1], "qvec"])

    return run


def added_vectors(docs: DataFrame, words_col: str, terms: pa.Array, vectors: np.ndarray) -> DataFrame:
    """``qvec``, the sum of the vectors of a row's words, instead of ``words_col``; null without a known word.

    ``terms`` and their ``vectors`` are sent to all tasks, so no row moves.
    """
    docs = docs.select(*[c for c in docs.columns if c != words_col], words_col)
    schema = T.StructType(docs.schema.fields[:-1]).add("qvec", T.ArrayType(T.DoubleType()))
    return docs.mapInArrow(_adder(terms, vectors), schema)


def zeros(k: int) -> F.Column:
    return F.array_repeat(F.lit(0.0), k).cast("array<double>")


def doc_embeddings(docs: DataFrame, terms: pa.Array, vectors: np.ndarray) -> DataFrame:
    """``(doc_id, label, vec)`` with vec = A V = U S; documents without a known term get zeros.

    ``vectors``: what one occurrence of each of the ``terms`` adds, its idf times its row of V.
    """
    k = vectors.shape[1]
    if not k:
        return docs.select("doc_id", "label", zeros(0).alias("vec"))
    found = added_vectors(docs.select("doc_id", "label", "terms"), "terms", terms, vectors)
    return found.select("doc_id", "label", F.coalesce("qvec", zeros(k)).alias("vec"))


def scale_by(vec: str, sigma: list[float]) -> F.Column:
    """Element-wise product of an array column with the singular values."""
    return F.array(*[F.col(vec)[c] * F.lit(float(s)) for c, s in enumerate(sigma)])


def unscale_by(vec: str, sigma: list[float]) -> F.Column:
    """Element-wise quotient of an array column by the singular values."""
    return F.array(*[F.col(vec)[c] / F.lit(float(s)) for c, s in enumerate(sigma)])


def vector_norm(vec: F.Column | str) -> F.Column:
    v = F.col(vec) if isinstance(vec, str) else vec
    return F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x * x))


def normalized(vec: str) -> F.Column:
    """The unit vector in the direction of ``vec``; null when its length is below ZERO_NORM."""
    norm = vector_norm(vec)
    return F.when(norm >= F.lit(ZERO_NORM), F.transform(F.col(vec), lambda x: x / norm))
