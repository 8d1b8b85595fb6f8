"""Approximate decomposition for corpora and vocabularies too large for the exact path.

Block Krylov iteration on A^T A (Musco and Musco, "Randomized block Krylov methods for stronger and
faster approximate singular value decomposition", NeurIPS 2015). A block is a table with a few numbers
for each term, and stays one: products with A^T A are joins and sums over the long-form weights, and
a block is made orthonormal by its columns' inner products. These small matrices, of a few columns on
each side, are all that the driver sees.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conceptlens.operators import latent
from conceptlens.session import bounded_broadcast, cut_lineage, keep

# The matrix functions run in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Inner products below this share of the largest are rounding, not a direction of their own.
NO_DIRECTION = 1e-12


def gram_times(weights: DataFrame, block: DataFrame, width: int) -> DataFrame:
    """A^T A X as ``(term_id, z)`` for a block X of ``(term_id, x)``."""
    x = bounded_broadcast(block.select("term_id", "x"))
    y = weights.join(x, "term_id").groupBy("doc_id").agg(latent.unrolled_weighted_sum("weight", "x", width).alias("y"))
    by_doc = weights.select("doc_id", "term_id", "weight").join(y, "doc_id")
    return by_doc.groupBy("term_id").agg(latent.unrolled_weighted_sum("weight", "y", width).alias("z"))


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    values = batch.column(column)
    return values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), -1) if len(values) else np.zeros((0, 0))


def inner_products(table: DataFrame, left: str, right: str) -> np.ndarray:
    """L^T R of two array columns: each task adds up its rows, Spark adds up the tasks."""

    def run(batches):
        total = 0.0
        for batch in batches:
            if batch.num_rows:
                total = total + _matrix(batch, left).T @ _matrix(batch, right)
        for i, row in enumerate(total if np.ndim(total) else []):
            yield pa.RecordBatch.from_arrays([pa.array([i] * len(row), pa.int32()), pa.array(range(len(row)), pa.int32()), pa.array(row)], ["i", "j", "value"])

    parts = table.select(left, right).mapInArrow(run, "i int, j int, value double")
    entries = parts.groupBy("i", "j").agg(F.sum("value").alias("value")).toPandas()
    if entries.empty:
        return np.zeros((0, 0))
    found = np.zeros((entries["i"].max() + 1, entries["j"].max() + 1))
    found[entries["i"], entries["j"]] = entries["value"]
    return found


def _combined(table: DataFrame, basis_part: np.ndarray, own_part: np.ndarray) -> DataFrame:
    """Replace ``x`` by x times ``own_part`` less the basis times ``basis_part``."""

    def run(batches):
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch, "x") @ own_part - _matrix(batch, "basis") @ basis_part
                ends = pa.array(np.arange(len(x) + 1) * x.shape[1], pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], batch.schema.names)

    return table.mapInArrow(run, table.schema)


def orthonormal(table: DataFrame) -> tuple[DataFrame, int]:
    """Make the columns of ``x`` orthonormal, to each other and to those of ``basis``; returns how many are left.

    The second pass removes what rounding leaves of the first.
    """
    width = 0
    for _ in range(2):
        both = table.withColumn("both", F.concat("basis", "x"))
        products = inner_products(both, "both", "x")
        width = products.shape[1]
        along, own = products[: len(products) - width], products[len(products) - width :]
        values, vectors = np.linalg.eigh(own - along.T @ along)
        wanted = values > NO_DIRECTION * max(values.max(initial=0.0), np.finfo(float).tiny)
        scale = vectors[:, wanted] / np.sqrt(values[wanted])
        width = scale.shape[1]
        if not width:
            return table, 0
        table = _combined(table, along @ scale, scale)
    return cut_lineage(table), width


def randomized_singular_values(
    weights: DataFrame, n_terms: int, n_docs: int, k: int, block: int | None = None, iterations: int = 6, seed: int = 17
) -> np.ndarray:
    """Approximate k leading singular values of A from its long-form weights (doc_id, term_id, weight).

    Starts from a random block and multiplies the newest one by A^T A each time. The values come from
    the projection onto all blocks together, so they never exceed the exact ones. Cost: ``iterations + 1``
    products, each two passes over the weights.
    """
    k_eff = min(k, n_docs, n_terms)
    if k_eff <= 0:
        return np.zeros(0)
    weights = keep(weights)
    width = min(n_terms, block or (k_eff + 10))
    none = F.array().cast("array<double>")
    start = F.array(*[F.randn(seed + i) for i in range(width)])
    terms = weights.select("term_id").distinct()
    space = cut_lineage(terms.select("term_id", none.alias("basis"), none.alias("images"), start.alias("x")))
    held = 0
    for _ in range(iterations + 1):
        space, width = orthonormal(space)
        if not width:
            break
        z = gram_times(weights, space, width)
        space = space.join(z, "term_id").select(
            "term_id", F.concat("basis", "x").alias("basis"), F.concat("images", "z").alias("images"), F.col("z").alias("x")
        )
        space = cut_lineage(space)
        held += width
        if held >= n_terms:
            break
    h = inner_products(space, "basis", "images")
    found = np.sort(np.linalg.eigvalsh((h + h.T) / 2))[::-1][:k_eff]
    sigma = np.sqrt(np.clip(found, 0.0, None))
    return sigma[sigma >= latent.RELATIVE_SIGMA_FLOOR * sigma[0]] if sigma.size and sigma[0] > 0 else sigma
