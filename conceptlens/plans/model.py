"""The latent semantic model: vocabulary, idf, singular values, term and document vectors.

``LsaModel.fit`` runs the whole training plan on a corpus of
``(doc_id, label, terms)`` rows:

1. vocabulary by total count (capped) with idf, from counts that tasks add up;
2. sparse tf-idf vectors in the JVM and MLlib's truncated SVD (S and V only);
3. document positions U S = A V, stored once: with the model if it is saved
   before they are asked for, else with a cut lineage.

The documents are read anew for each of these steps and neither copied nor
shuffled, so a costly plan for them should be stored first. All outputs are
DataFrames; only the vocabulary-sized V and the idf list pass through the driver.
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from conceptlens.operators import latent, weighting
from conceptlens.session import caches_released, cut_lineage

DEFAULT_K = 18
# Nonzeros of A per partition of the SVD input. Every ARPACK iteration is one
# Spark job over these partitions, so fewer, fuller partitions cut the
# per-iteration scheduling cost without limiting a large corpus.
SVD_NONZEROS_PER_PARTITION = 2_000_000
# Partitions of it for each core at most: in every iteration, the driver gets sums as long as the
# vocabulary, and more of them from more partitions.
SVD_PARTITIONS_PER_CORE = 2


class LsaModel:
    """A fitted model; the decomposition runs when one of its tables is first asked for.

    Attributes: ``vocabulary`` (term_id, term, total_count, doc_freq, idf), ``documents``
    (doc_id, label, terms), ``weights`` (doc_id, term_id, tf, weight), ``n_docs``, ``n_terms``;
    from the decomposition ``sigma``, ``term_vectors`` (term_id, term, vec: signed V) and
    ``doc_vectors`` (doc_id, label, vec: U S).
    """

    def __init__(self, documents: DataFrame | None, n_docs: int, vocabulary: DataFrame, k: int, cached: list) -> None:
        self.documents, self.n_docs, self.vocabulary = documents, n_docs, vocabulary
        self.n_terms = vocabulary.count()
        self.requested_k = k
        self._cached = cached

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        k: int = DEFAULT_K,
        vocab_size: int = weighting.DEFAULT_VOCAB_SIZE,
    ) -> "LsaModel":
        """Weight the terms of ``docs`` (doc_id, label, terms), one row for each doc_id."""
        documents = docs.select("doc_id", "label", "terms")
        n_docs = documents.count()
        with caches_released():
            vocabulary = cut_lineage(weighting.inverse_doc_freq(weighting.build_vocabulary(documents, vocab_size), n_docs))
        return cls(documents, n_docs, vocabulary, k, [vocabulary])

    @cached_property
    def weights(self) -> DataFrame | None:
        """``(doc_id, term_id, tf, weight)``. One row for each document and term: cheaper to count again than to store."""
        if self.documents is None:
            return None
        # Documents are dealt by id before they become rows for each term.
        return weighting.tfidf(weighting.term_counts(self.documents.repartition("doc_id"), self.vocabulary), self.vocabulary)

    def save(self, path: str) -> None:
        """Store the model as four tables in ``path``, a new folder.

        Document positions that weren't asked for before are stored there only, and read from there from then on.
        """
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        self.sigma_frame().write.parquet(f"{path}/singular_values")
        self.term_concepts().write.parquet(f"{path}/term_vectors")
        if "doc_vectors" in self.__dict__:
            self.doc_vectors.write.parquet(f"{path}/doc_vectors")
        else:
            found = self._positions()
            found.write.parquet(f"{path}/doc_vectors")
            self.doc_vectors = found.sparkSession.read.schema(found.schema).parquet(f"{path}/doc_vectors")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LsaModel":
        """The model stored in ``path``, for searches and classification.

        The training documents' terms and weights aren't stored, so ``documents`` and ``weights``
        are None.
        """
        vocabulary, sigma, concepts, doc_vectors = (
            spark.read.parquet(f"{path}/{name}") for name in ("vocabulary", "singular_values", "term_vectors", "doc_vectors")
        )
        values = [row["sigma"] for row in sigma.orderBy("concept").collect()]
        ordered = F.sort_array(F.collect_list(F.struct("concept", "value")))
        vectors = concepts.groupBy("term_id").agg(F.transform(ordered, lambda c: c["value"]).alias("vec"))
        vec = F.coalesce("vec", F.array().cast("array<double>")).alias("vec")
        term_vectors = cut_lineage(vocabulary.join(vectors, "term_id", "left").select("term_id", "term", vec))
        model = cls(None, doc_vectors.count(), vocabulary, len(values), [term_vectors])
        model._decomposition, model.doc_vectors = (values, term_vectors), doc_vectors
        return model

    def with_documents(self, doc_vectors: DataFrame) -> "LsaModel":
        """The same vocabulary and concepts with other documents (doc_id, label, vec) to search."""
        model = LsaModel(None, doc_vectors.count(), self.vocabulary, self.requested_k, [])
        model._decomposition, model.doc_vectors = self._decomposition, doc_vectors
        return model

    @cached_property
    def _decomposition(self) -> tuple[list[float], DataFrame]:
        spark: SparkSession = self.documents.sparkSession
        vocab_rows = self.vocabulary.orderBy("term_id").collect()  # bounded by the vocabulary cap
        terms = [r["term"] for r in vocab_rows]
        term_ids = np.array([r["term_id"] for r in vocab_rows], dtype=np.int64)
        if self.n_terms > 0 and self.n_docs > 0:
            parts = max(1, math.ceil(sum(r["doc_freq"] for r in vocab_rows) / SVD_NONZEROS_PER_PARTITION))
            parts = min(parts, SVD_PARTITIONS_PER_CORE * spark.sparkContext.defaultParallelism)
            idf_values = [float(r["idf"]) for r in vocab_rows]
            vectors = latent.tfidf_vectors(self.documents, terms, idf_values).coalesce(parts).persist()
            sigma, v = latent.truncated_svd(vectors, self.requested_k, self.n_docs, self.n_terms)
            vectors.unpersist()
        else:
            sigma, v = np.zeros(0), np.zeros((self.n_terms, 0))
        term_vectors = cut_lineage(latent.term_vector_frame(spark, term_ids, terms, v))
        self._cached.append(term_vectors)
        return [float(s) for s in sigma], term_vectors

    def _positions(self) -> DataFrame:
        return latent.doc_embeddings(self.documents, *self.weighted_terms)

    @property
    def sigma(self) -> list[float]:
        return self._decomposition[0]

    @property
    def term_vectors(self) -> DataFrame:
        return self._decomposition[1]

    @cached_property
    def doc_vectors(self) -> DataFrame:
        found = cut_lineage(self._positions())
        self._cached.append(found)
        return found

    def decomposed(self) -> "LsaModel":
        """The model with its decomposition done, for jobs that must not wait for it later."""
        assert self.doc_vectors
        return self

    @cached_property
    def weighted_terms(self) -> tuple[pa.Array, np.ndarray]:
        """All terms, and what one occurrence of each adds to a document's vector: idf times its row of V."""
        weighted = self.term_vectors.select("term_id", "term", "vec").join(self.vocabulary.select("term_id", "idf"), "term_id")
        rows = weighted.select("term", F.transform("vec", lambda x: x * F.col("idf")).alias("vec")).toArrow()  # bounded by the vocabulary cap
        return rows["term"].combine_chunks(), rows["vec"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, self.k)

    @property
    def k(self) -> int:
        return len(self.sigma)

    def k_for(self, requested: int) -> int:
        """The concept count actually available for a requested k."""
        return max(0, min(requested, self.k))

    def release(self) -> None:
        for df in self._cached:
            df.unpersist()

    # -- derived tables -------------------------------------------------

    def sigma_frame(self) -> DataFrame:
        spark = self.vocabulary.sparkSession
        rows = [(i, s) for i, s in enumerate(self.sigma)]
        return spark.createDataFrame(rows, "concept int, sigma double")

    def term_concepts(self) -> DataFrame:
        """One row per term and concept with the signed V entry."""
        return self.term_vectors.select(
            "term_id", "term", F.posexplode("vec").alias("concept", "value")
        ).select("term_id", "term", F.col("concept").cast("int"), "value")

    def term_embeddings(self) -> DataFrame:
        """V S per term."""
        return self.term_vectors.select("term_id", "term", latent.scale_by("vec", self.sigma).alias("vec"))

    def doc_embeddings(self) -> DataFrame:
        return self.doc_vectors

    def normalized_terms(self) -> DataFrame:
        emb = self.term_embeddings()
        return emb.select("term_id", "term", latent.normalized("vec").alias("vec"))

    def normalized_docs(self) -> DataFrame:
        return self.doc_vectors.select("doc_id", "label", latent.normalized("vec").alias("vec"))

    def left_vectors(self) -> DataFrame:
        """U per document (U S divided by the singular values)."""
        return self.doc_vectors.select("doc_id", "label", latent.unscale_by("vec", self.sigma).alias("vec"))
