"""Continuous cleaning and scoring of arriving raw comments.

Raw comment files are read as a Structured Streaming file source with the fixed
schema. Each micro-batch is handled by ``foreachBatch``:

1. duplicates inside the batch collapse to one row per ``line_id``;
2. lines already present in the target table are removed with an anti join, so
   a re-delivered line is handled once and a replayed batch (after a failure
   between the table commit and the progress commit) adds nothing twice;
3. the new lines are cleaned (and scored with a model fitted before the stream
   started) and appended to the target table.

No watermark is used: the target table is the de-duplication state, so a line
arriving days late is still processed. Progress lives in the checkpoint folder,
so a stopped stream resumes where it stopped.
"""

from __future__ import annotations

import os
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from conceptlens.operators import cleaning
from conceptlens.operators.stems import StemDictionary
from conceptlens.plans import corpus, output
from conceptlens.plans.model import LsaModel
from conceptlens.plans.store import ModelStore
from conceptlens.session import caches_released, keep
from conceptlens.sources import tables


# Files that one micro-batch reads at most, so that a backlog comes in batches of bounded size.
FILES_PER_TRIGGER = 64


def comment_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """A streaming frame over the raw comment files arriving in folder ``source``.

    ``file_glob`` restricts the files read (for a folder that holds other
    tables too); ``files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(tables.COMMENT_LINES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.option("maxFilesPerTrigger", files_per_trigger).parquet(source)


def _table_source(data_dir: str) -> tuple[str, str | None]:
    """Folder and file filter for the comment table of ``data_dir`` (a file or a folder)."""
    path = tables.table_path(data_dir, "comment_lines")
    if "://" not in path and os.path.isfile(path):
        return data_dir, os.path.basename(path)
    return path, None


def _existing_ids(spark: SparkSession, path: str) -> DataFrame | None:
    """Line ids already stored at ``path``, or None before the first write."""
    try:
        return spark.read.parquet(path).select("line_id")
    except AnalysisException:
        return None


def insert_new_lines(target: str, transform: Callable[[DataFrame], DataFrame]):
    """A ``foreachBatch`` function appending transformed lines not yet in ``target``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.dropDuplicates(["line_id"])
        seen = _existing_ids(spark, target)
        if seen is not None:
            fresh = fresh.join(seen, "line_id", "left_anti")
        with caches_released():
            # Cleaning reads the lines once for their words and once to replace these.
            transform(keep(fresh)).write.mode("append").parquet(target)

    return handle


def run_until_caught_up(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop (progress kept in ``checkpoint``)."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _paths(spark: SparkSession, job: str, data_dir: str) -> tuple[str, str]:
    base = output.job_dir(spark, job, data_dir)
    return base + "/table", base + "/_progress"


def cleaner(
    stop: DataFrame, roots: DataFrame, lemmas: DataFrame, stems: Callable[[DataFrame], DataFrame] | None = None
) -> Callable[[DataFrame], DataFrame]:
    """Batch transform: raw lines to cleaned lines (terms joined by one blank).

    With ``stems`` of a stored dictionary, a batch searches stems only for words that no batch had before.
    """

    def clean(lines: DataFrame) -> DataFrame:
        docs = lines.select("line_id", "label", "split", "line_no", "text")
        cleaned = cleaning.clean_text(docs, stop, roots=roots, lemma_forms=lemmas, stems=stems)
        return cleaned.select("line_id", "label", "split", "line_no", F.array_join("terms", " ").alias("text"))

    return clean


def scorer(model: LsaModel, stop: DataFrame, roots: DataFrame, lemmas: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Batch transform: raw lines to predictions of a fixed, already fitted model."""
    from conceptlens.plans.queries import score_lines

    def score(lines: DataFrame) -> DataFrame:
        cleaned = cleaning.clean_text(lines.select("line_id", "thread_id", "text"), stop, roots=roots, lemma_forms=lemmas)
        return score_lines(model, keep(cleaned))

    return score


def clean_comment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep a cleaned-lines table up to date from the raw comment stream."""
    table, progress = _paths(spark, "clean_comment_stream", data_dir)
    stop, roots, lemmas = corpus.resources(spark, data_dir)
    stems = StemDictionary(spark, output.job_dir(spark, "clean_comment_stream", data_dir) + "/stems", roots).stems
    stream = comment_stream(spark, *_table_source(data_dir))
    run_until_caught_up(stream, insert_new_lines(table, cleaner(stop, roots, lemmas, stems)), progress)
    return spark.read.parquet(table).select("line_id", "label", "split", "line_no", "text")


def lasting_model(spark: SparkSession, folder: str, fit: Callable[[], LsaModel]) -> LsaModel:
    """The model that a stream keeps beside its progress, fitted and stored when it first starts.

    So a stream that goes on after a stop scores by the same model as before, whatever its training
    lines have become.
    """
    store = ModelStore(spark, folder)
    if store.published() is None:
        store.publish(store.add(fit()))
    return store.load()


def score_comment_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify arriving raw comments with the model fitted on the cleaned lines before the stream first started."""
    table, progress = _paths(spark, "score_comment_stream", data_dir)
    kept = output.job_dir(spark, "score_comment_stream", data_dir) + "/model"
    model = lasting_model(spark, kept, lambda: corpus.fitted_model(spark, data_dir))
    stream = comment_stream(spark, *_table_source(data_dir))
    run_until_caught_up(stream, insert_new_lines(table, scorer(model, *corpus.resources(spark, data_dir))), progress)
    return spark.read.parquet(table).select("line_id", "thread_id", "prediction_score", "predicted_label")
