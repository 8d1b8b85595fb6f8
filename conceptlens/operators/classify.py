"""Neighbour-vote classification and its evaluation.

A test line's topic score is the share of its neighbours' summed similarity
that comes from documents of the topic class; thresholding it gives the
prediction, and counting predictions against true labels gives the metrics.
Every setting of the tuning grid is evaluated in one aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from conceptlens.session import bounded_broadcast, cut_lineage

DEFAULT_THRESHOLDS = (0.5, 0.55, 0.6, 0.65, 0.7)
DEFAULT_KS = (17, 18)


def hits_votes(hits: Column, topic: str = "sara") -> Column:
    """The summed score of a line's neighbours of the topic class, and that of all, from the array of its hits."""
    total = lambda score: F.aggregate(hits, F.lit(0.0), lambda sum_, h: sum_ + score(h))
    of_topic = total(lambda h: F.when(h["label"] == F.lit(topic), h["score"]).otherwise(F.lit(0.0)))
    return F.struct(of_topic.alias("topic_sum"), total(lambda h: h["score"]).alias("total"))


def topic_score(
    lines: DataFrame, neighbors: DataFrame, key: str, ks: list[tuple[int, int]], topic: str = "sara"
) -> DataFrame:
    """``(key, k, label, prediction_score)`` for every line of ``lines`` and every k.

    ``neighbors`` holds ``key``, ``k``, ``label`` (the neighbour's class) and
    ``score``. ``ks`` pairs each requested concept count with the one the
    neighbours were computed with (fewer when the model has fewer concepts).
    The score is null when a line has no neighbours or the summed score is 0;
    negative scores are kept, so the ratio is not clamped.
    """
    agg = neighbors.groupBy(key, F.col("k").alias("k_used")).agg(
        F.sum(F.when(F.col("label") == F.lit(topic), F.col("score")).otherwise(F.lit(0.0))).alias("topic_sum"),
        F.sum("score").alias("total"),
    )
    return voted_score(lines, agg, key, ks)


def voted_score(lines: DataFrame, votes: DataFrame, key: str, ks: list[tuple[int, int]]) -> DataFrame:
    """``topic_score`` from the sums of each line's neighbours (key, k_used, topic_sum, total)."""
    settings = F.array(*[F.struct(F.lit(k).alias("k"), F.lit(ku).alias("k_used")) for k, ku in ks])
    base = lines.select(key, "label", F.explode(settings).alias("s")).select(key, "label", "s.k", "s.k_used")
    return base.join(votes, [key, "k_used"], "left").select(
        key,
        F.col("k").cast("int").alias("k"),
        "label",
        F.try_divide(F.col("topic_sum"), F.col("total")).alias("prediction_score"),
    )


def predict(scored: DataFrame, threshold: float | str = 0.5, topic: str = "sara", other: str = "normal",
            unscorable_positive: bool = False) -> DataFrame:
    """Add ``predicted_label``: ``topic`` when the score is strictly above the threshold.

    A null score predicts ``other`` (or ``topic`` with ``unscorable_positive``).
    ``threshold`` may be a number or the name of a column.
    """
    thr = F.col(threshold) if isinstance(threshold, str) else F.lit(float(threshold))
    null_label = F.lit(topic if unscorable_positive else other)
    return scored.withColumn(
        "predicted_label",
        F.when(F.col("prediction_score").isNull(), null_label)
        .when(F.col("prediction_score") > thr, F.lit(topic))
        .otherwise(F.lit(other)),
    )


def confusion_counts(predictions: DataFrame, by: list[str] | None = None, topic: str = "sara") -> DataFrame:
    """tp, fp, fn, tn of the topic class, per group of ``by`` (one row if none)."""
    pos = F.col("label") == F.lit(topic)
    hit = F.col("predicted_label") == F.lit(topic)
    aggs = [
        F.count_if(pos & hit).alias("tp"),
        F.count_if(~pos & hit).alias("fp"),
        F.count_if(pos & ~hit).alias("fn"),
        F.count_if(~pos & ~hit).alias("tn"),
    ]
    if by:
        return predictions.groupBy(*by).agg(*aggs)
    return predictions.agg(*aggs)


def precision_recall(counts: DataFrame) -> DataFrame:
    """Add precision = tp/(tp+fp) and recall = tp/(tp+fn) as doubles; null on a zero denominator."""
    return counts.withColumn(
        "precision", F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double"))
    ).withColumn("recall", F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")))


def settings_predictions(scores_by_k: DataFrame, thresholds=DEFAULT_THRESHOLDS, topic: str = "sara",
                         unscorable_positive: bool = False) -> DataFrame:
    """Every (line, k) score under every threshold, with the predicted class.

    Thresholds are a literal list exploded per row: no join.
    """
    exploded = scores_by_k.withColumn(
        "threshold", F.explode(F.array(*[F.lit(float(t)) for t in thresholds]))
    )
    return predict(exploded, "threshold", topic=topic, unscorable_positive=unscorable_positive)


def grid_search(predictions: DataFrame, topic: str = "sara", ks=DEFAULT_KS, thresholds=DEFAULT_THRESHOLDS) -> DataFrame:
    """Counts, precision and recall per (k, threshold), zeros and nulls for settings without lines."""
    settings = [(int(k), float(t)) for k in ks for t in thresholds]
    grid = predictions.sparkSession.createDataFrame(settings, "k int, threshold double")
    counts = grid.join(confusion_counts(predictions, ["k", "threshold"], topic), ["k", "threshold"], "left").na.fill(0)
    return precision_recall(counts).select(
        F.col("k").cast("int"), "threshold", "tp", "fp", "fn", "tn", "precision", "recall"
    )


def rank_settings(grid: DataFrame) -> DataFrame:
    """Add ``rank``: recall descending (null last), then k and threshold descending.

    The grid has one row per setting (a handful), so a global window is fine.
    """
    w = Window.orderBy(F.desc_nulls_last("recall"), F.desc("k"), F.desc("threshold"))
    return grid.withColumn("rank", F.row_number().over(w).cast("int"))


def precision_recall_curve(scored: DataFrame, topic: str = "sara", decimals: int = 6) -> DataFrame:
    """Counts, precision and recall for every threshold that changes a prediction, in one pass.

    ``scored``: label and prediction_score. Each distinct rounded score is a row, ``lowest_score``: lines
    with that score or a higher one are predicted as the topic, others and those without a score are not.
    Scores are sorted over all tasks; a running count is what tasks with higher scores hold in all,
    and the count within the task.
    """
    is_topic = F.col("label").eqNullSafe(F.lit(topic))
    scored = scored.select(is_topic.alias("positive"), (F.round("prediction_score", decimals) + F.lit(0.0)).alias("lowest_score"))
    counts = scored.groupBy("lowest_score").agg(F.count_if("positive").alias("p"), F.count_if(~F.col("positive")).alias("n"))
    ordered = counts.orderBy(F.desc_nulls_last("lowest_score")).withColumn("task", F.spark_partition_id())
    ordered = cut_lineage(ordered)
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = ordered.groupBy("task").agg(F.sum("p").alias("p"), F.sum("n").alias("n"))  # one row for each task
    total = tasks.agg(F.sum("p"), F.sum("n")).first()
    tasks = tasks.select("task", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("p", "n")])
    inside = Window.partitionBy("task").orderBy(F.desc("lowest_score"))
    running = ordered.where("lowest_score is not null").join(bounded_broadcast(tasks), "task").select(
        "lowest_score", *[(F.col(f"{c}_before") + F.sum(c).over(inside)).alias(to) for c, to in (("p", "tp"), ("n", "fp"))]
    )
    missed = [(F.lit(all_ or 0) - F.col(hit)).cast("long").alias(name) for all_, hit, name in zip(total, ("tp", "fp"), ("fn", "tn"))]
    return precision_recall(running.select("lowest_score", "tp", "fp", *missed))


def label_agreement(documents: DataFrame, neighbours: DataFrame, n: int = 10) -> DataFrame:
    """How far the nearest ``n`` other documents of each one share its class, by their scores.

    ``documents``: doc_id, label. ``neighbours``: key, rank, doc_id, label and score of up to n + 1 hits, the
    document itself among them or not. ``own_class_share`` is null without neighbours or for a sum of 0.
    """
    hits = neighbours.where(F.col("key") != F.col("doc_id")).groupBy("key").agg(
        F.slice(F.sort_array(F.collect_list(F.struct("rank", "label", "score"))), 1, n).alias("hits")
    )
    return hits_agreement(documents, hits)


def hits_agreement(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``label_agreement`` from the array of each document's nearest others (key, hits)."""
    found = documents.select("doc_id", F.col("label").alias("own")).join(found.select(F.col("key").alias("doc_id"), "hits"), "doc_id", "left")
    total = lambda wanted: F.aggregate("hits", F.lit(0.0), lambda t, h: t + F.when(wanted(h), h["score"]).otherwise(0.0))
    share = F.try_divide(total(lambda h: h["label"].eqNullSafe(F.col("own"))), total(lambda h: F.lit(True)))
    return found.select("doc_id", F.col("own").alias("label"), share.alias("own_class_share"))
