"""The comment stream: re-deliveries handled once, late lines kept, progress resumed."""

import datetime as dt

from pyspark.sql import functions as F

from conceptlens.sources.tables import COMMENT_LINES
from conceptlens.streaming import comments


def _lines(spark, rows):
    # Made-up comments for the test.
    base = dt.datetime(2026, 3, 1)
    data = [
        (lid, "sara" if lid % 2 else "normal", "train", lid, 7, "u", base - dt.timedelta(days=late), base, text)
        for lid, text, late in rows
    ]
    return spark.createDataFrame(data, COMMENT_LINES)


def test_clean_stream_resumes_and_dedupes(spark, tmp_path):
    src, table, progress = str(tmp_path / "in"), str(tmp_path / "table"), str(tmp_path / "progress")
    stop = spark.createDataFrame([("the",)], "word string")
    roots = spark.createDataFrame([("sapu",)], "root string")
    lemmas = spark.createDataFrame([("x", "y")], "form string, lemma string")
    handler = comments.insert_new_lines(table, comments.cleaner(stop, roots, lemmas))

    _lines(spark, [(1, "Menyapu THE rumah", 0), (2, "b4gus!", 0), (1, "Menyapu THE rumah", 0)]).write.parquet(src + "/a")
    comments.run_until_caught_up(comments.comment_stream(spark, src + "/*"), handler, progress)
    first = {r.line_id: r.text for r in spark.read.parquet(table).collect()}
    assert first == {1: "sapu rumah", 2: "bgus"}

    # A second delivery: one line again, one line posted 20 days before it arrived.
    _lines(spark, [(2, "b4gus!", 0), (3, "menyapu lagi", 20)]).write.parquet(src + "/b")
    comments.run_until_caught_up(comments.comment_stream(spark, src + "/*"), handler, progress)
    rows = spark.read.parquet(table).collect()
    assert sorted(r.line_id for r in rows) == [1, 2, 3]
    assert {r.line_id: r.text for r in rows}[3] == "sapu lagi"

    # Nothing new: running again changes nothing.
    comments.run_until_caught_up(comments.comment_stream(spark, src + "/*"), handler, progress)
    assert spark.read.parquet(table).groupBy("line_id").count().where(F.col("count") > 1).count() == 0
    assert spark.read.parquet(table).count() == 3
