"""A corpus kept as plain text files."""

from collections import Counter

from conceptlens.plans.text_files import clean_text_files
from conceptlens.sources.lines import read_class_files


def test_clean_text_files(spark, tmp_path):
    # Made-up comments with all kinds of line ends, blank and repeated lines.
    (tmp_path / "sara.txt").write_bytes("Menyapu THE rumah\r\n\r\nb4gus!\rb4gus!\n  \n".encode())
    (tmp_path / "normal.txt").write_bytes("é rumah  The\n".encode())
    (tmp_path / "empty.txt").write_bytes(b"")
    (tmp_path / "stop.txt").write_bytes(b"the\nrumah \n")
    (tmp_path / "roots.txt").write_bytes(b"sapu 12 verb\nrumah\n")
    files = {("sara", "train"): "sara", ("normal", "train"): "normal", ("normal", "test"): "empty"}
    files = {key: str(tmp_path / f"{name}.txt") for key, name in files.items()}
    lemmas = spark.createDataFrame([("x", "y")], "form string, lemma string")

    target = str(tmp_path / "cleaned")
    for _ in range(2):
        found = clean_text_files(spark, files, str(tmp_path / "stop.txt"), str(tmp_path / "roots.txt"), lemmas, target)
    expected = [
        ("sara", "train", "Menyapu THE rumah", "sapu rumah"), ("sara", "train", "", ""), ("sara", "train", "b4gus!", "bgus"),
        ("sara", "train", "b4gus!", "bgus"), ("sara", "train", "  ", ""), ("normal", "train", "é rumah  The", "rumah"),
    ]
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    # The output holds the same lines, once, and can be read like the input.
    again = read_class_files(spark, {("sara", "train"): f"{target}/label=sara/split=train"})
    assert Counter(r.line for r in again.collect()) == Counter(t for label, _, _, t in expected if label == "sara")
