"""Writers: what is written reads back equal; text files read as line tables."""

from __future__ import annotations

import os
from collections import Counter

from ledgerloom.plans import  payments, words
from ledgerloom.sources import read_text_lines


def _lines(spark, path):
    return Counter(r.value for r in spark.read.text(path).collect())


def test_text_files_as_lines(spark, scratch):
    folder = os.path.join(scratch, "corpus", "a")
    os.makedirs(folder)
    # Made-up prose for the test.
    with open(os.path.join(folder, "chunk-000.txt"), "w", encoding="utf-8") as fh:
        fh.write("a b a\n a  B \n\ncafé\n")
    lines = read_text_lines(spark, os.path.join(scratch, "corpus"), base=scratch)
    rows = lines.collect()
    assert {r.file_name for r in rows} == {"corpus/a/chunk-000.txt"}
    assert Counter(r.value for r in rows) == Counter(["a b a", " a  B ", "", "café"])
