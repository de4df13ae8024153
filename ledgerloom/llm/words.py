"""Words of whole texts as Arrow arrays, shared by the operators that run in Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of anything but blank, tab, newline, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def is_held_out(doc_id: Column | str, parts: int) -> Column:
    """True for the documents, about one in ``parts``, that no model learns from.

    The choice hangs on the id alone, so it is the same in every run. A null id is held out.
    """
    key = F.coalesce(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string"), F.lit(""))
    return F.crc32(key) % parts == 0


def split_words(texts: pa.Array, lower: bool = False) -> tuple[pa.Array, np.ndarray]:
    """All words of a batch in one array, and where each text's words begin and end in it.

    ``lower`` lower-cases A-Z only. A null text has no words.
    """
    texts = pc.fill_null(texts, "")
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts) if lower else texts)
    first = lists.offsets.to_numpy()
    words = lists.values.slice(first[0], first[-1] - first[0])
    real = pc.greater(pc.binary_length(words), 0)
    before = np.concatenate(([0], np.cumsum(real.to_numpy(zero_copy_only=False))))
    return words.filter(real), before[first - first[0]]


def slices(texts: pa.Array, most_bytes: int = 32_000_000) -> Iterator[pa.Array]:
    """Parts of a batch of bounded size, so that long texts do not add up; one text is never cut."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        base = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, base + most_bytes, side="right")))
        yield texts.slice(start, end - start)
        start = end


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each pair of neighbouring bounds, from one running total."""
    total = np.concatenate((np.zeros(1, dtype=values.dtype), np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]
