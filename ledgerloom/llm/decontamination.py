"""Find benchmark passages in documents and remove them, with Spark's own functions only.

Every item's windows of ten words form a hash set that is broadcast when its counted size
allows. A window always covers one of the five-word blocks that a document is cut into, so
only those blocks are looked up; around each hit, all windows are then verified as exact texts.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters between words: all of ASCII but digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
IN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
ASCII_BETWEEN = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
WINDOW_WORDS = 10


def comparable_words(text: Column | str) -> Column:
    """Words of digits, letters and all non-ASCII characters, with A-Z in lower case; none for null."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lowered = F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )
    words = F.split(F.trim(lowered, F.lit(ASCII_BETWEEN)), BETWEEN)
    return F.filter(words, lambda w: w != "")


def _windows(words: Column, width: int) -> Column:
    starts = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - width))
    return F.transform(starts, lambda i: F.concat_ws(" ", *[F.get(words, i + n) for n in range(width)]))


def _blocks(words: Column, width: int) -> Column:
    """Neighbouring blocks of half a window: hash, first word's place, and the words of all windows over the block."""
    block = (width + 1) // 2
    before = width - block
    places = F.when(F.size(words) >= width, F.sequence(F.lit(0), F.size(words) - block, F.lit(block)))
    return F.transform(places, lambda i: F.struct(
        F.xxhash64(*[F.get(words, i + n) for n in range(block)]).alias("block"),
        i.alias("at"),
        F.concat_ws(" ", *[F.when(i + n >= 0, F.get(words, F.greatest(i + n, F.lit(0)))) for n in range(-before, width)]).alias("around"),
    ))


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Each distinct window of the items with its number of words and the ids of its items as text.

    An item with fewer words than ``width`` is one window; one without words has none. A null
    ``item_id`` counts as an empty one.
    """
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), comparable_words("text").alias("words")
    )
    whole = F.array(F.array_join("words", " "))
    windows = F.when(F.size("words") < width, whole).otherwise(_windows(F.col("words"), width))
    each = items.where(F.size("words") > 0).select("item", F.least(F.size("words"), F.lit(width)).alias("width"), F.explode(windows).alias("window"))
    return each.groupBy("window", "width").agg(F.collect_set("item").alias("items"))


def find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS, most_broadcast_bytes: int = 100_000_000
) -> DataFrame:
    """A row per distinct document that holds a window: ``doc_id``, ``text_hash``, ``hit``, ``items``.

    ``hit`` lists the covered words by their place from 0, ``items`` the ids of the items, sorted as text.
    Windows of up to ``most_broadcast_bytes`` of text and item ids are broadcast; a larger set is joined through a shuffle.
    """
    windows = benchmark_windows(benchmark, width).cache()
    widths = sorted(r["width"] for r in windows.select("width").distinct().collect())
    size = F.octet_length("window") + F.octet_length(F.array_join("items", ",")) + 16
    small = (windows.agg(F.sum(size).alias("bytes")).first()["bytes"] or 0) <= most_broadcast_bytes
    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), comparable_words("text").alias("words"))
    found = None
    for n in widths:
        own = windows.where(F.col("width") == n).select("window", "items")
        block = (n + 1) // 2
        parts = F.split("window", " ")
        starts = F.sequence(F.lit(0), F.lit(n - block))
        blocks = own.select(F.explode(F.transform(starts, lambda i: F.xxhash64(*[F.get(parts, i + k) for k in range(block)]))).alias("block")).distinct()
        probes = words.select("doc_id", "text_hash", F.inline(_blocks(F.col("words"), n)))
        near = probes.join(F.broadcast(blocks) if small else blocks, "block", "left_semi")
        first = F.greatest(F.col("at") - (n - block), F.lit(0))
        hits = near.select("doc_id", "text_hash", first.alias("from"), F.posexplode(_windows(F.split("around", " "), n)).alias("n", "window"))
        hits = hits.join(F.broadcast(own) if small else own, "window").withColumn("first", F.col("from") + F.col("n"))
        hits = hits.select("doc_id", "text_hash", "items", F.struct("first", F.lit(n).alias("n")).alias("place"))
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.array().cast("array<int>").alias("hit"), F.array().cast("array<string>").alias("items")).where("false")
    covered = F.flatten(F.transform("places", lambda p: F.sequence(p["first"], p["first"] + p["n"] - 1)))
    return (
        found.groupBy("doc_id", "text_hash")
        .agg(F.collect_set("place").alias("places"), F.collect_set("items").alias("items"))
        .select("doc_id", "text_hash", F.array_distinct(covered).alias("hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )


def _with_hits(docs: DataFrame, hits: DataFrame, how: str, text_hash: Column | None = None) -> DataFrame:
    hits = hits.select(*[F.col(c).alias(f"__{c}") for c in hits.columns])
    text_hash = F.xxhash64(docs["text"]) if text_hash is None else text_hash
    same = docs["doc_id"].eqNullSafe(hits["__doc_id"]) & (text_hash == hits["__text_hash"])
    return docs.join(hits, same, how)


def remove_contaminated_documents(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """The documents that hold no window of any benchmark item, columns unchanged."""
    return _with_hits(docs, find_benchmark_hits(docs, benchmark, width), "left_anti")


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """All documents, with the covered words and what follows each up to the next word cut from ``text``."""
    joined = _with_hits(docs, find_benchmark_hits(docs, benchmark, width), "left")
    pieces = F.regexp_extract_all("text", F.lit(f"{IN_WORD}(?:{BETWEEN})?"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), F.col("__hit"))
    cut = F.concat(F.regexp_extract("text", f"^{BETWEEN}", 0), F.array_join(F.transform(kept, lambda i: F.get(pieces, i)), ""))
    text = F.when(F.size("__hit") > 0, cut).otherwise(F.col("text"))
    return joined.select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def measure_contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: its words, those that benchmark windows cover, and which items they are from.

    Null texts have no words. Repeated rows come back repeated, null ids stay null, other columns are
    ignored, and with an empty benchmark nothing is hit. ``items_sha256`` digests the ids joined by commas.
    """
    # Only the hash of a text and its number of words are joined with the hits, never the text.
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(comparable_words("text")).cast("long").alias("n_words"))
    joined = _with_hits(rows, find_benchmark_hits(docs.select("doc_id", "text"), benchmark, width), "left", F.col("text_hash"))
    n_hit = F.coalesce(F.size("__hit"), F.lit(0)).cast("long")
    items = F.coalesce("__items", F.array().cast("array<string>"))
    return joined.select(
        "doc_id",
        "n_words",
        F.greatest(n_hit, F.lit(0)).alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def contaminated_documents(spark, root: str) -> DataFrame:
    """Measure how much of every document comes from the ``benchmark`` table."""
    return measure_contamination(
        spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet")
    )
