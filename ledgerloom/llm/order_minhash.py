"""Document fingerprints that feel edits and moves: Order MinHash, in Spark's own functions only.

A text's word k-mers are numbered by occurrence, so that a repeated one counts as often
as it comes, and hashed once. The hashes fall into equal ranges; from each range the
smallest are kept, put back into the order of the text and hashed together. For a range that holds
too few to have an order, as most do in short texts, they are chosen from all k-mers of the text under a hash
of the range's own. Two fingerprints agree in a range if the same k-mers follow each other in the same order, which edits and moves break up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.staging import staged

SPACE = " \t\n\x0b\f\r"
#: A long holds a hash in its upper bits and a place in the text in its lower ones.
PLACE_BITS = 30
RANGES = 64
DIGITS = 8
EMPTY = "-" * DIGITS


def _hash_part(x: Column) -> Column:
    return F.shiftright(x, PLACE_BITS)


def _place(x: Column) -> Column:
    return x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _packed(digest: Column, place: Column) -> Column:
    return digest.bitwiseAND(F.lit(-(1 << PLACE_BITS))).bitwiseOR(place.cast("long"))


def _in_range(x: Column) -> Column:
    return F.shiftright(x, 64 - RANGES.bit_length() + 1) + RANGES // 2


def _later_occurrences(repeats: Column) -> Column:
    """New hashes for all but the first of equal k-mers, given in order of hash and place."""
    places = F.sequence(F.lit(0), F.size(repeats) - 1)
    firsts = F.filter(places, lambda i: (i == 0) | (_hash_part(F.get(repeats, i - 1)) != _hash_part(F.get(repeats, i))))

    def run(starts: Column) -> Column:
        return F.flatten(F.transform(starts, lambda start, n: F.transform(
            F.sequence(start, F.coalesce(F.get(starts, n + 1), F.size(repeats)) - 1),
            lambda i: _packed(F.xxhash64(_hash_part(F.get(repeats, i)), i - start + 1), _place(F.get(repeats, i))),
        )))

    return F.transform(F.array(firsts), run)[0]


def add_order_minhash(df: DataFrame, text: str = "text", output: str = "fingerprint", kmer_words: int = 3, kept: int = 2) -> DataFrame:
    """``df`` with a fingerprint of the whole text in ``output``, in place of any such column.

    A k-mer is ``kmer_words`` words in a row, fewer at the end of the text. ``kept`` k-mers make up each of the
    64 parts, 8 hex digits long. A null text or one without words has only parts that are ``--------``. Equal texts have equal fingerprints.
    """
    words = F.split(F.trim(F.coalesce(F.col(text), F.lit("")), F.lit(SPACE)), f"[{SPACE}]+")
    words = F.when(F.get(words, F.lit(0)) != "", words).otherwise(F.array().cast("array<string>"))
    step = df.withColumn("__words", words)
    kmers = F.transform(
        "__words", lambda w, i: _packed(F.xxhash64(w, *[F.get("__words", i + n) for n in range(1, kmer_words)]), i)
    )
    step = step.withColumn("__kmers", F.sort_array(kmers))

    def repeated(x: Column, i: Column) -> Column:
        return (i > 0) & (_hash_part(x) == _hash_part(F.get("__kmers", i - 1)))

    step = step.withColumn("__repeats", F.filter("__kmers", repeated))
    numbered = F.when(F.size("__repeats") == 0, F.col("__kmers")).otherwise(
        F.sort_array(F.concat(F.filter("__kmers", lambda x, i: ~repeated(x, i)), _later_occurrences(F.col("__repeats"))))
    )
    step = step.withColumn("__numbered", numbered)
    smallest = F.filter(
        "__numbered", lambda x, i: (i < kept) | (_in_range(x) != _in_range(F.get("__numbered", i - kept)))
    )
    step = step.withColumn("__kept", smallest)

    places = F.when(F.size("__kept") > 0, F.sequence(F.lit(0), F.size("__kept") - 1)).otherwise(F.array().cast("array<int>"))

    def starts_full_range(i: Column) -> Column:
        own = _in_range(F.get("__kept", i))
        return ((i == 0) | (own != _in_range(F.get("__kept", i - 1)))) & (own == _in_range(F.get("__kept", i + kept - 1)))

    firsts = F.filter(places, starts_full_range)

    def in_order(own: Column) -> Column:
        ordered = F.array_sort(F.transform(own, lambda x: F.struct(_place(x).alias("place"), _hash_part(x).alias("kmer"))))
        return F.right(F.lpad(F.lower(F.hex(F.xxhash64(ordered["kmer"]))), 16, "0"), F.lit(DIGITS))

    def part(first: Column) -> Column:
        own = F.array(*[F.get("__kept", first + n) for n in range(kept)])
        return F.struct(_in_range(F.get("__kept", first)).alias("range"), in_order(own).alias("digest"))

    def from_all(r: Column) -> Column:
        hashed = F.transform("__numbered", lambda x: _packed(F.xxhash64(_hash_part(x), r), _place(x)))
        return F.when(F.size("__numbered") > 0, in_order(F.slice(F.sort_array(hashed), 1, kept))).otherwise(EMPTY)

    every = F.sequence(F.lit(0), F.lit(RANGES - 1))

    def joined(parts: Column) -> Column:
        own = F.map_from_entries(parts)
        digests = F.transform(F.array(own), lambda m: F.transform(every, lambda r: F.coalesce(F.try_element_at(m, r.cast("long")), from_all(r))))
        return F.array_join(digests[0], "")

    # Lambda variables hold what would otherwise be worked out again for every range.
    once = F.transform(F.array(F.transform(firsts, part)), joined)[0]
    return step.withColumn(output, once).drop("__words", "__kmers", "__repeats", "__numbered", "__kept")


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of equal parts among those that either fingerprint has, from 0 to 1; 1 for two empty ones."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    every = F.sequence(F.lit(0), F.lit(RANGES - 1))

    def at(x: Column, i: Column) -> Column:
        return F.substr(x, i * DIGITS + 1, F.lit(DIGITS))

    used = F.size(F.filter(every, lambda i: (at(a, i) != EMPTY) | (at(b, i) != EMPTY)))
    same = F.size(F.filter(every, lambda i: (at(a, i) == at(b, i)) & (at(a, i) != EMPTY)))
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast("double")).when(used == 0, 1.0).otherwise(same / used)


def _as_bytes(fingerprint: Column | str) -> Column:
    """Half as long as the digits; an empty fingerprint has no bytes."""
    return F.unhex(F.replace(fingerprint, F.lit("-"), F.lit("")))


def _as_digits(x: str) -> Column:
    return F.when(F.length(x) == 0, EMPTY * RANGES).otherwise(F.lower(F.hex(x)))


def compare_fingerprints(pairs: DataFrame) -> DataFrame:
    """Fingerprint two texts a row and tell how alike they are, and how alike the row is to another one.

    ``pairs`` has ``doc_id``, ``text``, ``edited_text`` and ``next_id``, the id of another row. Returned are
    ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness of ``text``'s to the edited text's and
    to that of the row ``next_id``; the latter is null where no such row is. Null texts are empty.
    """
    both = add_order_minhash(add_order_minhash(pairs, "text", "fingerprint"), "edited_text", "edited_fingerprint")
    rows = staged(
        both.select(
            "doc_id",
            "next_id",
            F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
            F.unhex(F.sha2(F.coalesce("edited_text", F.lit("")), 256)).alias("edited_sha256"),
            _as_bytes("fingerprint").alias("fingerprint"),
            _as_bytes("edited_fingerprint").alias("edited_fingerprint"),
        ),
        "order-minhash",
    )
    others = rows.groupBy(F.col("doc_id").alias("next_id")).agg(F.min("fingerprint").alias("next_fingerprint"))
    digits = {c: _as_digits(c) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint")}
    digits["edited_sha256"] = F.lower(F.hex("edited_sha256"))
    return rows.join(others, "next_id", "left").withColumns(digits).select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"),
    )
