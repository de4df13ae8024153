"""Turn the ``documents`` table into packed training sequences, stage by stage.

Each stage gets what its predecessor kept, written as Parquet and read again, so a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.llm.decontamination import remove_contaminated_documents
from ledgerloom.llm.language_id import fit_language_model, keep_known_languages
from ledgerloom.llm.packing import pack_texts
from ledgerloom.llm.private_data import replace_private_data
from ledgerloom.llm.simhash import drop_near_duplicates
from ledgerloom.llm.staging import staged


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents whose language is recognised; the model learns from their own labels."""
    return keep_known_languages(docs, fit_language_model(docs))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints differ in at most two bits."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the documents that hold a passage of the ``benchmark`` table."""
    return remove_contaminated_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data; the session setting ``ledgerloom.surrogate.key`` names the key."""
    return replace_private_data(docs, spark.conf.get("ledgerloom.surrogate.key", "documents"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the text that is left into sequences of 512 to 8,192 tokens.

    The session setting ``ledgerloom.tokenizer.file`` names the tokenizer that counts them.
    """
    default = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
    return pack_texts(docs, spark.conf.get("ledgerloom.tokenizer.file", default))


STAGES = [
    ("language", keep_identified),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the packed pieces with their text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
