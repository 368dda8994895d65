"""From raw documents to packed training sequences, stage by stage.

Every stage gets all that the one before it kept, and returns the same columns; the last
returns the places of all pieces in the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake.llm import line_quality, secret_scan, sequence_packing, simhash, source_mix
from cinelake.llm.queries import quality_model, table, word_tokenizer
from cinelake.llm.storage import stored


def drop_bad_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose lines are mostly bad."""
    return line_quality.keep_good(docs, quality_model(docs, table(spark, folder, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each(docs, words=4, most_bits=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts; every document stays."""
    return secret_scan.mask_secrets(docs, secret_scan.default_forest(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return source_mix.mixed(docs, weights=[3, 1, 2], share=1.5, most_repeats=2)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of 2048 tokens."""
    return sequence_packing.pack_sequences(sequence_packing.document_pieces(docs, word_tokenizer()))


STAGES = [
    ("quality", drop_bad_quality),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on the documents of a folder, each written and read again."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
