"""A ready-made job for each operator, over a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.llm import (
    cover_tree,
    hilbert_search,
    language_id,
    line_quality,
    secret_scan,
    sequence_packing,
    sharding,
    simhash,
    source_mix,
    token_files,
)
from cinelake.llm.vectors import usable


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """The BPE vocabulary with word ends in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def held_out() -> Column:
    """Whether a row's ``doc_id`` puts it in the quarter that no model learns from."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(4)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model of the documents not held out."""
    docs = table(spark, folder, "documents")
    found = language_id.identify(docs, language_id.fit(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def quality_model(docs: DataFrame, labels: DataFrame) -> line_quality.LineQualityModel:
    """The line quality model of the labels that are not held out."""
    return line_quality.fit(docs, labels.where(~held_out()))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality and predict label 1 from a score of 0.7 on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = line_quality.add_quality(docs, quality_model(docs, table(spark, folder, "labels")), "score")
    good = (F.col("score") >= line_quality.GOOD_FROM).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", good.alias("predicted"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files and report what the files hold."""
    files = token_files.write_token_files(table(spark, folder, "documents"), word_tokenizer(), end_id=2)
    return token_files.read_token_files(files).select("doc_id", "start", "n_tokens", "ids_crc32", "path")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every document into training sequences of 2048 tokens."""
    pieces = sequence_packing.document_pieces(table(spark, folder, "documents"), word_tokenizer())
    return sequence_packing.pack_sequences(pieces)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash over 4-word shingles differs in at most 4 bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"), words=4, most_bits=4)


def balanced_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents so that sources weigh 3, 1, 2 in turn, with 1.5 times all words."""
    mix = source_mix.mix_sources(table(spark, folder, "documents"), weights=[3, 1, 2], share=1.5, most_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Every credential found in the documents."""
    docs = table(spark, folder, "documents")
    return secret_scan.find_secrets(docs, secret_scan.default_forest(docs))


def highest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector, the 10 others with the highest integer inner product."""
    whole = usable(table(spark, folder, "embeddings")).select(
        "vec_id", F.transform("vector", lambda x: F.floor(x * 1024).cast("double")).alias("vector")
    )
    return cover_tree.exact_top_k(whole, whole.where("vec_id % 100 = 0"), k=10)


def nearest_by_cosine(spark: SparkSession, folder: str) -> DataFrame:
    """For every fiftieth vector, the 5 nearest others found along Hilbert curves."""
    return hilbert_search.nearest_neighbours(usable(table(spark, folder, "embeddings")), lambda ids: ids % 50 == 0, k=5)


def evenly_mixed_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 16 shards of equal length that mix the sources alike."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, folder, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    placed = sharding.assign_shards(docs, shards=16)
    # Another number of shards deals all rows anew, so nothing is said of a grown set.
    grown = F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", grown, "source")
