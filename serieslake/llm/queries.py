"""The operators of this package, applied to the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.llm.binary_output import pack_matrices
from serieslake.llm.bpe_transducer import round_trip
from serieslake.llm.line_dedup import remove_shared_lines
from serieslake.llm.lm_scoring import score_documents
from serieslake.llm.mixing import mix_sources
from serieslake.llm.packing import pack_documents
from serieslake.llm.prefix_forest import nearest_neighbours
from serieslake.llm.projection_dedup import near_duplicate_vectors
from serieslake.llm.simhash import near_duplicates
from serieslake.llm.token_counts import count_tokens
from serieslake.llm.toxicity import score_toxicity
from serieslake.operators.ordering import with_global_position
from serieslake.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, root, "labels").where(~held_out)
    scored = score_toxicity(read_table(spark, root, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    tokens = read_table(spark, root, "documents").select("doc_id", round_trip(F.col("text"), ranks).alias("tokens"))
    return tokens.select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.text", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = read_table(spark, root, "embeddings")
    return nearest_neighbours(rows, rows.where("vec_id % 100 = 0"))


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate embeddings with equal labels."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))


def token_totals(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every document's tokens lie in the packed sequences, with a checksum of each piece."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_shared_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more sites share."""
    return remove_shared_lines(read_table(spark, root, "documents"))


def quality_gains(spark: SparkSession, root: str) -> DataFrame:
    """How much more every document is like those labelled as good than like all."""
    good = read_table(spark, root, "labels").where("quality = 1")
    return score_documents(read_table(spark, root, "documents"), good)


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with nearly equal fingerprints."""
    groups = near_duplicates(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def training_matrices(spark: SparkSession, root: str) -> DataFrame:
    """All documents as packed rows of token ids; id 50256 ends a document."""
    return pack_matrices(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), end_id=50256)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words to take from every document so that sources weigh 5, 2, 1, 5, ... in the order of their names."""
    docs = read_table(spark, root, "documents")
    names = with_global_position(docs.select("source").distinct(), [F.col("source").isNull(), F.col("source")])
    weight = F.element_at(F.array(*map(F.lit, (5.0, 2.0, 1.0))), ((F.col("pos") - 1) % 3 + 1).cast("int"))
    return mix_sources(docs, names.select("source", weight.alias("weight")))
