"""Jobs over a folder of tables: each reads whole tables, applies one operator and returns its full result.

The folder holds `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality, toxic) and
`embeddings` (vec_id, embedding) as Parquet. Files that executors write go to the session's shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import (byte_pairs, licenses, neighbours, packing, personal, pieces, quality, secrets, simhash,
                          token_store, toxicity, vector_codes, whitening)
from wardflow.llm.columns import join_spans
from wardflow.llm.tokens import read_vocabulary
from wardflow.session import shared_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A third of the ids is held out: their labels are never learned from."""
    docs = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = toxicity.fit(docs, table(spark, folder, "labels").where(~held_out))
    return model.score(docs.select("doc_id", "text"), "text", "score").select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document: one row per document and notice."""
    return licenses.find(table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, as counts, a digest of the known shapes' spans and all spans."""
    return secrets.digests(secrets.scan(table(spark, folder, "documents")))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash.groups(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 ids: one row per piece."""
    return packing.pack(table(spark, folder, "documents"), read_vocabulary())


def piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded with a piece vocabulary and decoded again: ids, counts, checksum and whether it came back."""
    return pieces.encode(table(spark, folder, "documents"), *pieces.read_pieces())


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written to token shards and read back: one row per document."""
    target = f"{shared_dir(spark)}/token-shards/{uuid.uuid4().hex}"
    manifest = token_store.write_store(table(spark, folder, "documents"), target, read_vocabulary())
    return token_store.read_store(spark, manifest)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    return quality.judge(table(spark, folder, "documents"), table(spark, folder, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def personal_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as counts, a digest of the plain kinds' spans and all spans."""
    plain = F.filter("found", lambda s: s["kind"].isin(*personal.KINDS[:4]))
    return personal.find(table(spark, folder, "documents")).select(
        "doc_id", *[f"n_{k}" for k in personal.KINDS], F.sha2(join_spans(plain), 256).alias("base_sha256"),
        join_spans(F.col("found")).alias("spans"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector along the four leading components of the distinct vectors' covariance."""
    return whitening.whiten(table(spark, folder, "embeddings"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector as an eight-part code, with its error and its label's."""
    return vector_codes.compress(table(spark, folder, "embeddings"))


def byte_pair_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    return byte_pairs.digests(table(spark, folder, "documents"), byte_pairs.read_ranks())
