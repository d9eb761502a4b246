"""Predefined ``(spark, data_dir)`` jobs that run each operator on a full table, with digests.

``data_dir`` contains ``documents.parquet``, ``labels.parquet`` and ``embeddings.parquet``. The
``TOKENIZER_DIR`` environment variable points to the directory of vocabulary files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    size,
    trim,
)

from meterhouse import folders
from meterhouse.llm import bpe, packing, sharding, top_k
from meterhouse.llm.exact_dedup import find_exact_duplicates
from meterhouse.llm.jaccard_join import find_near_duplicates
from meterhouse.llm.license_notices import BASE_PHRASES, NOTICES
from meterhouse.llm.licenses import distinct_labels, scan_licenses
from meterhouse.llm.quality import QualityModel, fit_quality_model, score_quality
from meterhouse.llm.substring_dedup import remove_repeated_passages
from meterhouse.llm.support.steps import materialize
from meterhouse.llm.toxicity import fit_toxicity_model, score_toxicity
from meterhouse.session import configure_shuffle_partitions, tune_session

SEQUENCE_TOKENS, END_OF_DOCUMENT = 2048, 1
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"
# Minimum score at which a document is classified as high quality or as toxic.
SCORE_THRESHOLD = 0.3
# Folds held out from classifier training, as (remainder, modulus) of the id's CRC-32.
QUALITY_FOLD, TOXICITY_FOLD = (0, 5), (2, 4)
SHARDS = 8
# Approximate size of the fingerprint rows as a multiple of their source text size.
SHUFFLE_GROWTH = 6
EMBEDDING_SCALE = 1024
QUERY_EVERY = 100
NEIGHBOURS = 10


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a job's main table, tune the session and size shuffle partitions unless already set."""
    path = f"{data_dir}/{table_name}.parquet"
    configure_shuffle_partitions(
        tune_session(spark), lambda: SHUFFLE_GROWTH * folders.total_size(spark, path)
    )
    return spark.read.parquet(path)


def tokenize_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces for sequence packing, with token ids and their checksum."""
    tokenizer_path = _vocabulary_file(PACKING_TOKENIZER)
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "ids")


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in ``data_dir``, excluding the held-out fold."""
    labels = _read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    return fit_quality_model(read_table(spark, data_dir), labels)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position."""
    pieces = tokenize_documents(read_table(spark, data_dir))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a quarter of the labels held out."""
    docs = read_table(spark, data_dir)
    model = fit_toxicity_model(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return score_toxicity(docs, model).select(
        _prediction_columns("toxicity", TOXICITY_FOLD)
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(read_table(spark, data_dir)).drop("row_key")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards by id, and also report their assignment with nine shards."""
    content = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, data_dir).select(
        "doc_id",
        (octet_length(content).cast("long") + 1).alias("size"),
        crc32(content).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = sharding.assign_shards(records, SHARDS)
    return assigned.withColumn(
        "grown_shard", sharding.shard_for_key("doc_id", SHARDS + 1)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text with byte-level BPE, and return digests of both outputs."""
    vocabulary = bpe.Vocabulary.from_file(_vocabulary_file(BYTE_RANKS))
    return bpe.round_trip(read_table(spark, data_dir), vocabulary).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, find the ten other vectors with the highest inner product."""
    vectors = materialize(
        top_k.quantize_embeddings(
            read_table(spark, data_dir, "embeddings"), EMBEDDING_SCALE
        )
    )
    queries = vectors.filter(col("vec_id") % QUERY_EVERY == 0)
    return top_k.search(top_k.build_index(vectors), queries, NEIGHBOURS)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows found in an earlier document; return a digest of the cleaned text."""
    single_spaced = regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    digest = sha2(coalesce(trim(single_spaced), lit("")), 256).alias("kept_sha256")
    cleaned = remove_repeated_passages(read_table(spark, data_dir))
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses and its first and last base phrase positions."""
    scanned = scan_licenses(read_table(spark, data_dir), BASE_PHRASES + NOTICES)
    base_matches = F.filter("matches", lambda match: match.template < len(BASE_PHRASES))
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["start"]).alias("first_word"),
        array_max(base_matches["start"]).alias("last_word"),
        array_join(distinct_labels(base_matches), ",").alias("base_labels"),
        array_join("licenses", ",").alias("labels"),
        col("license_score").alias("score"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalization and report which document is kept."""
    digest = lower(F.hex("digest")).alias("text_sha256")
    duplicate_groups = find_exact_duplicates(read_table(spark, data_dir))
    return duplicate_groups.select("doc_id", "keep_id", "group_size", "kept", digest)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, with a fifth of the labels held out."""
    scored = score_quality(
        read_table(spark, data_dir), train_quality_model(spark, data_dir)
    )
    return scored.select(_prediction_columns("quality", QUALITY_FOLD))


def _vocabulary_file(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _is_held_out(fold: tuple[int, int]) -> Column:
    remainder, modulus = fold
    return (crc32(col("doc_id").cast("string").cast("binary")) % modulus).eqNullSafe(
        remainder
    )


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(
        ~_is_held_out(fold)
    )
    return labels.select("doc_id", col(label_col).alias("label"))


def _prediction_columns(score_col: str, fold: tuple[int, int]) -> list[Column]:
    return [
        col("doc_id"),
        _is_held_out(fold).alias("held_out"),
        col(score_col).alias("score"),
        (col(score_col) >= SCORE_THRESHOLD).cast("int").alias("predicted"),
    ]
