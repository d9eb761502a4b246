"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is checkpointed to shared storage as Parquet and read back by the next, so losing an
executor recomputes at most part of one stage. The operators in ``meterhouse.llm`` document how
nulls, empty texts and duplicate rows are handled. All stages but the last preserve their input
columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from meterhouse.llm import jobs
from meterhouse.llm.exact_dedup import drop_exact_duplicates
from meterhouse.llm.jaccard_join import drop_near_duplicates
from meterhouse.llm.packing import pack_pieces
from meterhouse.llm.quality import drop_low_quality
from meterhouse.llm.substring_dedup import drop_repeated_passages
from meterhouse.llm.support.steps import scratch_steps
from meterhouse.session import start_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the dataset's labels."""
    return drop_low_quality(
        docs, jobs.train_quality_model(spark, sf_dir), jobs.SCORE_THRESHOLD
    )


def keep_one_exact_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the longest."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also appear in an earlier document and recompute ``n_chars``."""
    deduped_df = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their pieces into sequences, including the token ``ids``."""
    packed_df = pack_pieces(jobs.tokenize_documents(docs), jobs.SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", keep_one_exact_copy),
    ("ngram_jaccard_join", keep_one_near_copy),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table and return the packed pieces."""
    docs = jobs.read_table(spark, sf_dir)
    *cleaning_stages, (_, packing_stage) = STAGES
    with scratch_steps(spark, "corpus") as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return packing_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "folder", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder to write the packed pieces to")
    arguments = parser.parse_args()
    run(start_session(), arguments.folder).write.parquet(arguments.output)
