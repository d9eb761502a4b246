"""Tests for the built-in jobs on generated data against SQL, reference libraries and held-out labels."""

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from meterhouse.llm import jobs, statements
from tests.builders import collect_multiset
from tests.comparing import assert_same_table
from tests.llm.corpus import run_sql


@pytest.fixture(scope="module")
def data_dir(datasets):
    return datasets["tiny"]


@pytest.fixture(scope="module")
def texts(data_dir):
    columns = run_sql(data_dir, "SELECT doc_id, text FROM documents").to_pydict()
    return dict(zip(columns["doc_id"], columns["text"]))


def tokenize_texts(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(str(tokenizer_path))
    encodings = tokenizer.encode_batch(list(texts.values()), add_special_tokens=False)
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.exact_copies, statements.EXACT_DUPLICATES_SQL),
        (jobs.near_copies, statements.NEAR_DUPLICATES_SQL),
        (jobs.repeated_passages, statements.REPEATED_PASSAGES_SQL),
        (jobs.nearest_embeddings, statements.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["exact_copies", "near_copies", "repeated_passages", "nearest_embeddings"],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_same_table(job(spark, data_dir), run_sql(data_dir, statement))


def test_license_base_phrases_match_reference_sql(spark, data_dir):
    result_df = jobs.license_labels(spark, data_dir)
    assert_same_table(
        result_df.drop("labels", "score"),
        run_sql(data_dir, statements.BASE_PHRASES_SQL),
    )
    for base_labels, all_labels, score in collect_multiset(
        result_df, "base_labels", "labels", "score"
    ):
        assert set(base_labels.split(",")) - {""} <= set(all_labels.split(","))
        assert (0 < score <= 1) == bool(all_labels)


def test_token_round_trip_matches_reference_tokenizer(
    spark, data_dir, texts, vocabularies
):
    def sha256_hex(data):
        return hashlib.sha256(data).hexdigest()

    assert set(collect_multiset(jobs.token_round_trip(spark, data_dir))) == {
        (
            doc_id,
            len(ids),
            sha256_hex(np.array(ids, "<u4")),
            sha256_hex(texts[doc_id].encode()),
        )
        for doc_id, ids in tokenize_texts(
            vocabularies / "byte_bpe_50k.json", texts
        ).items()
    }


def test_packed_segment_checksums_match_token_ids(spark, data_dir, texts, vocabularies):
    expected = tokenize_texts(vocabularies / jobs.PACKING_TOKENIZER, texts)
    segments = jobs.sequence_packing(spark, data_dir).collect()
    for doc_id, start, length, checksum, doc_tokens, _, offset in segments:
        ids = np.array([*expected[doc_id], 1], "<u4")
        assert (checksum, doc_tokens) == (
            zlib.crc32(ids[start : start + length]),
            len(ids),
        )
        assert offset + length <= 2048
    assert sum(segment.length for segment in segments) == sum(
        len(ids) + 1 for ids in expected.values()
    )


def test_adding_a_shard_only_moves_documents_to_the_new_shard(spark, data_dir, texts):
    rows = jobs.document_shards(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for doc_id, size, checksum, strategy, shard, _, shard_after_resize in rows:
        content = texts[doc_id].encode()
        assert (size, checksum, strategy) == (
            len(content) + 1,
            zlib.crc32(content),
            "key",
        )
        assert shard in range(8) and shard_after_resize in (shard, 8)


@pytest.mark.parametrize(
    ("job", "label", "fold", "accuracy"),
    [
        (jobs.quality_scores, "quality", (0, 5), 0.98),
        (jobs.toxicity_scores, "toxic", (2, 4), 0.93),
    ],
    ids=["quality", "toxicity"],
)
def test_classifier_meets_held_out_accuracy(
    spark, datasets, job, label, fold, accuracy
):
    scores_pdf = job(spark, datasets["small"]).toArrow().to_pandas().set_index("doc_id")
    fold_ids = [
        zlib.crc32(str(doc_id).encode()) % fold[1] for doc_id in scores_pdf.index
    ]
    assert scores_pdf.held_out.tolist() == [fold_id == fold[0] for fold_id in fold_ids]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()

    labelled_pdf = (
        run_sql(datasets["small"], "FROM labels")
        .to_pandas()
        .join(scores_pdf, on="doc_id")
    )
    held_out_pdf = labelled_pdf[labelled_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= accuracy
