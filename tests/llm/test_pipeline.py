"""End-to-end pipeline tests on a synthetic corpus with a targeted case for each stage."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from tests.builders import collect_multiset
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    add_conflicting_columns,
    documents,
    labels,
    prose,
    words,
)

CLEAN_DOC_IDS = range(60)
EXACT_COPY = 101
NEAR_COPY = 102
BORROWER = 103
PATCHWORK = 104

pytestmark = pytest.mark.usefixtures("vocabularies")


def table(spark, rows):
    columns = {"lang": lit(None).cast("string"), "n_chars": length("text").cast("long")}
    return documents(spark, rows).withColumns(columns)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    clean = [prose(rng, 6) for _ in CLEAN_DOC_IDS]
    # Synthetic low-quality documents.
    low_quality = [(200 + n, "!! $$ ".join(words(rng, 40)).upper()) for n in range(20)]
    duplicates = [
        (EXACT_COPY, clean[0].replace(" ", "", 1)),
        (NEAR_COPY, f"{clean[1]} The end."),
        (BORROWER, f"{prose(rng, 6)}\n{clean[2]}"),
        (PATCHWORK, f"{clean[3]}\n{clean[4]}"),
    ]
    return [
        *enumerate(clean),
        (5, clean[5]),
        *low_quality,
        *duplicates,
        (300, None),
        (301, ""),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    table(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    labels_df = labels(spark, [(doc_id, int(doc_id < 200)) for doc_id, _ in rows])
    labels_df.withColumnRenamed("label", "quality").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, rows, data_dir):
    docs, dropped_ids = add_conflicting_columns(table(spark, rows)), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = spark.createDataFrame(stage(spark, docs, data_dir).toArrow())
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            sorted(
                n
                for (n,) in (
                    collect_multiset(docs, "doc_id")
                    - collect_multiset(output_df, "doc_id")
                ).elements()
            )
        )
        docs = output_df
    assert dropped_ids == [
        [*range(200, 220), 300, 301],
        [5, EXACT_COPY],
        [NEAR_COPY],
        [PATCHWORK],
    ]

    texts = dict(rows)
    texts[BORROWER] = texts[BORROWER].removesuffix(f"\n{texts[2]}")
    expected = Counter((n, texts[n], len(texts[n])) for n in [*CLEAN_DOC_IDS, BORROWER])
    assert collect_multiset(docs, "doc_id", "text", "n_chars") == expected


def test_run_packs_documents_that_pass_all_stages(spark, data_dir):
    pieces = corpus_pipeline.run(spark, data_dir)
    has_all_ids = "octet_length(ids) = 4 * doc_tokens"
    assert collect_multiset(pieces, "doc_id", has_all_ids) == {
        (n, True): 1 for n in [*CLEAN_DOC_IDS, BORROWER]
    }


@pytest.mark.parametrize("given", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(
    spark, data_dir, name, stage, given
):
    ids = collect_multiset(
        stage(spark, add_conflicting_columns(table(spark, given)), data_dir), "doc_id"
    )
    assert not ids - Counter((doc_id,) for doc_id, _ in given)
    if given and name != "quality_classifier":
        counts = {
            "exact_dedup": 5,
            "ngram_jaccard_join": 8,
            "substring_dedup": 9,
            "packing": 9,
        }
        assert ids.total() == counts[name]
