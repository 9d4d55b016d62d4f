"""Test jobs against their reference SQL and run the pipeline end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from biotally.llm import jobs, statements
from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import make_documents_df, make_random_text, with_clashing_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.url_verdicts, statements.URL_VERDICTS_SQL),
        (jobs.quality_verdicts, statements.QUALITY_VERDICTS_SQL),
    ],
    ids=["url_verdicts", "quality_verdicts"],
)
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    assert_matches_sql(job(spark, data_dir), data_dir, statement)


def test_quality_policy_agrees_with_labels(spark, data_dir):
    verdicts_df = jobs.quality_verdicts(spark, data_dir).filter("n_words >= 50")
    labelled_df = verdicts_df.join(jobs.read(spark, data_dir, "labels"), "doc_id")
    agreement_counts = Counter(
        row.kept == bool(row.quality) for row in labelled_df.collect()
    )
    assert agreement_counts[False] <= 0.01 * agreement_counts[True]


def test_spans_are_sorted_by_kind_then_start(spark, tmp_path):
    # These addresses are synthetic.
    docs = make_documents_df(spark, [(1, "10.0.0.1 a@b.org c@d.org"), (2, None)])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spans_df = jobs.personal_data_spans(spark, str(tmp_path))
    assert collect_sorted_rows(
        spans_df.filter("base_sha256 = sha2(spans, 256)").drop("base_sha256")
    ) == [
        (1, 2, 1, 0, 0, "email:9:16,email:17:24,ip:0:8"),
        (2, 0, 0, 0, 0, ""),
    ]


def test_pipeline_applies_every_stage(spark, tmp_path):
    original = make_random_text(1, 300)
    passage = make_random_text(2, 100)
    data = [
        (1, original, "a"),
        (1, original, "a"),
        (2, original + " nearly", "a"),
        (3, f"{make_random_text(3, 100)}\n{passage}", "a"),
        (4, f"{passage}\n{make_random_text(4, 50)}", "b"),
        (5, "too short", "a"),
        (6, None, None),
        (None, make_random_text(7, 50), None),
    ]
    docs = make_documents_df(
        spark,
        [(doc_id, text, None, source, None) for doc_id, text, source in data],
        SCHEMA,
    )
    with_clashing_columns(docs).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = corpus_pipeline.run(spark, str(tmp_path)).collect()
    copies_by_doc = Counter(chunk.doc_id for chunk in chunks if chunk.start == 0)
    # Of the 600-word budget, the two 50-word sources are each upsampled 3x, and source "a" supplies 300 of its 500.
    assert (copies_by_doc.pop(4), copies_by_doc.pop(None)) == (3, 3)
    assert copies_by_doc and copies_by_doc <= Counter([1, 3])
    assert max(chunk.doc_tokens for chunk in chunks if chunk.doc_id == 4) < 200


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents_df(spark, [], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
