from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from pricetide.llm import jobs
from tests.llm.corpus import index_by_id, with_conflicting_columns
from tests.support import assert_same_rows, losing_shuffle_output

JOBS = [
    jobs.near_duplicates,
    jobs.source_mix,
    jobs.quality_scores,
    jobs.main_texts,
    jobs.token_round_trips,
    jobs.exact_duplicates,
    jobs.nearest_vectors,
    jobs.repeated_passages,
    jobs.url_verdicts,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_empty_output(spark, no_corpus_dir, job):
    assert job(spark, no_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "job",
    [
        jobs.near_duplicates,
        jobs.source_mix,
        jobs.exact_duplicates,
        jobs.repeated_passages,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny_dir, job):
    expected = job(spark, tiny_dir).toArrow()
    with losing_shuffle_output(spark) as losses:
        assert_same_rows(job(spark, tiny_dir), expected)
    assert losses


def test_each_stage_output_matches_its_standalone_job(spark, holed_dir, tmp_path):
    result_df = corpus_pipeline.run(spark, holed_dir, str(tmp_path))
    stage_checks = [
        (jobs.quality_scores, lambda row: row.predicted),
        (jobs.exact_duplicates, lambda row: row.kept),
        (jobs.near_duplicates, lambda row: row.doc_id == row.component_id),
        (jobs.source_mix, lambda row: row.copies),
    ]
    docs_by_id, input_dir = (
        index_by_id(jobs.read_corpus_table(spark, holed_dir)),
        holed_dir,
    )
    for (name, _), (job, get_copy_count) in zip(corpus_pipeline.STAGES, stage_checks):
        expected = Counter(
            {
                docs_by_id[row.doc_id]: get_copy_count(row)
                for row in job(spark, input_dir).collect()
            }
        )
        stage_df, input_dir = spark.read.parquet(str(tmp_path / name)), str(
            tmp_path / f"after_{name}"
        )
        assert Counter(stage_df.collect()) == +expected and set(expected.values()) != {
            1
        }
        stage_df.write.parquet(f"{input_dir}/documents.parquet")
    assert Counter(result_df.drop("ids").collect()) == Counter(
        jobs.token_round_trips(spark, input_dir).collect()
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, tiny_dir, tmp_path):
    docs_df = jobs.read_corpus_table(spark, tiny_dir)
    null_id_df = docs_df.selectExpr(
        "null", "reverse(text)", "null", "null", "null"
    ).limit(20)
    docs_df = with_conflicting_columns(docs_df.union(docs_df).union(null_id_df))
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    jobs.read_corpus_table(spark, tiny_dir, "labels").write.parquet(
        str(tmp_path / "labels.parquet")
    )

    result_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    deduped_df, mixed_df = (
        spark.read.parquet(str(tmp_path / "out" / name))
        for name in ("simhash_near_dedup", "mix_sources")
    )
    assert deduped_df.count() == deduped_df.select("text").distinct().count() > 100
    assert mixed_df.columns == docs_df.columns and result_df.count() == mixed_df.count()
