from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents
from trendlake.llm import (
    decontamination,
    mixing,
    quality,
    simhash,
    token_records,
    topics,
)
from trendlake.llm.corpus import read_table
from trendlake.session import materialize

pytestmark = pytest.mark.concurrent


def ids(df) -> set[int]:
    return {row.doc_id for row in df.select("doc_id").collect()}


def sample_documents(docs):
    return mixing.sample_profiles(topics.profile_documents(docs)).filter(
        "copies > 0 AND doc_id IS NOT NULL"
    )


def test_each_stage_consumes_previous_stage_output(spark, sample_dir, encode, tmp_path):
    labels, benchmark, docs = (
        read_table(spark, sample_dir, name)
        for name in ("labels", "benchmark", "documents")
    )
    outputs = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        outputs.append(materialize(stage(spark, outputs[-1], sample_dir)))
        assert outputs[-1].dtypes == docs.dtypes and set(outputs[-1].collect()) < set(
            outputs[-2].collect()
        )
    _, filtered, deduplicated, decontaminated, mixed = outputs
    assert ids(filtered) == ids(quality.evaluate_quality(docs, labels).filter("kept"))
    assert ids(deduplicated) == {
        row.component_id for row in simhash.find_near_duplicates(filtered).collect()
    }
    assert ids(decontaminated) == ids(deduplicated) - ids(
        decontamination.find_matches(docs, benchmark)
    )

    session = spark.newSession()
    session.conf.set(corpus_pipeline.TOKEN_FOLDER_SETTING, str(tmp_path))
    assert ids(corpus_pipeline.run(session, sample_dir)) == ids(mixed)
    written = dict(
        token_records.read_records(spark, str(tmp_path))
        .select("doc_id", "ids")
        .collect()
    )
    assert written == {row.doc_id: [*encode(row.text), 0] for row in mixed.collect()}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_return_expected_rows_for_edge_cases_and_empty_input(
    spark, sample_dir, name, rows
):
    docs = make_documents(spark, rows)
    actual = materialize(dict(corpus_pipeline.STAGES)[name](spark, docs, sample_dir))
    get_expected_ids = {
        "quality_rules": lambda: [-9, 6, 6, 7, 2**62],
        "simhash_near_dedup": lambda: [-9, 1, 4, 5, 6, 2**62],
        "decontamination": lambda: [row[0] for row in rows if row[0] is not None],
        "source_mixing": lambda: [row[0] for row in sample_documents(docs).collect()],
        "token_records": lambda: [row[0] for row in rows],
    }[name]
    assert Counter(row.doc_id for row in actual.collect()) == Counter(
        get_expected_ids() if rows else []
    )
    if name != "token_records":
        assert actual.dtypes == docs.dtypes and set(actual.collect()) <= set(
            docs.collect()
        )
