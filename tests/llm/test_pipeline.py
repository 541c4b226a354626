from collections import Counter

import pytest

import corpus_pipeline
from candleflow.llm.bpe import read_ranks
from candleflow.llm.tables import read_table
from candleflow.runtime import scratch_table
from tests.llm.corpora import documents, replace_random_words, make_edge_case_rows
from tests.llm.test_bpe import make_tiktoken_encoding


def run_pipeline_stages(spark, docs_df, data_dir):
    outputs = {}
    for stage_name, stage in corpus_pipeline.STAGES:
        outputs[stage_name] = docs_df = scratch_table(
            stage(spark, docs_df, data_dir), stage_name
        )
    return outputs


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


def test_each_stage_consumes_previous_stage_output(spark, folder):
    labelled_df = read_table(spark, folder, "documents").join(
        read_table(spark, folder, "labels"), "doc_id"
    )
    high_quality_rows = (
        labelled_df.filter("quality = 1 AND n_chars BETWEEN 1500 AND 3000")
        .orderBy("doc_id")
        .take(3)
    )
    first, second, third = (row.text for row in high_quality_rows)
    # Synthetic texts: a duplicate, a near-duplicate and a low-quality document.
    synthetic_texts = [
        first.replace(" ", "  ", 1),
        replace_random_words(second, 1, 0),
        third.replace(" ", "### "),
    ]
    rows = [
        (doc_id, text, None)
        for doc_id, text in enumerate([first, second, third, *synthetic_texts])
    ]
    docs_df = documents(spark, [*rows, rows[2], *make_edge_case_rows()])
    outputs = run_pipeline_stages(spark, docs_df, folder)

    def get_remaining_ids(stage_name):
        return sorted(
            row.doc_id for row in outputs[stage_name].filter("doc_id < 100").collect()
        )

    assert get_remaining_ids("filter_quality") == [0, 1, 2, 2, 3, 4]
    assert get_remaining_ids("remove_copies") == [0, 1, 2, 4]
    assert get_remaining_ids("remove_near_copies") == [0, 1, 2]
    *intermediate_dfs, tokens_df = outputs.values()
    assert all(df.dtypes == docs_df.dtypes for df in intermediate_dfs)
    decode = make_tiktoken_encoding(read_ranks()).decode
    assert Counter(
        (row.doc_id, decode(row.token_ids)) for row in tokens_df.collect()
    ) == Counter((row.doc_id, row.text) for row in outputs["mix_sources"].collect())


def test_downstream_stages_handle_null_and_empty_texts(spark, folder):
    docs_df = documents(
        spark, [(1, None, None), (2, "", None), (2, "", None), (None, None, "web")]
    )
    id_counts_by_stage = {
        stage_name: Counter(
            row.doc_id for row in stage(spark, docs_df, folder).collect()
        )
        for stage_name, stage in corpus_pipeline.STAGES[1:]
    }
    input_id_counts = {1: 1, 2: 2, None: 1}
    assert list(id_counts_by_stage.values()) == [
        {1: 1},
        input_id_counts,
        {},
        input_id_counts,
    ]


def test_every_stage_handles_empty_input(spark, folder):
    assert all(
        df.isEmpty()
        for df in run_pipeline_stages(spark, documents(spark, []), folder).values()
    )


def test_end_to_end_run_upsamples_some_documents_and_drops_others(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    id_counts = Counter(
        row.doc_id for row in corpus_pipeline.run(spark, data_dir).collect()
    )
    assert 1 < max(id_counts.values()) <= 3
    assert 0 < len(id_counts) < read_table(spark, data_dir, "documents").count()
