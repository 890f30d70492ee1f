import pytest

import corpus_pipeline
from tests.building import frame
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import documents, prose
from tickframe.llm.queries import read_table
from tickframe.workspace import materialize

BENCHMARK_QUESTION = prose(900, 30)
CLEAN_DOCS = [(doc_id, prose(doc_id, 400), "abc"[doc_id % 3]) for doc_id in range(48)]
# The insult is synthetic test data.
INJECTED_DOCS = [
    (100, prose(100, 50) + " you worthless idiot", "a"),
    (101, CLEAN_DOCS[0][1], "b"),
    (102, CLEAN_DOCS[1][1] + " more", "b"),
    (103, f"{prose(103, 50)} {BENCHMARK_QUESTION} {prose(104, 50)}", "c"),
    (104, None, None),
    (105, "", "a"),
    CLEAN_DOCS[2],
]


@pytest.fixture
def data_dir(spark, tmp_path):
    def write_inputs(rows: list[tuple]) -> str:
        documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
        frame(
            spark, [(1, BENCHMARK_QUESTION)], "item_id long, text string"
        ).write.parquet(str(tmp_path / "benchmark.parquet"))
        frame(spark, [(1, 0), (2, 0)], "doc_id long, toxic int").write.parquet(
            str(tmp_path / "labels.parquet")
        )
        return str(tmp_path)

    return write_inputs


def test_stages_drop_expected_documents_and_encode_mixed_output(spark, data_dir):
    input_dir = data_dir(CLEAN_DOCS + INJECTED_DOCS)
    results = [read_table(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], input_dir)))
    assert all(result.schema == results[0].schema for result in results[:-1])
    _, non_toxic, deduped, decontaminated, mixed, encoded = (
        [row[0] for row in to_sorted_tuples(df, "doc_id")] for df in results
    )
    assert non_toxic == sorted([*range(48), 2, 101, 102, 103, 104, 105])
    assert deduped == [*range(48), 103, 104]
    assert decontaminated == [*range(48), 104]
    assert [sum(doc_id % 3 == source for doc_id in mixed) for source in range(3)] == [
        30,
        12,
        6,
    ]
    assert encoded == mixed


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir([])).isEmpty()
