import pytest

import corpus_pipeline
from emberwatch.llm.corpus import stored
from tests.llm.texts import make_edge_case_documents, prose, table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(lake, texts: list[tuple], labels: list[tuple]) -> None:
    rows = [
        (doc_id, text, "en", "ab"[len(text or "") % 2], len(text or ""))
        for doc_id, text in texts
    ]
    lake.table("documents").replace(table(lake.spark, rows, DOCUMENTS_SCHEMA))
    lake.table("labels").replace(
        table(lake.spark, labels, "doc_id bigint, quality int")
    )


def test_each_stage_processes_previous_stage_output(spark, lake):
    # The low-quality text and the email address are synthetic test data.
    texts = {
        i: prose(50 + i) if i % 5 else prose(i).replace(" ", "$$ ") for i in range(100)
    }
    texts |= {
        101: texts[1],
        102: texts[2].replace("\n", " "),
        103: prose(5) + "me@example.org",
    }
    write_corpus(
        lake,
        [*texts.items(), *make_edge_case_documents()],
        [(i, int(i % 5 > 0)) for i in range(60)],
    )
    docs, outputs = lake.read("documents"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, lake.folder)
        assert result.dtypes == docs.dtypes
        docs = stored(result, name)
        outputs[name] = {row.doc_id: row for row in docs.collect()}

    clean_ids = {doc_id for doc_id in texts if doc_id % 5}
    assert outputs["quality"].keys() & texts.keys() == clean_ids
    assert outputs["near_duplicates"].keys() & texts.keys() == clean_ids - {101, 102}
    assert outputs["personal_data"].keys() == outputs["near_duplicates"].keys()
    masked = outputs["personal_data"][103]
    assert (masked.text, masked.n_chars) == (prose(5) + "[EMAIL]", len(masked.text))
    assert outputs["mixing"].items() <= outputs["personal_data"].items()
    assert len(outputs["mixing"]) / len(outputs["personal_data"]) == pytest.approx(
        0.5, abs=0.25
    )
    pieces = corpus_pipeline.pack_sequences(spark, docs, lake.folder).collect()
    assert {piece.doc_id for piece in pieces} == outputs["mixing"].keys()


def test_empty_corpus_produces_empty_output(spark, lake):
    write_corpus(lake, [], [])
    assert corpus_pipeline.run(spark, lake.folder).isEmpty()
