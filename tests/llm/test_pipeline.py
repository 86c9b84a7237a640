import pytest

import corpus_pipeline
from reelwise.llm import bpe
from reelwise.llm.corpus import load_production_vocabulary
from tests.llm.support import generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture
def stage_outputs(monkeypatch):
    """Capture the DataFrame that `run` materialises after each stage, in order."""
    outputs = []
    original_write = corpus_pipeline.written_copy

    def write_and_record(df):
        outputs.append(original_write(df))
        return outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "written_copy", write_and_record)
    return outputs


def test_each_stage_consumes_previous_stage_output(
    spark, frame, tmp_path, stage_outputs
):
    # The low-quality uppercase text and the email address are synthetic test data.
    texts = {n: generate_text(n, 60) for n in range(80)}
    texts |= {n: texts[n].upper().replace(" ", "!! ") for n in range(0, 80, 4)}
    labels = [(n, int(n % 4 > 0), None) for n in range(60)]
    texts |= {
        101: texts[1],
        102: texts[2] + " more",
        103: generate_text(103, 60) + " to a.b@example.com",
    }
    texts |= {104: generate_text(104, 30_000), 105: None, 106: ""}
    rows = [(n, text, None, [None, "a"][n % 2], None) for n, text in texts.items()]
    conflicting_columns = ["score", "kept", "spans", "copies", "token_ids", "n_tokens"]
    documents = with_conflicting_columns(
        frame([*rows, rows[3]], DOCUMENT_SCHEMA), *conflicting_columns
    )
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    frame(labels, LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))

    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert all(output.columns == documents.columns for output in stage_outputs[:-1])
    filtered, deduplicated, redacted, mixed = (
        sorted((row.doc_id, row.text) for row in output.collect() if row.text)
        for output in stage_outputs[:-1]
    )
    clean_ids = [n for n in range(80) if n % 4]
    assert [doc_id for doc_id, _ in filtered] == sorted(
        [*clean_ids, 3, 101, 102, 103, 104]
    )
    assert deduplicated == [
        (doc_id, texts[doc_id]) for doc_id in [*clean_ids, 103, 104]
    ]
    assert redacted == [
        (doc_id, text.replace("a.b@example.com", "[EMAIL]"))
        for doc_id, text in deduplicated
    ]
    assert set(mixed) <= set(redacted) and len(mixed) > len(redacted)
    decoded = bpe.decode(tokens, load_production_vocabulary()).filter("n_tokens > 0")
    assert sorted(decoded.select("doc_id", "decoded").collect()) == mixed


def test_empty_corpus_returns_no_rows(spark, frame, tmp_path):
    frame([], DOCUMENT_SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    frame([], LABEL_SCHEMA).write.parquet(str(tmp_path / "labels.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
