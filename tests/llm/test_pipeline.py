import numpy as np
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import replace_random_words, generate_text, table
from tests.support import collect_sorted, write_parquet
from tillroll.llm.queries import END_OF_DOCUMENT_ID, TOKENIZER_FILE
from tillroll.llm.tokens import resolve_tokenizer_path
from tillroll.runtime.scratch import write_and_reload

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = generate_text(101, 25)
PASSAGE = generate_text(102, 51)
CLEAN_TEXTS = {
    **{doc_id: generate_text(doc_id, 150) for doc_id in range(30)},
    30: generate_text(30, 20_000),
    None: generate_text(31, 90),
}
BAD_TEXTS = {
    40: None,
    41: "",
    42: "1 2 3",
    43: generate_text(43, 150, "щи бы фу"),
    50: CLEAN_TEXTS[0],
    51: replace_random_words(CLEAN_TEXTS[1], 1, 2),
    60: f"{generate_text(60, 80)}.{PASSAGE}",
    61: f"{PASSAGE}!{generate_text(61, 80)}",
    70: f"{generate_text(70, 80)} {QUESTION}",
}
ROWS = [
    (
        doc_id,
        text,
        None if doc_id in (5, 43) else "aa",
        None if doc_id == 6 else "web",
        None if not text else len(text),
    )
    for doc_id, text in [*CLEAN_TEXTS.items(), *BAD_TEXTS.items(), (2, CLEAN_TEXTS[2])]
]


@pytest.fixture
def data_dir(tmp_path):
    write_parquet(
        tmp_path / "benchmark.parquet",
        [(1, QUESTION)],
        StructType.fromDDL("item_id long, text string"),
    )
    write_parquet(tmp_path / "documents.parquet", [], StructType.fromDDL(SCHEMA))
    return str(tmp_path)


def test_each_stage_removes_expected_documents_and_passages(spark, data_dir):
    rows, dropped_ids_by_stage = ROWS, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = write_and_reload(
            stage(spark, table(spark, rows, SCHEMA), data_dir), name
        )
        assert output_df.schema == StructType.fromDDL(SCHEMA)
        input_doc_ids, rows = {row[0] for row in rows}, collect_sorted(output_df)
        dropped_ids_by_stage.append(input_doc_ids - {row[0] for row in rows})
    assert dropped_ids_by_stage == [{40, 41, 42, 43}, {50, 51}, set(), {70}]
    expected = {
        **CLEAN_TEXTS,
        60: f"{generate_text(60, 80)}.",
        61: f"!{generate_text(61, 80)}",
    }
    assert len(rows) == len(expected) and {row[0]: row[1] for row in rows} == expected
    assert all(n_chars == len(text) for _, text, _, _, n_chars in rows)
    pieces = corpus_pipeline.pack_sequences(spark, table(spark, rows, SCHEMA), data_dir)
    assert {doc_id for (doc_id,) in collect_sorted(pieces, "doc_id")} == set(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_later_stages_keep_null_and_empty_texts(spark, data_dir, name, stage):
    rows = [
        (1, "", None, None, 0),
        (1, "", None, None, 0),
        (None, None, None, None, None),
    ]
    assert collect_sorted(
        stage(spark, table(spark, rows, SCHEMA), data_dir), "doc_id"
    ) == [(1,), (1,), (None,)]


def test_published_sequences_contain_token_ids_of_published_documents(
    spark, data_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-2:])
    write_parquet(tmp_path / "documents.parquet", ROWS, StructType.fromDDL(SCHEMA))
    corpus_pipeline.publish(spark, data_dir, f"{tmp_path}/out")
    documents = collect_sorted(
        spark.read.parquet(f"{tmp_path}/out/documents"), "doc_id", "text"
    )
    assert {row[0] for row in ROWS} - {doc_id for doc_id, _ in documents} == {70}

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILE))
    expected = []
    for doc_id, text in documents:
        token_ids = [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            END_OF_DOCUMENT_ID,
        ]
        expected += [
            (doc_id, token_ids[max(end - 1024, 0) : end])
            for end in range(len(token_ids), 0, -1024)
        ]
    actual = []
    for sequence in spark.read.parquet(f"{tmp_path}/out/sequences").collect():
        token_ids = np.frombuffer(sequence.ids, "<u4")
        assert len(token_ids) <= 1024
        actual += zip(
            sequence.doc_ids,
            (piece.tolist() for piece in np.split(token_ids, sequence.offsets[1:])),
            strict=True,
        )
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_corpus_produces_no_sequences(spark, data_dir):
    assert corpus_pipeline.run(spark, data_dir).count() == 0
