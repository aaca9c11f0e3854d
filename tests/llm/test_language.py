import numpy as np
import pytest

from tests.llm.corpus import generate_text, table
from tests.support import collect_sorted
from tillroll.llm.language import drop_rejected, fit_language_model, identify_languages

SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages. The last is written in two scripts.
LANGUAGE_SYLLABLES = [
    ("aa", "ka lo mi ren tu sha"),
    ("bb", "sch ung ber ei ö pf"),
    ("cc", "zy wq ix gy vj"),
    ("cc", "да не по ст ов"),
]
LABELLED_ROWS = [
    (
        n,
        generate_text(n, 20 + n % 60, LANGUAGE_SYLLABLES[n % 4][1]),
        LANGUAGE_SYLLABLES[n % 4][0],
    )
    for n in range(400)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "aa"),
        (1, "", "dd"),
        (2, "123", "dd"),
        (3, "no label", None),
        LABELLED_ROWS[0],
    ]
    mislabelled_rows = [
        (n, generate_text(n, 50, LANGUAGE_SYLLABLES[1][1]), "aa")
        for n in range(900, 910)
    ]
    return fit_language_model(
        table(spark, LABELLED_ROWS + edge_case_rows + mislabelled_rows, SCHEMA)
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    rows = [
        (
            n,
            generate_text(
                1000 + n, [3, 30, 300, 30_000][n // 4 % 4], LANGUAGE_SYLLABLES[n % 4][1]
            ).upper(),
        )
        for n in range(32)
    ]
    predictions = identify_languages(table(spark, rows), model)
    assert collect_sorted(predictions, "doc_id", "lang_pred", "rejected") == [
        (n, LANGUAGE_SYLLABLES[n % 4][0], False) for n in range(32)
    ]
    assert all(0 < score <= 1 for (score,) in collect_sorted(predictions, "score"))


def test_model_supports_multiple_unit_norm_centroids_per_language(model):
    assert (
        set(model.languages) == {"aa", "bb", "cc"} and model.languages.count("cc") > 1
    )
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-3)


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    known_text = LABELLED_ROWS[0][1]
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 🙂"),
        (4, generate_text(1, 80, "the of and with you")),
        (None, known_text),
        (None, known_text),
    ]
    docs = table(spark, rows)
    predictions = collect_sorted(identify_languages(docs, model))
    assert predictions[:3] == [(doc_id, "und", 0.0, True) for doc_id in (1, 2, 3)]
    assert predictions[3][1] in model.languages and predictions[3][3]
    accepted_df = drop_rejected(docs, model)
    assert (
        accepted_df.columns == docs.columns
        and collect_sorted(accepted_df, "doc_id", "text") == rows[4:]
    )


def test_bounded_sample_is_independent_of_ids_and_row_order(spark):
    renumbered_rows = [
        (-doc_id, text, lang) for doc_id, text, lang in reversed(LABELLED_ROWS)
    ]
    original_model, renumbered_model = (
        fit_language_model(table(spark, rows, SCHEMA), 10)
        for rows in (LABELLED_ROWS, renumbered_rows)
    )
    assert original_model.languages == ["aa", "bb", "cc"]
    assert np.array_equal(original_model.centroids, renumbered_model.centroids)


def test_idf_includes_unsampled_texts(spark):
    docs = table(spark, LABELLED_ROWS, SCHEMA)
    assert np.array_equal(
        fit_language_model(docs, 5).idf,
        fit_language_model(docs.repartition(7), len(LABELLED_ROWS)).idf,
    )


def test_handles_empty_inputs(spark, model):
    assert identify_languages(table(spark, []), model).count() == 0
    empty_model = fit_language_model(table(spark, [], SCHEMA))
    predictions = identify_languages(
        table(spark, [(1, "text"), (2, None)]), empty_model
    )
    assert collect_sorted(predictions) == [
        (1, "und", 0.0, False),
        (2, "und", 0.0, True),
    ]
