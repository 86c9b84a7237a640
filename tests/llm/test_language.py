import numpy as np
import pytest

from reelwise.llm import queries
from reelwise.llm.ftrl import Ftrl
from reelwise.llm.language import LanguageIdentifier, build_codewords, separation
from tests.llm.support import generate_text, with_conflicting_columns

LABELLED_DOCUMENT_SCHEMA = "doc_id long, text string, lang string"
# Syllables for three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["sch", "ü", "ter"],
    "cc": ["水", "火", "木"],
}


@pytest.fixture(scope="module")
def identifier(frame):
    rows = [
        (generate_text(n, 12, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for lang in SYLLABLES_BY_LANGUAGE
        for n in range(40)
    ]
    rows += [
        (generate_text(n, 12, SYLLABLES_BY_LANGUAGE["aa"]), "aa") for n in range(400)
    ] + [("zzz", None)]
    documents = frame(
        [(n, *row) for n, row in enumerate(rows)] + [(None, "q", "dd")],
        LABELLED_DOCUMENT_SCHEMA,
    )
    return LanguageIdentifier.fit(
        with_conflicting_columns(documents, "label"), max_examples=120
    )


@pytest.mark.parametrize(
    ("languages", "apart"), [(2, 1), (4, 4), (6, 16), (7, 7), (100, 8)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, apart
):
    codewords = build_codewords(languages)
    assert len(codewords) == languages and separation(codewords) >= apart
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_error_and_applies_bit_weights():
    codewords = build_codewords(4)
    model = LanguageIdentifier(
        list("abcd"), codewords, np.empty(0), np.full(codewords.shape, 1 / 7)
    )
    flipped_bit_margins = 3.0 * codewords * np.where(np.arange(7) == 2, -1, 1)
    assert model.chances(flipped_bit_margins).argmax(axis=1).tolist() == [0, 1, 2, 3]

    differing_bits = np.flatnonzero(codewords[0] != codewords[1])
    tied_margins = 3.0 * codewords[:1]
    tied_margins[0, differing_bits[:2]] *= -1
    assert model.chances(tied_margins)[0, 0] == pytest.approx(
        model.chances(tied_margins)[0, 1]
    )
    model.trust[0, differing_bits[:2]] /= 10
    assert model.chances(tied_margins)[0, 0] > 0.7


def test_predicts_language_of_held_out_documents(spark, corpus):
    predicted = queries.predicted_languages(spark, corpus.folder)
    rows = predicted.join(corpus.documents.select("doc_id", "lang"), "doc_id").collect()
    assert len(rows) == corpus.documents.count()
    assert all(0 <= row.score <= 1 for row in rows)
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) >= 0.97


def test_predict_handles_edge_case_rows(frame, identifier):
    long_text = f"{generate_text(1, 500, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(1, 100_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    texts = [
        None,
        "",
        "12 + 3",
        generate_text("x", 9, SYLLABLES_BY_LANGUAGE["cc"]),
        long_text,
        "qqq",
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, "KALO MIKA LOMI")]
    documents = with_conflicting_columns(frame(rows), "lang_pred", "score", "lang")
    predictions = identifier.predict(documents).collect()
    assert {(row.lang_pred, row.score, row.ambiguous) for row in predictions[:3]} == {
        ("und", 0, True)
    }
    confident_predictions = [
        (row.lang_pred, row.ambiguous) for row in predictions[3:] if row.doc_id != 5
    ]
    assert confident_predictions == [
        ("cc", False),
        ("bb", False),
        ("cc", False),
        ("aa", False),
    ]
    assert (
        predictions[5].ambiguous and predictions[5].lang_pred in SYLLABLES_BY_LANGUAGE
    )
    assert identifier.predict(frame([])).collect() == []


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "ka", "aa")], ("aa", 1))]
)
def test_fit_with_fewer_than_two_languages(frame, rows, expected):
    identifier = LanguageIdentifier.fit(
        frame(rows, LABELLED_DOCUMENT_SCHEMA), learner=Ftrl(epochs=1)
    )
    assert identifier.predict(frame([(1, "lo")])).first()[2:4] == expected
