import pyarrow as pa
import pytest

from tests.helpers import collect_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, read_table, random_text
from tillhouse.llm import queries
from tillhouse.llm.language import fit_dictionaries, identify_language

# Alphabets of two synthetic test languages.
ALPHABETS = {"aa": "aklm", "oo": "oörst"}


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [
        (lang, random_text(seed, 200, letters=letters))
        for lang, letters in ALPHABETS.items()
        for seed in range(20)
    ]
    rows += [rows[0], (None, "no language"), ("silent", None), ("silent", "12 34")]
    corpus = make_documents(
        spark,
        [(1, text) for _, text in rows],
        lang=pa.array([lang for lang, _ in rows]),
    )
    return fit_dictionaries(corpus, max_examples=15, size=8000)


def predict_languages(spark, rows, dictionaries):
    predictions_df = make_documents(spark, rows).select(
        "text", identify_language("text", dictionaries).alias("found")
    )
    assert predictions_df.count() == len(rows)
    return dict(collect_tuples(predictions_df))


def test_dictionaries_respect_size_limit(dictionaries):
    assert list(dictionaries) == list(ALPHABETS) and all(
        7900 < len(dictionary) <= 8000 for dictionary in dictionaries.values()
    )


def test_identifies_known_languages_and_rejects_unknown(spark, dictionaries):
    texts = {
        lang: random_text("unseen", 150, letters=letters)
        for lang, letters in (ALPHABETS | {"und": "абвгдежз"}).items()
    }
    predictions = predict_languages(
        spark, list(enumerate(texts.values())), dictionaries
    )
    assert all(
        predictions[text]["language"] == lang
        and predictions[text]["closest"] in ALPHABETS
        for lang, text in texts.items()
    )


def test_tie_resolves_to_first_language_and_is_rejected(spark):
    (prediction,) = predict_languages(
        spark, [(1, "the same words")], dict.fromkeys("ab", b"the  same  words  ")
    ).values()
    assert prediction == {"closest": "a", "margin": 0, "score": 0, "language": "und"}


def test_held_out_accuracy_on_sample(spark, sample_folder):
    true_labels = dict(read_table(sample_folder, "documents", "doc_id", "lang"))
    predictions = collect_tuples(
        queries.languages(spark, sample_folder).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    assert (
        sum(true_labels[doc_id] == lang for doc_id, lang in predictions)
        >= 0.97 * len(predictions)
        > 150
    )


def test_handles_edge_case_rows(spark, dictionaries):
    for text, prediction in predict_languages(
        spark, [*EDGE_CASE_ROWS, (9, "12 € ?")], dictionaries
    ).items():
        assert (prediction["closest"] == "und") == (
            not any(map(str.isalpha, text or ""))
        )
        assert 0 <= prediction["score"] <= (prediction["closest"] != "und")


def test_handles_empty_training_set(spark):
    empty_dictionaries = fit_dictionaries(
        make_documents(spark, [], lang=pa.array([], pa.string()))
    )
    assert predict_languages(spark, [(1, "words")], empty_dictionaries)["words"][
        "closest"
    ] == "und" and not predict_languages(spark, [], empty_dictionaries)
