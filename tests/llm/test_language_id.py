import pyarrow.parquet as pq
import pytest

from tabsheaf.llm.language_id import (
    fit_language_model,
    filter_by_language_score,
    predict_language,
)
from tabsheaf.llm.queries import document_languages
from tests.llm.made_up import (
    make_documents_df,
    get_executed_plan,
    generate_text,
    make_texts_df,
    with_conflicting_columns,
)

# Synthetic languages labeled with real language codes. Languages in the same family differ by only a few syllables.
SYLLABLES = {
    "es": "la el de que os as ar ción ñe".split(),
    "pt": "la el de que os as ar ção nhe".split(),
    "it": "la el de que os as ar zio gne".split(),
    "da": "en er og det til for sk øj".split(),
    "no": "en er og det til for sk øy".split(),
    "unlisted": "да не ко ми ру ст".split(),
}


def make_corpus(seeds, n_words=60):
    rows = (
        (seed, generate_text(f"{lang}{seed}", n_words, SYLLABLES[lang]), lang)
        for seed in seeds
        for lang in SYLLABLES
    )
    return [(*row, "web") for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "es", None),
        (2, "123", "digits", None),
        (None, "no label", None, None),
    ]
    duplicate_rows = make_corpus([0])[:1] * 500
    return fit_language_model(
        with_conflicting_columns(
            make_documents_df(
                spark, make_corpus(range(150)) + invalid_rows + duplicate_rows
            )
        ),
        100,
    )


def test_distinguishes_related_languages_on_held_out_texts(spark, model):
    assert sorted(model.families) == [["da", "no"], ["es", "it", "pt"], ["unlisted"]]
    assert sorted(len(classifier.weights) for classifier in model.within) == [0, 1, 3]
    predictions = predict_language(
        make_documents_df(spark, make_corpus(range(1000, 1100))), model
    ).collect()
    assert sum(row.lang_pred == row.lang for row in predictions) >= 0.99 * len(
        predictions
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_model_weights_are_independent_of_batch_size(spark, configure):
    def fit_weights():
        model = fit_language_model(make_documents_df(spark, make_corpus(range(20))))
        return [
            classifier.weights.tobytes()
            for classifier in (model.between, *model.within)
        ]

    baseline_weights = fit_weights()
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    assert fit_weights() == baseline_weights


def test_prediction_uses_full_text_and_ignores_case_and_adjacent_rows(spark, model):
    mixed_text = (
        generate_text(1, 2000, SYLLABLES["da"])
        + " "
        + generate_text(2, 200_000, SYLLABLES["pt"])
    )
    short_text = generate_text(3, 5, SYLLABLES["no"])
    docs_df = make_texts_df(
        spark, [mixed_text, short_text, "la", short_text, "og", short_text.upper()]
    ).coalesce(1)
    predictions = (
        predict_language(docs_df, model).select("lang_pred", "score").collect()
    )
    assert (
        predictions[0].lang_pred == "pt"
        and predictions[1] == predictions[3] == predictions[5]
    )


def test_handles_edge_case_rows(spark, model):
    valid_text = generate_text(1, 80, SYLLABLES["it"])
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 … 😀"),
        (None, valid_text),
        (4, valid_text),
        (4, valid_text),
    ]
    docs_df = with_conflicting_columns(make_texts_df(spark, rows), "guess", "score")
    predictions = predict_language(docs_df, model).collect()
    assert [(row.lang_pred, row.score > 0) for row in predictions] == [
        ("und", False)
    ] * 3 + [("it", True)] * 3
    assert filter_by_language_score(docs_df, model).collect() == docs_df.collect()[3:]
    assert (
        predict_language(make_texts_df(spark, ["字"]), model).first().lang_pred
        in SYLLABLES
    )
    assert predict_language(make_texts_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("labelled", "expected"), [([], ("und", 0)), ([(1, "abc", "en", None)], ("en", 1))]
)
def test_handles_fewer_than_two_training_languages(spark, labelled, expected):
    model = fit_language_model(make_documents_df(spark, labelled))
    docs_df = make_texts_df(spark, ["some text", "42"])
    assert predict_language(docs_df, model).first()[2:] == expected
    assert filter_by_language_score(docs_df, model).count() == 1


def test_filter_evaluates_udf_once_without_shuffle(spark, sample_dir, model):
    plan = get_executed_plan(
        filter_by_language_score(
            spark.read.parquet(f"{sample_dir}/documents.parquet"), model
        )
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_meets_held_out_accuracy_threshold(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    predictions = document_languages(spark, sample_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id]
        for row in predictions
        if row.held_out and row.lang_pred != "und"
    ]
    assert (
        len(predictions) == len(labels)
        and sum(is_correct) >= 0.97 * len(is_correct) > 200
    )
