import math
import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import lit

from acctrisk import InputError
from acctrisk.llm import language_id
from acctrisk.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from acctrisk.llm.queries import document_languages, read_table
from tests.llm.support import documents, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir, collect_rows, table

# Synthetic languages. The first two differ in only one syllable.
SYLLABLES = {
    "da": "sk je el øj af",
    "nb": "sk je el øy af",
    "it": "zio gli tto che",
    "xx": "да не що ли",
}


def generate_language_text(lang: str, seed: int, n_words: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(n_words)
    )


def make_labelled_df(spark, languages=tuple(SYLLABLES)):
    rows = [
        (lang, generate_language_text(lang, seed))
        for lang in languages
        for seed in range(40)
    ]
    rows += [(None, "no label"), ("fr", None), ("fr", "123"), *rows[:1] * 200]
    return with_conflicting_columns(table(spark, "lang string, text string", rows))


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(make_labelled_df(spark))


def test_held_out_accuracy_on_sample_documents(spark):
    labels_df = read_table(spark, data_dir("sf0.01"), "documents").select(
        "doc_id", "lang"
    )
    rows = (
        document_languages(spark, data_dir("sf0.01"))
        .join(labels_df, "doc_id")
        .collect()
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and all(0 <= row.score <= 1 for row in rows)
    assert (
        0.2 < len(is_correct) / len(rows) < 0.3
        and sum(is_correct) / len(is_correct) > 0.98
    )


def test_classifies_by_family_then_by_language(spark, model):
    assert model.members == {"da": ["da", "nb"], "it": ["it"], "xx": ["xx"]}
    assert set(model.machines) == {
        (True, "da", "it"),
        (True, "da", "xx"),
        (True, "it", "xx"),
        (False, "da", "nb"),
    }
    labels = list(SYLLABLES) * 25
    docs_df = documents(
        spark,
        [
            generate_language_text(lang, 1000 + i).upper()
            for i, lang in enumerate(labels)
        ],
    )
    docs_df = docs_df.withColumn("lang", lit("it"))
    assert_rows_equal(
        identify_languages(docs_df, model).drop("score"), list(enumerate(labels))
    )


def compute_expected_prediction(text: str, model: LanguageModel) -> tuple[str, float]:
    """Compute the reference language and score by looping over each segment, pairwise classifier and n-gram."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    code_points = [0 if c == " " else ord(c) for c in f" {' '.join(words)} "]

    def hash_ngram(end: int, length: int) -> int:
        prefix_hash = hash_ngram(end - 1, length - 1) if end and length > 1 else 0
        return (
            (code_points[end] + 1 + (prefix_hash ^ prefix_hash >> 15))
            * 0x9E3779B1
            % 2**32
        )

    def predict_one_vs_one(
        is_family_level: bool, candidates: list[str], features: list[int]
    ) -> tuple[str, float]:
        margins = {candidate: [math.inf] for candidate in candidates}
        for first, second in combinations(candidates, 2):
            raw_score = sum(
                float(model.machines[is_family_level, first, second][feature])
                for feature in features
            )
            margins[first].append(
                raw_score / math.sqrt(4 * len(code_points) / n_segments)
            )
            margins[second].append(-margins[first][-1])
        prediction = max(
            candidates,
            key=lambda candidate: (
                sum(margin > 0 for margin in margins[candidate]),
                min(margins[candidate]),
            ),
        )
        return prediction, (1 + math.tanh(min(margins[prediction]))) / 2

    n_segments = max(1, len(code_points) // 40)
    votes = Counter()
    for start, end in pairwise(
        i * len(code_points) // n_segments for i in range(n_segments + 1)
    ):
        features = [
            hash_ngram(position, length) >> 16
            for position in range(start, end)
            for length in range(1, 5)
        ]
        family, family_confidence = predict_one_vs_one(
            True, list(model.members), features
        )
        language, language_confidence = predict_one_vs_one(
            False, model.members[family], features
        )
        votes[language] += family_confidence * language_confidence / n_segments
    return votes.most_common(1)[0]


def test_predictions_and_scores_match_brute_force(spark, model):
    pairs = enumerate(list(product(SYLLABLES, repeat=2)) * 3)
    texts = [
        f"{generate_language_text(a, seed, 1 + seed).title()}, 42: {generate_language_text(b, -seed, seed % 9)}!"
        for seed, (a, b) in pairs
    ]
    expected = [
        (doc_id, *compute_expected_prediction(text, model))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        identify_languages(documents(spark, texts), model), expected, 1e-4
    )


def test_breaks_ties_by_model_language_order(spark, model):
    zero_weight_model = LanguageModel(
        model.members, {key: 0 * weights for key, weights in model.machines.items()}
    )
    assert_rows_equal(
        identify_languages(
            documents(spark, [generate_language_text("xx", 1)]), zero_weight_model
        ),
        [(0, "da", 0.25)],
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = f"{generate_language_text('da', 1, 20_000)} {generate_language_text('it', 2, 150_000)}"
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! 😀 \U0010ffff"),
        (4, long_text),
        (None, generate_language_text("xx", 3)),
        (2, ""),
    ]
    predictions = collect_rows(identify_languages(documents(spark, rows), model))
    assert_rows_equal(
        [row[:2] for row in predictions],
        [(1, "und"), (2, "und"), (3, "und"), (4, "it"), (None, "xx"), (2, "und")],
    )
    assert all((score == 0) == (lang == "und") for _, lang, score in predictions)


def test_mixed_text_gets_majority_language_with_lower_score(spark, model):
    it_text = generate_language_text("it", 1, 200)
    xx_text = generate_language_text("xx", 2, 200)
    docs_df = documents(
        spark, [it_text, it_text[:600] + xx_text[:400], it_text[:400] + xx_text[:600]]
    )
    monolingual_row, *mixed_rows = (
        identify_languages(docs_df, model).orderBy("doc_id").collect()
    )
    assert [row.lang_pred for row in mixed_rows] == ["it", "xx"]
    assert monolingual_row.score > 0.85 and all(
        0.45 < row.score < 0.65 for row in mixed_rows
    )


def test_prediction_is_independent_of_segment_batch_size(spark, model, monkeypatch):
    docs_df = documents(
        spark,
        [
            f"{generate_language_text('nb', 1, 900)} {generate_language_text('da', 2, 500)}"
        ],
    )
    baseline = identify_languages(docs_df, model).first()
    monkeypatch.setattr(language_id, "_SEGMENTS_AT_ONCE", 7)
    assert tuple(identify_languages(docs_df, model).first()) == (
        0,
        "nb",
        pytest.approx(baseline.score, rel=1e-3),
    )


def test_model_is_independent_of_partitioning(at_scale, model):
    refitted_model = fit_language_model(make_labelled_df(at_scale).repartition(5))
    assert all(
        (refitted_model.machines[key] == weights).all()
        for key, weights in model.machines.items()
    )


@pytest.mark.parametrize(
    "languages, expected", [((), ("und", 0.0)), (("it",), ("it", 1.0))]
)
def test_handles_fewer_than_two_languages(spark, languages, expected):
    small_model = fit_language_model(make_labelled_df(spark, languages))
    assert_rows_equal(
        identify_languages(documents(spark, ["word"]), small_model), [(0, *expected)]
    )


def test_rejects_model_exceeding_classifier_limit(spark):
    with pytest.raises(InputError, match="max_machines"):
        fit_language_model(make_labelled_df(spark), max_machines=3)
