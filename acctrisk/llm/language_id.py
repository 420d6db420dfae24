"""Two-stage language identification: predict the language family, then the language within that family.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. Closely related
languages get a dedicated SVM, and the second stage only evaluates the SVMs of the predicted families. Text is
classified in short segments, so mixed-language text is assigned its dominant language with a lower score.
"""

import math
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    row_number,
    xxhash64,
)

from acctrisk.errors import InputError
from acctrisk.llm.arrays import decode_strings, map_text_chunks
from acctrisk.llm.corpus import staged
from acctrisk.operators.joins import lookup
from acctrisk.session import create_small_table

UNDETERMINED = "und"

# ISO 639-1 codes for the major language families. Any unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
}

_FEATURE_BITS = 16
_LONGEST_GRAM = 4
_SEGMENT_LETTERS = 40
_SEGMENTS_AT_ONCE = 2048
_EXCERPT_LETTERS = (8, 20, 60)
_PASSES = 6
_COST = 0.5
# All letters are in the first four Unicode planes.
_CODE_POINTS = 0x40000


@dataclass(frozen=True)
class LanguageModel:
    """The languages in each family and the SVM weights for each pair of classes.

    A family is identified by its first language. ``machines`` is keyed by (is family level, first class, second
    class); a positive margin predicts the first class.
    """

    members: Mapping[str, list[str]]
    machines: Mapping[tuple[bool, str, str], np.ndarray]

    def classify(self, letters: np.ndarray) -> tuple[str, float]:
        """Return the language with the most confidence-weighted segment votes, and its weighted share of segments.

        N-gram features need far more memory than the input letters, so long texts are processed in batches.
        """
        n_segments = max(1, len(letters) // _SEGMENT_LETTERS)
        offsets = np.arange(n_segments + 1) * len(letters) // n_segments
        votes = Counter()
        for batch_start in range(0, n_segments, _SEGMENTS_AT_ONCE):
            bounds = offsets[batch_start : batch_start + _SEGMENTS_AT_ONCE + 1]
            overlap = min(bounds[0], _LONGEST_GRAM - 1)
            votes.update(
                self._votes(
                    _ngram_features(letters[bounds[0] - overlap : bounds[-1]])[
                        :, overlap:
                    ],
                    bounds[:-1] - bounds[0],
                )
            )
        language, vote_total = votes.most_common(1)[0]
        return language, vote_total / n_segments

    def _votes(self, features: np.ndarray, starts: np.ndarray) -> dict[str, float]:
        """Sum segment confidences by predicted language."""
        families, votes = list(self.members), {}
        family_preds, family_confidence = self._contest(
            True, families, features, starts
        )
        for family_idx in sorted(set(family_preds.tolist())):
            languages = self.members[families[family_idx]]
            language_preds, language_confidence = self._contest(
                False, languages, features, starts
            )
            weights = (
                (family_preds == family_idx) * family_confidence * language_confidence
            )
            votes.update(zip(languages, np.bincount(language_preds, weights)))
        return votes

    def _contest(
        self,
        is_family_level: bool,
        classes: list[str],
        features: np.ndarray,
        starts: np.ndarray,
    ) -> tuple:
        """Return each segment's one-vs-one prediction and its minimum-margin confidence, which also breaks ties."""
        votes = np.zeros((len(classes), len(starts)))
        min_margin = votes + np.inf
        for i, j in combinations(range(len(classes)), 2):
            position_scores = (
                self.machines[is_family_level, classes[i], classes[j]]
                .take(features)
                .sum(axis=0)
            )
            margin = np.add.reduceat(position_scores, starts) / math.sqrt(
                features.size / len(starts)
            )
            for class_idx, class_margin in ((i, margin), (j, -margin)):
                votes[class_idx] += class_margin > 0
                min_margin[class_idx] = np.minimum(min_margin[class_idx], class_margin)
        confidence = (1 + np.tanh(min_margin)) / 2
        predictions = np.argmax(2 * votes + confidence, axis=0)
        return predictions, confidence[predictions, np.arange(len(starts))]


def fit_language_model(
    labelled_df: DataFrame,
    sample_size: int = 1000,
    families: Mapping[str, str] = FAMILIES,
    max_machines: int = 1000,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, training the SVMs independently in parallel.

    Each SVM trains on up to about ``sample_size`` full texts per class. Sampling is by text hash, so duplicates
    count once. Rows with a null language or no letters are ignored. The model is shipped to every task at 256 kB
    per SVM, so ``InputError`` is raised if the labels require more than ``max_machines`` SVMs.
    """
    valid_df = labelled_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    sample_df = _sample_per_language(
        valid_df.select("lang", "text", xxhash64("text").alias("draw")), sample_size
    )
    languages = sample_df.select("lang").distinct().limit(max_machines + 2).collect()
    family_by_language = {
        code: name for name, codes in families.items() for code in codes.split()
    }
    languages_by_family = defaultdict(list)
    for language in sorted(row.lang for row in languages):
        languages_by_family[family_by_language.get(language) or (language,)].append(
            language
        )
    members = {group[0]: group for group in languages_by_family.values()}

    svm_keys = [(True, *pair) for pair in combinations(members, 2)]
    svm_keys += [
        (False, *pair) for group in members.values() for pair in combinations(group, 2)
    ]
    if len(svm_keys) > max_machines:
        raise InputError(
            f"the labels need more than max_machines={max_machines}; group them into families"
        )
    assignments = [
        {
            "machine": svm_id,
            "sign": sign,
            "lang": language,
            "quota": math.ceil(sample_size / len(class_languages)),
        }
        for svm_id, (is_family_level, *classes) in enumerate(svm_keys)
        for sign, class_languages in zip(
            (1, -1),
            (members[label] if is_family_level else [label] for label in classes),
        )
        for language in class_languages
    ]
    assignments = create_small_table(
        labelled_df.sparkSession,
        assignments,
        "machine int, sign int, lang string, quota int",
    )
    training_df = sample_df.join(broadcast(assignments), "lang").filter(
        col("place") <= col("quota")
    )
    letter_table = _build_letter_table()

    def train(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("lang", "ascending"), ("place", "ascending")])
        weights = _train_svm(
            list(
                _build_training_examples(
                    rows["text"], rows["sign"].to_pylist(), letter_table
                )
            )
        )
        return pa.table({"machine": rows["machine"][:1], "weights": [weights]})

    trained_svms = (
        training_df.groupBy("machine")
        .applyInArrow(train, "machine int, weights array<float>")
        .toArrow()
    )
    weights = (
        row.values.to_numpy() for row in trained_svms.sort_by("machine")["weights"]
    )
    return LanguageModel(members, dict(zip(svm_keys, weights)))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each row's ``text``, returning ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1.

    Predictions depend only on the text, which is never truncated. Null text, text without letters or an empty model
    yields ``und`` with score 0. Every input row produces one output row, even if its id is null or duplicated, and
    empty input gives an empty result. Ties are broken by the order of languages in the model.
    """
    letter_table = _build_letter_table()

    def predict(text: str) -> tuple[str, float]:
        if not model.members or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        return model.classify(_normalise_letters(text, letter_table))

    def predict_chunk(chunk: pa.RecordBatch):
        return chunk["doc_id"], *zip(*map(predict, decode_strings(chunk["text"])))

    return map_text_chunks(
        docs.select("doc_id", "text"),
        predict_chunk,
        "doc_id long, lang_pred string, score double",
    )


def _sample_per_language(rows: DataFrame, size: int) -> DataFrame:
    """Sample slightly more than ``size`` distinct texts per language by lowest ``draw`` hash, ranked in ``place``.

    Sampling fractions come from approximate distinct counts, so only the sampled rows are shuffled.
    """
    fractions_df = staged(
        rows.groupBy("lang").agg(
            (1.25 * size / approx_count_distinct("draw")).alias("share")
        )
    )
    sample_df = lookup(rows, fractions_df, "lang").filter(
        col("draw") / 2.0**64 + 0.5 <= col("share")
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return staged(
        sample_df.dropDuplicates(["lang", "draw"]).select(
            "lang", "text", rank.alias("place")
        )
    )


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that maps letters and marks to lowercase and everything else to 0."""
    characters = map(chr, range(_CODE_POINTS))
    return np.array(
        [
            ord(c.lower()[0]) if unicodedata.category(c)[0] in "LM" else 0
            for c in characters
        ],
        np.uint32,
    )


def _normalise_letters(text: str, letter_table: np.ndarray) -> np.ndarray:
    """Convert text to lowercase code points, with a single 0 before, between and after words."""
    letters = letter_table.take(
        np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4"), mode="clip"
    )
    return letters[np.append(True, (letters[1:] | letters[:-1]) != 0)]


def _ngram_features(letters: np.ndarray) -> np.ndarray:
    """Return the hashed feature index of the n-gram ending at each position, with one row per n-gram length."""
    hashes = np.tile(letters + 1, (_LONGEST_GRAM, 1))
    for prefix_length, row in enumerate(hashes):
        if prefix_length:
            prefix_hashes = hashes[prefix_length - 1, :-1]
            row[1:] += prefix_hashes ^ (prefix_hashes >> 15)
        row *= 0x9E3779B1
    return (hashes >> (32 - _FEATURE_BITS)).astype(np.intp)


def _build_training_examples(
    texts: pa.Array, signs: list[int], letter_table: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield signed sparse vectors for each full text and for a few random excerpts of roughly segment length."""
    rng = np.random.default_rng(0)
    for text, sign in zip(decode_strings(texts), signs):
        letters = _normalise_letters(text, letter_table)
        starts = {
            size: rng.integers(len(letters) - size)
            for size in _EXCERPT_LETTERS
            if size < len(letters)
        }
        for span in (
            letters,
            *(letters[start : start + size] for size, start in starts.items()),
        ):
            features, counts = np.unique(
                _ngram_features(span).astype(np.int32), return_counts=True
            )
            yield features, (sign * counts / math.sqrt(counts.sum())).astype(np.float32)


def _train_svm(examples: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Minimise the regularised hinge loss by dual coordinate descent (Hsieh et al., ICML 2008)."""
    weights = np.zeros(2**_FEATURE_BITS, np.float32)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_PASSES):
        for i in rng.permutation(len(examples)).tolist():
            features, values = examples[i]
            margin_violation = 1 - float(weights.take(features) @ values)
            if margin_violation > 0 or duals[i] > 0:
                dual = min(
                    max(duals[i] + margin_violation / float(values @ values), 0.0),
                    _COST,
                )
                weights[features] += (dual - duals[i]) * values
                duals[i] = dual
    return weights
