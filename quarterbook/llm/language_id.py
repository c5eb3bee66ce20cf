"""Two-stage language identification: predict the language family, then the language within it.

Each stage is a vote among one-vs-one linear support vector machines (SVMs) over hashed character n-grams. An SVM within
a family is trained on only its two languages, so all its weights go toward separating those related languages.
"""

from collections import defaultdict
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    broadcast,
    col,
    inline,
    row_number,
    xxhash64,
)

from quarterbook.llm.frames import (
    broadcast_object,
    repartition_if_small,
    unpack_row_struct,
    row_as_struct,
)
from quarterbook.storage import create_local_dataframe

UNDETERMINED = "und"

# ISO 639-1 codes by family. Any other label is treated as its own family.
FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "lb", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "oc", "pt", "ro"),
    "Semitic": ("am", "ar", "he", "mt"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
}

_MAX_NGRAM_LENGTH = 4
_FEATURE_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS_AS_SPACES = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)
# Sigmoid slope: a text on an SVM's margin scores 0.98, and one on its decision boundary scores 0.5.
_SCORE_SLOPE = 4.0
_MAX_EPOCHS = 50
_TOLERANCE = 0.05


@dataclass(frozen=True)
class OneVsOneClassifier:
    """Classifier over the labels in `options`. `weights` has one row per label pair, positive for the first label."""

    options: list[str]
    weights: np.ndarray

    def decide(self, indices: np.ndarray, values: np.ndarray) -> tuple[str, float]:
        """Return the label with the most votes and a score based on its minimum margin, which also breaks ties."""
        votes = [0] * len(self.options)
        min_margins = [np.inf] * len(self.options)
        label_pairs = combinations(range(len(self.options)), 2)
        for (first, second), margin in zip(
            label_pairs, (self.weights.take(indices, axis=1) @ values).tolist()
        ):
            for label_index, signed_margin in (first, margin), (second, -margin):
                votes[label_index] += signed_margin > 0
                min_margins[label_index] = min(min_margins[label_index], signed_margin)
        _, min_margin, label = max(zip(votes, min_margins, self.options))
        return label, 1 / (1 + np.exp(-_SCORE_SLOPE * min_margin))


@dataclass(frozen=True)
class LanguageModel:
    family: OneVsOneClassifier
    within: dict[str, OneVsOneClassifier]

    def predict(self, text: str | None) -> tuple[str, float]:
        if not self.within or not any(map(str.isalpha, text or "")):
            return UNDETERMINED, 0.0
        features = _extract_features(text)
        family, family_score = self.family.decide(*features)
        language, language_score = self.within[family].decide(*features)
        return language, family_score * language_score


def fit_language_model(
    labelled: DataFrame,
    *,
    texts_per_language: int = 1000,
    families: Mapping[str, Collection[str]] = FAMILIES,
    cost: float = 10.0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, fitting each SVM in its own task.

    texts_per_language: maximum training sample size per language. The distinct texts with the lowest hashes are used,
        without truncation. Each SVM is trained on at most about this many texts per class.
    cost: penalty for a margin violation.

    Rows with no label or no letters are ignored. If no rows remain, the model predicts every text as undetermined.
    """
    sample, languages = _sample_training_data(labelled, texts_per_language)
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    languages_by_family = defaultdict(list)
    for language in languages:
        languages_by_family[
            family_by_language.get(language, f"only {language}")
        ].append(language)

    # Each classifier is specified by the languages that make up each of its classes.
    classifier_specs = [
        list(languages_by_family.values()),
        *(
            [[language] for language in members]
            for members in languages_by_family.values()
        ),
    ]
    assignments = [
        (
            language,
            classifier_id,
            pair_id,
            sign,
            -(-texts_per_language // len(class_languages)),
        )
        for classifier_id, classes in enumerate(classifier_specs)
        for pair_id, class_pair in enumerate(combinations(classes, 2))
        for sign, class_languages in zip((1, -1), class_pair)
        for language in class_languages
    ]
    assignments = create_local_dataframe(
        labelled.sparkSession,
        assignments,
        "lang string, vote int, pair int, sign int, quota int",
    )
    examples = sample.join(broadcast(assignments), "lang").filter("rank <= quota")

    def train_svm(rows: pa.Table) -> pa.Table:
        weights = _fit_linear_svm(
            rows.sort_by([("rank", "ascending"), ("lang", "ascending")]), cost
        )
        return (
            rows.select(["vote", "pair"])
            .slice(0, 1)
            .append_column("weights", [[weights.tobytes()]])
        )

    svm_weights = examples.groupBy("vote", "pair").applyInArrow(
        train_svm, "vote int, pair int, weights binary"
    )
    weight_buffers = [bytearray() for _ in classifier_specs]
    for classifier_id, _, weights in sorted(svm_weights.collect()):
        weight_buffers[classifier_id] += weights
    family_weights, *language_weights = (
        np.frombuffer(buffer, np.float32).reshape(-1, 1 << _FEATURE_BITS)
        for buffer in weight_buffers
    )
    language_classifiers = {
        family: OneVsOneClassifier(members, weights)
        for (family, members), weights in zip(
            languages_by_family.items(), language_weights
        )
    }
    return LanguageModel(
        OneVsOneClassifier(list(languages_by_family), family_weights),
        language_classifiers,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and a confidence `score` from 0 to 1, both computed solely from the full `text`.

    Texts that are null or contain no letters get `und` with score 0. Rows are classified independently, including
    duplicates. Existing columns with these names are overwritten, and empty input returns an empty result.
    """
    return unpack_row_struct(_predict_languages(docs, model), "lang_pred", "score")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.3,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep the rows, unchanged, whose language is identified with at least `min_score` and is in `languages`, if given.

    A text on the decision boundary in both stages scores 0.25.
    """
    language = col("lang_pred")
    is_allowed = (
        language != UNDETERMINED if languages is None else language.isin(*languages)
    )
    return unpack_row_struct(
        _predict_languages(docs, model).filter(is_allowed & (col("score") >= min_score))
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    broadcast_model = broadcast_object(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [broadcast_model.value.predict(text.as_py()) for text in texts]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    return repartition_if_small(docs).select(
        row_as_struct(), inline(array(predict("text")))
    )


def _extract_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse unit vector: the square roots of the relative frequencies of hashed character n-grams."""
    hashes = _hash_ngrams(_normalized_code_points(text))
    # Sorting in place and taking run lengths is about twice as fast as `np.unique` and avoids a copy.
    hashes.sort()
    (run_bounds,) = np.concatenate(
        [[True], hashes[1:] != hashes[:-1], [True]]
    ).nonzero()
    indices = hashes[run_bounds[:-1]]
    counts = run_bounds[1:] - run_bounds[:-1]
    return indices.astype(np.int16), np.sqrt(counts / len(hashes), dtype=np.float32)


def _normalized_code_points(text: str) -> np.ndarray:
    """Return the code points of the lowercased words, separated and surrounded by single spaces."""
    normalized = f" {text.lower()} ".encode().translate(_ASCII_NON_LETTERS_AS_SPACES)
    code_points = np.frombuffer(normalized.decode().encode("utf-32-le"), np.uint32)
    in_word = code_points != ord(" ")
    return code_points[np.concatenate([[True], in_word[1:] | in_word[:-1]])]


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    hashes_by_length = [code_points * _HASH_MULTIPLIER]
    for length in range(1, _MAX_NGRAM_LENGTH):
        hashes_by_length.append(
            (hashes_by_length[-1][:-1] ^ code_points[length:]) * _HASH_MULTIPLIER
        )
    hashes = np.concatenate(hashes_by_length)
    hashes >>= 32 - _FEATURE_BITS
    return hashes


def _feature_column(text_col: str) -> Column:
    @arrow_udf("features binary, values binary")
    def vectorize(texts: pa.Array) -> pa.Array:
        rows = [
            tuple(part.tobytes() for part in _extract_features(text.as_py()))
            for text in texts
        ]
        return pa.array(
            rows, pa.struct({"features": pa.binary(), "values": pa.binary()})
        )

    return vectorize(text_col)


def _sample_training_data(
    labelled: DataFrame, texts_per_language: int
) -> tuple[DataFrame, list[str]]:
    """Return the training sample (`lang`, `vector` and `rank` within the language) and the sorted languages."""
    valid_rows = labelled.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_rows = valid_rows.select(
        "lang", "text", (xxhash64("text") / 2.0**64 + 0.5).alias("draw")
    )
    text_counts = dict(
        valid_rows.groupBy("lang").agg(approx_count_distinct("draw")).collect()
    )
    # Downsample during the scan so that only slightly more than `texts_per_language` rows need ranking.
    fractions = [
        (language, (1.25 * texts_per_language + 50) / max(count, 1))
        for language, count in text_counts.items()
    ]
    fractions = create_local_dataframe(
        labelled.sparkSession, fractions, "lang string, share double"
    )
    sample = (
        valid_rows.join(broadcast(fractions), "lang").filter("draw <= share").distinct()
    )
    vectors = sample.select("lang", "draw", _feature_column("text").alias("vector"))
    return vectors.withColumn(
        "rank", row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ), sorted(text_counts)


def _fit_linear_svm(examples: pa.Table, cost: float) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss and balanced class weights.

    Based on Hsieh, Chang, Lin, Keerthi and Sundararajan, "A Dual Coordinate Descent Method for Large-scale Linear SVM".
    """
    signs = examples["sign"].to_numpy()
    vectors = [
        (
            np.frombuffer(row["features"], np.int16).astype(np.intp),
            sign * np.frombuffer(row["values"], np.float32),
        )
        for row, sign in zip(examples["vector"].to_pylist(), signs.tolist())
    ]
    regularization = np.where(signs > 0, np.mean(signs > 0), np.mean(signs < 0)) / cost
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(signs)):
            indices, values = vectors[i]
            gradient = weights[indices] @ values - 1 + regularization[i] * duals[i]
            if step := float(max(-gradient / (1 + regularization[i]), -duals[i])):
                duals[i] += step
                weights[indices] += step * values
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights
