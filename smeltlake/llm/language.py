"""Identify languages in two stages: first the family, then the language within it.

Both stages use one-vs-one voting over linear support vector machines (SVMs). A classifier trained on
just two similar languages can devote all its weights to the features that distinguish them. Texts are
represented as hashed byte n-gram frequencies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from smeltlake.llm.arrays import (
    MEBIBYTE,
    to_list_array,
    sizes_to_offsets,
    to_byte_buffer,
)
from smeltlake.llm.corpus import bounded_sample, documents, in_fold, read_table
from smeltlake.llm.runtime import Columns, map_batches, map_groups, materialize
from smeltlake.session import create_small_df
from smeltlake.storage.scratch import scratch_scope

UNDETERMINED = "und"

# ISO 639 codes by family. An unlisted label is treated as its own family.
FAMILIES = {
    "germanic": "af da de en fo fy is lb nb nl nn no sv yi",
    "romance": "an ast ca co es fr gl it la oc pt rm ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "uralic": "et fi hu",
    "turkic": "az ba kk ky tk tr tt ug uz",
    "semitic": "am ar he mt ti",
    "iranian": "fa ku ps tg",
    "indo-aryan": "as bn gu hi mr ne or pa sa sd si ur",
    "dravidian": "kn ml ta te",
    "austronesian": "ceb id jv mg ms su tl",
    "bantu": "rw sn sw xh zu",
    "sinitic": "wuu yue zh",
    "tai": "lo th",
}

DOCS_PER_LANGUAGE = 1000
FEATURE_BITS = 14
MAX_NGRAM_LENGTH = 4
# At 2**14 four-byte weights per classifier, this caps the broadcast model at 128 MiB.
MAX_CLASSIFIERS = 2048

SVM_COST = 10.0
MAX_EPOCHS = 50
TOLERANCE = 0.05
# Maps a margin of 1, where the support vectors lie, to a confidence of 0.95.
MARGIN_SCALE = 3.0
DOCS_PER_BATCH = 256

# Maps every non-letter ASCII byte to a space.
BYTE_CLASSES = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)],
    np.uint32,
)

LanguageGroup = tuple[str, ...]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one row of weights (bias last) per pair from `build_one_vs_one_pairs`."""

    families: Sequence[LanguageGroup]
    weights: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature vector's predicted language and the product of both stages' confidences."""
        margins = features @ self.weights[:, :-1].T + self.weights[:, -1]
        languages = np.full(len(features), UNDETERMINED, object)
        scores = np.zeros(len(features))
        if not self.families:
            return languages, scores
        class_counts = [len(self.families), *map(len, self.families)]
        margin_groups = np.split(
            margins, np.cumsum([n * (n - 1) // 2 for n in class_counts]), axis=1
        )
        predicted_families, scores = _vote(margin_groups[0], len(self.families))
        for family_index, family in enumerate(self.families):
            rows = np.flatnonzero(predicted_families == family_index)
            predictions, confidence = _vote(
                margin_groups[family_index + 1][rows], len(family)
            )
            languages[rows], scores[rows] = (
                np.array(family, object)[predictions],
                scores[rows] * confidence,
            )
        return languages, scores


def build_one_vs_one_pairs(
    families: Sequence[LanguageGroup],
) -> list[tuple[LanguageGroup, LanguageGroup]]:
    """Return each classifier's two classes: all family pairs, followed by the language pairs within each family."""
    language_pairs = [
        ((left,), (right,))
        for family in families
        for left, right in combinations(family, 2)
    ]
    return [*combinations(families, 2), *language_pairs]


def train_language_model(
    docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE
) -> LanguageModel:
    """Train on documents with a `lang` label and at least one letter. Each classifier is trained in its own task.

    Args:
        docs_per_language: Maximum number of whole documents sampled per language, and per class of each classifier.
    """
    spark = docs.sparkSession
    labelled = documents(docs, "lang").filter(col("lang").isNotNull() & _has_letter())
    with scratch_scope():
        sample = materialize(
            bounded_sample(
                materialize(labelled.select("doc_id", "lang")),
                col("lang"),
                docs_per_language,
            )
        )
        families = _group_by_family(
            [
                row.lang
                for row in sample.select("lang")
                .distinct()
                .limit(MAX_CLASSIFIERS)
                .collect()
            ]
        )
        pairs = build_one_vs_one_pairs(families)
        if len(pairs) > MAX_CLASSIFIERS:
            raise ValueError(
                f"the labels need over {MAX_CLASSIFIERS} machines; use ISO 639 codes, or add to FAMILIES"
            )

        labels = [
            (lang, i, sign)
            for i, pair in enumerate(pairs)
            for sign, group in zip((1, -1), pair)
            for lang in group
        ]
        texts = labelled.join(broadcast(sample.select("doc_id")), "doc_id")
        features = map_batches(
            texts,
            _extract_sparse_features,
            "doc_id long, lang string, at array<int>, value array<float>",
        )
        labelled_features = features.join(
            broadcast(
                create_small_df(spark, labels, "lang string, machine int, sign int")
            ),
            "lang",
        )
        row_number = F.row_number().over(
            Window.partitionBy("machine", "sign").orderBy(F.hash("doc_id"), "doc_id")
        )
        examples = labelled_features.withColumn("place", row_number).filter(
            col("place") <= docs_per_language
        )
        classifiers = map_groups(
            examples, ["machine"], _train_svm, "machine int, weights array<float>"
        ).toArrow()
    weights = (
        classifiers.sort_by("machine")["weights"].combine_chunks().flatten().to_numpy()
    )
    return LanguageModel(families, weights.reshape(len(pairs), (1 << FEATURE_BITS) + 1))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `lang_pred` and a confidence `score` from 0 to 1 for each document, based only on its full text.

    Text without letters, including null or empty text, gets `und` with a score of 0, as does all text
    if the model has no languages. Ties are broken by the larger sum of margins, then by name order.
    See `corpus` for other edge cases.
    """
    predict_batches = partial(
        _predict, model=docs.sparkSession.sparkContext.broadcast(model)
    )
    texts = documents(docs).withColumn("has_letter", _has_letter())
    return map_batches(
        texts, predict_batches, "doc_id long, lang_pred string, score double"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on three quarters of a corpus and predict the language of every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, folds=4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _group_by_family(languages: Sequence[str]) -> list[LanguageGroup]:
    family_by_code = {
        code: family for family, codes in FAMILIES.items() for code in codes.split()
    }
    families: dict[str, list[str]] = {}
    for language in sorted(languages):
        code = re.split("[-_]", language.lower())[0]
        families.setdefault(family_by_code.get(code, code), []).append(language)
    return [tuple(members) for members in families.values()]


def _extract_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield chunks of documents with their unit-norm feature vectors: the square roots of the n-gram frequencies."""
    for batch in batches:
        for chunk_start in range(0, len(batch), DOCS_PER_BATCH):
            chunk = batch.slice(chunk_start, DOCS_PER_BATCH)
            text_bytes, offsets = to_byte_buffer(pc.utf8_lower(chunk["text"]))
            counts = np.stack(
                [
                    _count_ngrams(text_bytes[start:stop])
                    for start, stop in pairwise(offsets)
                ]
            )
            yield chunk, np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1))


def _count_ngrams(text_bytes: np.ndarray) -> np.ndarray:
    """Count the hashed n-grams ending at each byte, normalizing to one space between words and around the text."""
    counts = np.zeros(1 << FEATURE_BITS, np.float32)
    context = np.full(MAX_NGRAM_LENGTH - 1, 32, np.uint32)
    text_bytes = np.append(text_bytes, np.uint8(32))
    for start in range(0, len(text_bytes), MEBIBYTE):
        symbols = BYTE_CLASSES[text_bytes[start : start + MEBIBYTE]]
        symbols = symbols[
            (symbols != 32) | (np.append(context[-1], symbols[:-1]) != 32)
        ]
        padded = np.append(context, symbols)
        ngrams = np.zeros(len(symbols), np.uint32)
        for offset in reversed(range(MAX_NGRAM_LENGTH)):
            ngrams = ngrams << 8 | padded[offset : offset + len(symbols)]
            np.add.at(
                counts,
                ngrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS,
                np.float32(1),
            )
        context = padded[1 - MAX_NGRAM_LENGTH :]
    return counts


def _extract_sparse_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch, features in _extract_features(batches):
        rows, cols = np.nonzero(features)
        offsets = sizes_to_offsets(np.count_nonzero(features, axis=1))
        indices = to_list_array(cols, offsets)
        values = to_list_array(features[rows, cols], offsets)
        yield {
            "doc_id": batch["doc_id"],
            "lang": batch["lang"],
            "at": indices,
            "value": values,
        }


def _train_svm(examples: pa.Table) -> Columns:
    """Train a linear SVM by dual coordinate descent on hinge loss (Hsieh et al., 2008) with balanced class weights."""
    examples = examples.sort_by("doc_id")
    labels = examples["sign"].to_pylist()
    bias_index = 1 << FEATURE_BITS
    vectors = [
        (
            np.append(indices.values.to_numpy(), np.int32(bias_index)),
            np.append(values.values.to_numpy(), np.float32(1)) * label,
        )
        for indices, values, label in zip(examples["at"], examples["value"], labels)
    ]
    class_costs = {
        label: SVM_COST * len(labels) / (2 * labels.count(label)) for label in (1, -1)
    }
    weights = np.zeros(bias_index + 1)
    duals = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_update = 0.0
        for row in rng.permutation(len(labels)):
            indices, values = vectors[row]
            squared_norm = values @ values
            dual = min(
                max(duals[row] - (weights[indices] @ values - 1) / squared_norm, 0.0),
                class_costs[labels[row]],
            )
            if delta := dual - duals[row]:
                weights[indices] += delta * values
                duals[row], max_update = dual, max(
                    max_update, abs(delta) * squared_norm
                )
        if max_update < TOLERANCE:
            break
    return {
        "machine": [examples["machine"][0].as_py()],
        "weights": [weights.astype(np.float32)],
    }


def _vote(margins: np.ndarray, n_classes: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most one-vs-one votes per row, and a confidence based on its smallest margin."""
    pair_margins = np.zeros((len(margins), n_classes, n_classes))
    left, right = np.triu_indices(n_classes, 1)
    pair_margins[:, left, right], pair_margins[:, right, left] = margins, -margins
    predictions = (
        (pair_margins > 0).sum(2) + np.tanh(pair_margins.sum(2) / n_classes) / 2
    ).argmax(1)
    is_other_class = np.arange(n_classes) != predictions[:, None]
    min_margins = pair_margins[np.arange(len(margins)), predictions].min(
        1, initial=np.inf, where=is_other_class
    )
    return predictions, (1 + np.tanh(MARGIN_SCALE * min_margins / 2)) / 2


def _predict(
    batches: Iterator[pa.RecordBatch], model: Broadcast[LanguageModel]
) -> Iterator[Columns]:
    for batch, features in _extract_features(batches):
        languages, scores = model.value.predict(features)
        has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
        languages[~has_letter] = UNDETERMINED
        yield {
            "doc_id": batch["doc_id"],
            "lang_pred": languages,
            "score": scores * has_letter,
        }
