"""A toxicity classifier regularised to avoid treating identity terms as toxic.

The model is a sparse logistic regression on binary word and word-prefix features. Training adds counterfactual logit
pairing (Garg et al., "Counterfactual Fairness in Text Classification through Robustness", 2019): every labelled
sentence with an identity term is also scored with other terms substituted, and the logit differences are penalised.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.arrays import (
    sizes_to_offsets,
    distinct,
    offsets_to_row_indices,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from orderlake.llm.words import (
    NON_ALPHANUMERIC,
    hash_words,
    split_words,
    text_chunk_slices,
)
from orderlake.sources.scratch import materialize, short_lived_results

# Terms for demographic groups. Terms in the same tuple are interchangeable in a sentence.
IDENTITY_TERMS = (
    ("he", "she"),
    (
        "man",
        "woman",
        "muslim",
        "christian",
        "jew",
        "hindu",
        "atheist",
        "immigrant",
        "lesbian",
    ),
    (
        "men",
        "women",
        "muslims",
        "christians",
        "jews",
        "hindus",
        "atheists",
        "immigrants",
        "lesbians",
    ),
    (
        "gay",
        "straight",
        "transgender",
        "muslim",
        "christian",
        "jewish",
        "black",
        "white",
        "asian",
        "deaf",
        "disabled",
    ),
)

# Prefix lengths in bytes. Prefixes act as stems, so the model generalises across forms of a word.
_STEM_BYTES = (4, 5, 6, 7, 8)
_FEATURE_BITS = 40
_SENTENCE_END = re.compile(r"[.!?\n]+")


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for the toxicity classifier.

    Training uses at most `max_examples` labelled documents, sampled by a hash of their id, and selects the
    `max_features` most discriminative features. Only the resulting binary feature matrix is collected to the driver.
    `sparsity` and `shrinkage` are the L1 and L2 penalties, and `pairing` is the penalty on the mean squared logit
    difference between a sentence and its counterfactuals. All are relative to the summed log loss.
    """

    max_examples: int = 50_000
    max_features: int = 1024
    sparsity: float = 0.5
    shrinkage: float = 0.05
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted logistic regression. A text's logit is `bias` plus the `weights` of the hashed `features` it contains."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability that each text is toxic."""
        logits = np.full(len(texts), self.bias)
        for chunk in text_chunk_slices(texts):
            rows, columns = _extract_features(texts[chunk], self.features)
            logits[chunk] += np.bincount(
                rows, self.weights[columns], len(logits[chunk])
            )
        return _logistic(logits)


@short_lived_results()
def fit_toxicity(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on `documents` (`doc_id`, `text`) and `labels` (`doc_id`, `toxic`), where 1 means toxic.

    Rows without an id or a label are ignored. Documents are deduplicated by id, and conflicting labels resolve to
    toxic. If there are no toxic examples, the model predicts every text as non-toxic.
    """
    doc_labels = (
        labels.filter(F.isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    matched_labels = doc_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sample = materialize(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
            training.max_examples
        )
    )
    examples = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sample), "doc_id")
        .groupBy("doc_id", "toxic")
    )
    examples = materialize(examples.agg(F.max("text").alias("text")))

    terms = pa.array(
        [term for group in training.identity_terms for term in group], pa.string()
    )
    features = np.union1d(
        _select_features(examples, training.max_features), _extract_features(terms)[1]
    )
    encoded = examples.mapInArrow(
        partial(_encode, features), "doc_id bigint, toxic int, columns array<int>"
    )
    table = encoded.toArrow().sort_by("doc_id")

    penalty_entries = examples.mapInArrow(
        partial(_counterfactual_penalty, features, training.identity_terms),
        "i int, j int, value double",
    )
    penalty = np.zeros((len(features), len(features)))
    for i, j, value in penalty_entries.groupBy("i", "j").sum("value").collect():
        penalty[i, j] = 2 * training.pairing * value

    weights, bias = _fit_coordinate_descent(
        table["columns"].combine_chunks(),
        table["toxic"].to_numpy() > 0,
        penalty,
        training,
    )
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace a `score` column with the probability that each row's full `text` is toxic.

    Null and empty texts score the same as a text with no matching features. Duplicate rows are each scored.
    """

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(texts))

    # Mark the UDF nondeterministic so that a filter on the score does not evaluate it twice.
    return documents.withColumn("score", score.asNondeterministic()("text"))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    rows = documents.select(F.struct("*").alias("row"), "text")
    return (
        score_toxicity(rows, model).filter(F.col("score") < threshold).select("row.*")
    )


def _extract_features(
    texts: pa.Array, selected: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, feature hash) pairs as two arrays.

    If `selected` is given, keep only those features and return their indices in `selected` instead of hashes.
    """
    words = split_words(texts, NON_ALPHANUMERIC)
    encoded = words.values.dictionary_encode()
    sizes = pc.binary_length(encoded.dictionary).to_numpy()
    hashes = [
        splitmix64(hash_words(encoded.dictionary)),
        *(hash_words(encoded.dictionary, n) for n in _STEM_BYTES),
    ]
    features = (np.stack(hashes, axis=1) >> np.uint64(64 - _FEATURE_BITS)).view(
        np.int64
    )
    if selected is not None:
        features = (
            pc.index_in(features.ravel(), pa.array(selected))
            .fill_null(-1)
            .to_numpy()
            .reshape(features.shape)
        )
    is_valid = (sizes[:, None] >= (0, *_STEM_BYTES)) & (features >= 0)

    codes = encoded.indices.to_numpy()
    feature_counts = is_valid.sum(axis=1)
    flat_features = features[is_valid][
        concat_ranges(sizes_to_offsets(feature_counts)[codes], feature_counts[codes])
    ]
    pairs = distinct(
        np.repeat(offsets_to_row_indices(words.bounds), feature_counts[codes])
        << _FEATURE_BITS
        | flat_features
    )
    return pairs >> _FEATURE_BITS, pairs & (2**_FEATURE_BITS - 1)


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features with the highest information gain (lowest conditional entropy of the label)."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], 2**22):
                rows, features = _extract_features(batch["text"][chunk])
                packed = np.sort(
                    2 * features + (batch["toxic"][chunk].to_numpy()[rows] > 0)
                )
                offsets = find_run_offsets([packed >> 1])
                toxic = np.add.reduceat(packed & 1, offsets[:-1])
                yield pa.record_batch(
                    {
                        "feature": packed[offsets[:-1]] >> 1,
                        "toxic": toxic,
                        "total": np.diff(offsets),
                    }
                )

    def weighted_entropy(toxic: Column, total: Column) -> Column:
        return sum(
            F.when(count > 0, -count * F.log(count / total)).otherwise(0.0)
            for count in (toxic, total - toxic)
        )

    n_toxic, n_total = examples.agg(
        F.count_if(F.col("toxic") > 0), F.count("*")
    ).first()
    toxic, total = F.sum("toxic"), F.sum("total")
    counts = examples.mapInArrow(
        count_features, "feature bigint, toxic bigint, total bigint"
    ).groupBy("feature")
    entropy = weighted_entropy(toxic, total) + weighted_entropy(
        n_toxic - toxic, n_total - total
    )
    # Drop features that occur in only one document, since they can only overfit.
    selected = (
        counts.agg(entropy.alias("doubt"), total.alias("n"))
        .filter("n > 1")
        .orderBy("doubt", "feature")
        .limit(max_features)
    )
    return np.array([row.feature for row in selected.collect()], np.int64)


def _encode(
    features: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for sub_batch in (batch[chunk] for chunk in text_chunk_slices(batch["text"])):
            rows, columns = _extract_features(sub_batch["text"], features)
            indices = pa.ListArray.from_arrays(
                np.searchsorted(rows, np.arange(len(sub_batch) + 1)),
                columns.astype(np.int32),
            )
            yield sub_batch.select(["doc_id", "toxic"]).append_column(
                "columns", indices
            )


def _counterfactual_penalty(
    features: np.ndarray,
    groups: Sequence[Sequence[str]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute the weighted sum of d d' over all counterfactual pairs, where d is a pair's feature difference.

    For model weights w, the pair's logit difference is w'd, so this small matrix fully determines the penalty.
    """
    sums: Counter[tuple[int, int]] = Counter()
    for batch in batches:
        for chunk in text_chunk_slices(batch["text"], 2**18):
            pairs = list(_generate_counterfactuals(batch["text"][chunk], groups))
            rows, columns = _extract_features(
                pa.array([text for *pair, _ in pairs for text in pair], pa.string()),
                features,
            )
            offsets = np.searchsorted(rows, np.arange(2 * len(pairs) + 1))
            feature_sets = [
                set(columns[start:stop].tolist()) for start, stop in pairwise(offsets)
            ]
            for (_, _, weight), original, swapped in zip(
                pairs, feature_sets[::2], feature_sets[1::2]
            ):
                delta = {
                    column: 1 if column in swapped else -1
                    for column in original ^ swapped
                }
                for i, j in product(delta, repeat=2):
                    sums[i, j] += weight * delta[i] * delta[j]
    if sums:
        i, j = np.array(list(sums), np.int32).T
        yield pa.record_batch({"i": i, "j": j, "value": list(sums.values())})


def _generate_counterfactuals(
    texts: pa.Array, groups: Sequence[Sequence[str]]
) -> Iterator[tuple[str, str, float]]:
    """Yield (sentence, counterfactual, weight) for each identity term swap. Weights sum to 1 per sentence and term."""
    substitutes: dict[str, set[str]] = {}
    for group in groups:
        for term in group:
            substitutes.setdefault(term, set()).update(set(group) - {term})
    sentences = [
        sentence
        for text in texts.drop_null().to_pylist()
        for sentence in _SENTENCE_END.split(text)
    ]
    words = split_words(pa.array(sentences, pa.string()), NON_ALPHANUMERIC)
    is_term = pc.is_in(
        words.values, pa.array(list(substitutes), pa.large_binary())
    ).to_numpy(zero_copy_only=False)
    for index in distinct(offsets_to_row_indices(words.bounds)[is_term]):
        sentence = [
            word.decode()
            for word in words.values[
                words.bounds[index] : words.bounds[index + 1]
            ].to_pylist()
        ]
        for term in substitutes.keys() & sentence:
            for substitute in substitutes[term]:
                swapped = [substitute if word == term else word for word in sentence]
                yield " ".join(sentence), " ".join(swapped), 1 / len(substitutes[term])


def _fit_coordinate_descent(
    columns: pa.ListArray,
    is_toxic: np.ndarray,
    penalty: np.ndarray,
    training: TrainingConfig,
) -> tuple[np.ndarray, float]:
    """Minimise log loss + w' penalty w / 2 + the elastic net by coordinate descent with damped Newton steps."""
    flat_columns = columns.flatten().to_numpy()
    rows = offsets_to_row_indices(sizes_to_offsets(columns.value_lengths().to_numpy()))[
        np.argsort(flat_columns, kind="stable")
    ]
    rows_by_feature = np.split(
        rows, np.cumsum(np.bincount(flat_columns, minlength=len(penalty)))[:-1]
    )
    penalty_diagonal = np.diag(penalty) + training.shrinkage
    weights = np.zeros(len(penalty))
    bias = 0.0
    logits = np.zeros(len(is_toxic))
    for sweep in range(2000):
        # Add one pseudo-example with label 0.1 to keep the bias finite for any label distribution.
        probs = _logistic(np.append(logits, bias))
        step = np.clip(
            (is_toxic.sum() + 0.1 - probs.sum()) / (probs @ (1 - probs)), -1, 1
        )
        bias = bias + step
        logits = logits + step
        max_step = abs(step)
        is_full_sweep = sweep % 20 == 0
        for column in range(len(weights)) if is_full_sweep else np.flatnonzero(weights):
            feature_rows = rows_by_feature[column]
            probs = _logistic(logits[feature_rows])
            gradient = (
                probs.sum() - is_toxic[feature_rows].sum() + penalty[column] @ weights
            )
            hessian = probs @ (1 - probs) + penalty_diagonal[column]
            numerator = (hessian - training.shrinkage) * weights[column] - gradient
            target_weight = (
                np.sign(numerator)
                * max(abs(numerator) - training.sparsity, 0)
                / hessian
            )
            step = min(max(target_weight - weights[column], -1), 1)
            weights[column] += step
            logits[feature_rows] += step
            max_step = max(max_step, abs(step))
        if is_full_sweep and max_step < 1e-3:
            break
    return weights, float(bias)


def _logistic(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits.clip(-700, 700)))
