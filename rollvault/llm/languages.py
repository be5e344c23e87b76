"""Hierarchical language identification: predict the language family, then the language within it.

Each level is a one-vs-one ensemble of linear SVMs over hashed character n-grams. A binary classifier for two
closely related languages can concentrate its weights on the features that distinguish them.
When a node has too many classes, they are clustered by n-gram similarity and the cluster is predicted first.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cache, partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.llm import arrays
from rollvault.llm.frames import CORPUS_SETTINGS, write_stage
from rollvault.session import apply_defaults

UNDETERMINED = "und"

# ISO 639-1 codes by language family. An unlisted language is treated as its own family.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("cy", "ga", "gd"),
    "indo-iranian": ("bn", "fa", "hi", "mr", "ne", "ur"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "semitic": ("am", "ar", "he", "mt"),
    "austronesian": ("id", "ms", "tl"),
}

# Keeps each node under 9 MB and the number of SVMs linear in the number of languages.
MAX_CLASSES_PER_NODE = 12
# Maximum model size sent to each executor at once. Larger models are applied in multiple passes.
MAX_MODEL_BYTES = 128 << 20
_FEATURE_BITS = 15
_NUM_FEATURES = (1 << _FEATURE_BITS) + 1
_CENTROID_DIM = 2048
_MAX_NGRAM_LENGTH = 3
_SVM_PENALTY = 10.0
_MAX_ITERATIONS = 50
_TOLERANCE = 0.01
_ROOT_NODE = ""

# Maps each class of a node to the languages that supply its training examples.
_LanguagesByClass = Mapping[str, list[str]]
_SparseVector = tuple[np.ndarray, np.ndarray]


class Contest(NamedTuple):
    """A one-vs-one classifier node with a weight column per class pair; a positive margin favours the first class.

    ``rivals`` holds the class labels: languages if ``is_final``, otherwise child node names. ``rows`` maps each
    feature index to its row in ``weights``. Features not used by any SVM map to row 0.
    """

    rivals: tuple[str, ...]
    is_final: bool
    rows: np.ndarray
    weights: np.ndarray

    @classmethod
    def of(
        cls, classes: _LanguagesByClass, is_final: bool, svms: Sequence[_SparseVector]
    ) -> "Contest":
        """Build a node from the sparse weight vector of each pairwise SVM."""
        is_used = np.zeros(_NUM_FEATURES, bool)
        for indices, _ in svms:
            is_used[indices] = True
        rows = (is_used.cumsum() * is_used).astype(np.uint16)
        weights = np.zeros((is_used.sum() + 1, len(svms)), np.float32)
        for column, (indices, values) in enumerate(svms):
            weights[rows[indices], column] = values
        return cls(tuple(classes), is_final, rows if svms else rows[:0], weights)

    def decide(self, texts: Sequence[_SparseVector]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted class and a score in [0, 1] that increases with its minimum margin.

        The class with the most pairwise votes wins. Ties are broken by total margin, then by class order.
        """
        labels = np.array(self.rivals, object)
        if len(labels) == 1:
            return labels.repeat(len(texts)), np.ones(len(texts))
        first, second = np.triu_indices(len(labels), 1)
        margins = np.zeros((len(texts), len(labels), len(labels)))
        margins[:, first, second] = [
            values @ self.weights[self.rows[indices]] for indices, values in texts
        ]
        margins = margins - margins.transpose(0, 2, 1)
        votes = np.count_nonzero(margins > 0, axis=2)
        margin_sums = margins.sum(axis=2)
        predicted = np.where(
            votes == votes.max(axis=1, keepdims=True), margin_sums, -np.inf
        ).argmax(axis=1)
        is_other_class = np.arange(len(labels)) != predicted[:, None]
        min_margins = margins[np.arange(len(texts)), predicted].min(
            axis=1, where=is_other_class, initial=np.inf
        )
        return labels[predicted], (1 + np.tanh(2 * min_margins)) / 2


class LanguageModel(NamedTuple):
    """A classifier tree: the root family classifier and its descendants by name, in topological order."""

    families: Contest
    languages: Mapping[str, Contest]

    def parts(self) -> list[dict[str, Contest]]:
        """Split the nodes, in order, into shards small enough to send to every executor."""
        shards, shard_bytes = [{}], 0
        for name, node in {_ROOT_NODE: self.families, **self.languages}.items():
            node_bytes = node.rows.nbytes + node.weights.nbytes
            if shard_bytes and shard_bytes + node_bytes > MAX_MODEL_BYTES:
                shards, shard_bytes = [*shards, {}], 0
            shards[-1][name], shard_bytes = node, shard_bytes + node_bytes
        return shards


def train_language_model(
    labelled: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    texts_per_language: int = 1000,
) -> LanguageModel:
    """Train a model on a sample of ``text`` and ``lang``, fitting the pairwise SVMs in parallel.

    The sample holds at most ``texts_per_language`` distinct, untruncated texts per language. ``doc_id`` is only
    used for sampling. Rows with a null language or no letters are ignored, and a model with no training data
    predicts ``und`` for every text. Any number of languages is supported, whether or not listed in ``families``.
    """
    apply_defaults(labelled.sparkSession, CORPUS_SETTINGS)
    sample = write_stage(_sample_per_language(labelled, texts_per_language))
    family_by_language = {
        language: family
        for family, languages in families.items()
        for language in languages
    }
    languages_by_family = defaultdict(list)
    for (language,) in sorted(sample.select("lang").distinct().collect()):
        languages_by_family[
            family_by_language.get(language, f"only {language}")
        ].append(language)

    get_centroids = cache(partial(_compute_centroids, sample))
    node_specs = list(
        _build_classifier_tree(_ROOT_NODE, languages_by_family, False, get_centroids)
    )
    for family, members in languages_by_family.items():
        node_specs += _build_classifier_tree(
            family, {lang: [lang] for lang in members}, True, get_centroids
        )
    class_pairs = [
        pair
        for _, classes, _ in node_specs
        for pair in combinations(classes.values(), 2)
    ]
    svms = iter(_fit_pairwise_classifiers(sample, class_pairs, texts_per_language))
    nodes = {
        name: Contest.of(
            classes, is_final, [next(svms) for _ in combinations(classes, 2)]
        )
        for name, classes, is_final in node_specs
    }
    return LanguageModel(nodes.pop(_ROOT_NODE), nodes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed solely from each row's untruncated ``text``.

    The score ranks predictions by confidence; it is not a calibrated probability. Text that is null or has no
    letters yields ``und`` with score 0, and ties go to the language that sorts first. Rows are classified
    independently, so duplicates and null ids need no special handling. Empty input yields empty output.
    Existing ``lang_pred`` and ``score`` columns are overwritten.
    """
    is_classifiable = F.col("text").rlike(r"\p{L}").eqNullSafe(True) & F.lit(
        bool(model.languages)
    )
    name = F.when(is_classifiable, _ROOT_NODE).otherwise(UNDETERMINED).alias("name")
    prediction = F.struct(
        name,
        is_classifiable.cast("double").alias("score"),
        (~is_classifiable).alias("is_final"),
    )
    for shard_index, nodes in enumerate(model.parts()):
        docs = write_stage(docs) if shard_index else docs
        docs = docs.withColumn("lang_pred", _apply_child_classifiers(nodes, prediction))
        prediction = F.col("lang_pred")
    return docs.withColumns(
        {"lang_pred": prediction["name"], "score": prediction["score"]}
    )


def _apply_child_classifiers(
    nodes: Mapping[str, Contest], prediction: Column
) -> Column:
    """Route each text through the applicable ``nodes``, multiplying the scores along its path."""

    def predict_batch(texts: pa.Array, predictions: pa.Array) -> pa.Array:
        names, scores, is_final = (np.array(field) for field in predictions.flatten())
        get_features = cache(lambda row: _extract_features(texts[row].as_py()))
        for name, node in nodes.items():
            if len(pending := np.flatnonzero((names == name) & ~is_final)):
                names[pending], node_scores = node.decide(
                    [get_features(row) for row in pending.tolist()]
                )
                scores[pending], is_final[pending] = (
                    scores[pending] * node_scores,
                    node.is_final,
                )
        return pa.StructArray.from_arrays(
            [names, scores, is_final], ["name", "score", "is_final"]
        )

    @F.arrow_udf("name string, score double, is_final boolean")
    def predict_udf(texts: pa.Array, predictions: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                predict_batch(texts[s], predictions[s])
                for s in arrays.iter_batch_slices(texts)
            ]
        )

    return predict_udf(_extract_letters(), prediction)


def _build_classifier_tree(
    name: str,
    classes: _LanguagesByClass,
    is_final: bool,
    get_centroids: Callable[[], Mapping[str, np.ndarray]],
) -> Iterator[tuple[str, _LanguagesByClass, bool]]:
    """Yield node specs in pre-order, recursively clustering similar classes when a node has too many."""
    if len(classes) <= MAX_CLASSES_PER_NODE:
        yield name, classes, is_final
        return
    points = np.stack(
        [
            np.mean([get_centroids()[lang] for lang in members], axis=0)
            for members in classes.values()
        ]
    )
    items = list(classes.items())
    count = min(MAX_CLASSES_PER_NODE, 2 * len(classes) // MAX_CLASSES_PER_NODE)
    children = {
        f"{name}/{n}": dict(items[i] for i in ids)
        for n, ids in enumerate(_bisect_clusters(points, count))
    }
    yield name, {
        child: sum(child_classes.values(), [])
        for child, child_classes in children.items()
    }, False
    for child, child_classes in children.items():
        yield from _build_classifier_tree(child, child_classes, is_final, get_centroids)


def _bisect_clusters(points: np.ndarray, count: int) -> list[list[int]]:
    """Repeatedly split the largest cluster along its first principal component, at the widest interquartile gap."""
    clusters = [np.arange(len(points))]
    while len(clusters) < count:
        *clusters, largest = sorted(clusters, key=len)
        projection = np.linalg.svd(
            points[largest] - points[largest].mean(axis=0), full_matrices=False
        )[0][:, 0]
        trim = len(largest) // 4
        gaps = np.diff(np.sort(projection))
        clusters += np.split(
            largest[projection.argsort()],
            [trim + 1 + gaps[trim : len(gaps) - trim].argmax()],
        )
    return sorted(sorted(cluster.tolist()) for cluster in clusters)


def _compute_centroids(sample: DataFrame) -> dict[str, np.ndarray]:
    """Return each language's mean feature vector, hashed to fewer dimensions so that all fit on the driver."""

    def compute_centroid(texts: pa.Table) -> pa.Table:
        vectors = (_extract_features(text.as_py()) for text in texts["letters"])
        reduced = (
            np.bincount(indices % _CENTROID_DIM, values, _CENTROID_DIM)
            for indices, values in vectors
        )
        return pa.table(
            {"lang": texts["lang"][:1], "centroid": [sum(reduced) / len(texts)]}
        )

    centroids = (
        sample.groupBy("lang")
        .applyInArrow(compute_centroid, "lang string, centroid array<double>")
        .toArrow()
    )
    return {
        language.as_py(): centroid.values.to_numpy()
        for language, centroid in zip(*centroids.columns)
    }


def _extract_letters() -> Column:
    """Lowercase ``text`` and replace digits and punctuation with spaces; return null if it has no letters."""
    return F.when(
        F.col("text").rlike(r"\p{L}"),
        F.lower(F.regexp_replace("text", r"[^\p{L}\p{M}]+", " ")),
    )


def _extract_features(text: str) -> _SparseVector:
    """Return a sparse vector of square-rooted relative frequencies of hashed n-grams, plus a bias feature."""
    code_points = np.frombuffer(f" {text.strip()} ".encode("utf-32-le"), np.uint32)
    multiplier = np.uint32(0x9E3779B1)
    hashes = np.ones(len(code_points) + 1, np.uint32)
    indices_by_length = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] ^ code_points[offset:]) * multiplier
        indices_by_length.append(hashes >> np.uint32(32 - _FEATURE_BITS))
    indices = np.sort(np.concatenate(indices_by_length))
    run_starts = np.flatnonzero(arrays.run_start_mask(indices))
    frequencies = (np.append(run_starts[1:], len(indices)) - run_starts) / len(indices)
    return np.append(indices[run_starts], 1 << _FEATURE_BITS), np.sqrt(
        np.append(frequencies, 1), dtype=np.float32
    )


def _sample_per_language(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample and number up to ``limit`` distinct texts per language, downsampling first to avoid partition skew."""
    labelled = labelled.select("doc_id", F.col("lang").cast("string"), "text").where(
        "lang is not null"
    )
    labelled = labelled.where(F.col("text").rlike(r"\p{L}"))
    with_counts = labelled.join(write_stage(labelled.groupBy("lang").count()), "lang")
    sampled = with_counts.where(
        F.pmod(F.xxhash64("doc_id", "text"), F.col("count")) < 2 * limit
    )
    texts = sampled.select("lang", _extract_letters().alias("letters")).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("letters"), "letters")
    )
    return texts.withColumn("number", row_number).where(F.col("number") <= limit)


def _fit_pairwise_classifiers(
    sample: DataFrame, pairs: list[tuple[list[str], list[str]]], limit: int
) -> list[_SparseVector]:
    """Fit an SVM per class pair and return their sparse weights. A class's languages share ``limit`` texts evenly."""
    if not pairs:
        return []
    assignments = [
        {
            "duel": pair_id,
            "lang": language,
            "sign": label,
            "texts": -(-limit // len(languages)),
        }
        for pair_id, pair in enumerate(pairs)
        for languages, label in zip(pair, (1, -1))
        for language in languages
    ]
    assignments_df = F.broadcast(
        sample.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
    )
    examples = sample.join(assignments_df, "lang").where("number <= texts")
    schema = "duel long, grams array<int>, weights array<float>"
    svms = (
        examples.groupBy("duel")
        .applyInArrow(_fit_linear_svm, schema)
        .toArrow()
        .sort_by("duel")
    )
    return [
        (indices.values.to_numpy(), values.values.to_numpy())
        for _, indices, values in zip(*svms.columns)
    ]


def _fit_linear_svm(examples: pa.Table) -> pa.Table:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    examples = examples.sort_by([("number", "ascending"), ("lang", "ascending")])
    vectors = [_extract_features(text.as_py()) for text in examples["letters"]]
    labels = examples["sign"].to_pylist()
    weights = np.zeros(_NUM_FEATURES)
    duals = np.zeros(len(labels))
    diagonal = 1 / (2 * _SVM_PENALTY)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_ITERATIONS):
        previous_duals = duals.copy()
        for row in rng.permutation(len(labels)):
            indices, values = vectors[row]
            gradient = (
                labels[row] * (weights[indices] @ values) - 1 + diagonal * duals[row]
            )
            step = max(-gradient / (values @ values + diagonal), -duals[row])
            duals[row] += step
            weights[indices] += step * labels[row] * values
        if np.abs(duals - previous_duals).max() < _TOLERANCE:
            break
    nonzero = np.flatnonzero(weights).astype(np.int32)
    return pa.table(
        {
            "duel": examples["duel"][:1],
            "grams": [nonzero],
            "weights": [np.float32(weights[nonzero])],
        }
    )
