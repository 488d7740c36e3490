"""Text quality classifier: a linear SVM on binary n-gram features scaled by Naive Bayes log-count ratios (NBSVM).

The model follows Wang and Manning, "Baselines and Bigrams", 2012, and is trained as in Hsieh et al., "A Dual
Coordinate Descent Method for Large-scale Linear SVM", 2008. It uses both word and word-shape n-grams, so all-caps
text, symbol noise and repeated words are detected in any language. Feature hashing bounds the model size.
A long text would activate nearly every feature, so it is split into equal-sized passages and scored by their
mean margin. Scoring reads each text once and requires no shuffle.
"""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode,
    explode_outer,
    pmod,
    size,
    xxhash64,
)

from jobsieve.llm.arrays import (
    Lists,
    Words,
    to_lists,
    mix64,
    ngram_hashes,
    lengths_to_offsets,
    concat_ranges,
    slice_by_text_bytes,
    split_words,
)
from jobsieve.sources.scratch import materialize, temporary_scratch

N_FEATURES = 1 << 18
WORD_ORDERS, SHAPE_ORDERS = (1, 2), (1, 2, 3)
PASSAGE_WORDS = 1000
MAX_LABELS = 100_000
MAX_SOLVER_ENTRIES = 8_000_000
MIN_SCORE = 0.7

_MAX_EPOCHS, _TOLERANCE = 30, 0.1
# One in this many examples is held out from training to calibrate margins into probabilities.
_CALIBRATION_INTERVAL = 5


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Scores a text from 0 to 1, the estimated probability that its label is 1."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        table = spark.read.parquet(path).toArrow()
        ratios, weights = (
            to_lists(table[name]).values for name in ("ratios", "weights")
        )
        return cls(
            ratios, weights, table["slope"][0].as_py(), table["intercept"][0].as_py()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as one Parquet row, so that later corpora are scored consistently."""
        spark.createDataFrame(
            pa.table({name: [value] for name, value in vars(self).items()})
        ).write.parquet(path)

    def score(self, text: Column | str = "text") -> Column:
        """Return a column with the deterministic quality score of the full text. Null is treated as empty."""

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = [
                self._mean_margins(*extract_passage_features(texts[rows]))
                for rows in slice_by_text_bytes(texts)
            ]
            return pa.array(
                _sigmoid(self.slope * np.concatenate([[], *margins]) + self.intercept)
            )

        return quality_score(text)

    def margins(self, features: Lists) -> np.ndarray:
        terms = (
            _scale_features(features, self.ratios).values
            * self.weights[features.values]
        )
        return np.bincount(features.owners, terms, len(features.lengths))

    def _mean_margins(self, features: Lists, passage_offsets: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.margins(features), passage_offsets[:-1]) / np.diff(
            passage_offsets
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    cost: float = 1.0,
    max_labels: int = MAX_LABELS,
    max_solver_entries: int = MAX_SOLVER_ENTRIES,
) -> QualityModel:
    """Train a model to predict the binary `quality` in `labels` from the `text` in `docs`, joined on `doc_id`.

    Training uses a bounded sample selected by hashing the id. Spark counts n-grams over up to `max_labels`
    labelled documents, and the solver receives as many of those as fit within `max_solver_entries` total
    features. `cost` is the SVM's C parameter, which trades off hinge loss against L2 regularization.

    Null ids, labels other than 0 or 1, and ids with conflicting labels are ignored. Labels are deduplicated,
    but documents are not. With no negative examples every text scores 1; with only negative examples every
    text scores 0. Other columns are ignored.
    """
    with temporary_scratch(docs.sparkSession):
        examples = materialize(_build_training_examples(docs, labels, max_labels))
        sample = _sample_for_solver(examples, max_solver_entries)
        signs = 2.0 * sample["quality"].to_numpy() - 1
        is_holdout = sample["is_spare"].to_numpy()
        if len(set(signs)) < 2:
            return QualityModel(
                np.zeros(N_FEATURES),
                np.zeros(N_FEATURES),
                0.0,
                np.inf * signs.min(initial=1),
            )
        # If a class is too rare to appear in both splits, use all examples for both training and calibration.
        can_split = len(set(zip(signs, is_holdout))) == 4
        ratios = _log_count_ratios(
            examples.where(~col("is_spare")) if can_split else examples
        )
    features = to_lists(sample["features"])
    train_idx = np.flatnonzero(~is_holdout | (not can_split))
    calib_idx = np.flatnonzero(is_holdout | (not can_split))
    weights = dual_coordinate_descent(
        features, _scale_features(features, ratios), signs, train_idx, cost
    )
    model = QualityModel(ratios, weights[:-1].astype(np.float32))
    slope, intercept = _fit_logistic(
        model.margins(features)[calib_idx], signs[calib_idx] > 0
    )
    return replace(model, slope=slope, intercept=intercept)


def keep_good_documents(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Filter to rows whose `text` scores at least `min_score`, preserving all columns regardless of their names.

    Rows are scored independently, so duplicates are either all kept or all dropped. A null text is treated as
    empty, and long texts are not truncated. Empty input produces empty output.
    """
    return docs.where(model.score() >= min_score)


def extract_passage_features(texts: pa.Array) -> tuple[Lists, np.ndarray]:
    """Return each passage's distinct features and each text's passage offsets. Every text has at least one passage."""
    words = split_words(texts)
    shapes = Lists(_hash_word_shapes(words), words.hashes.offsets)
    ngrams = [ngram_hashes(words.hashes, n) for n in WORD_ORDERS] + [
        ngram_hashes(shapes, n) for n in SHAPE_ORDERS
    ]
    features = np.stack(
        [(hashes & N_FEATURES - 1).astype(np.int32) for hashes in ngrams], axis=1
    )
    n_passages = np.maximum(-(-shapes.lengths // PASSAGE_WORDS), 1)
    # A text's passage sizes differ by at most one word and sum to its word count.
    sizes = concat_ranges(shapes.lengths, shapes.lengths + n_passages) // np.repeat(
        n_passages, n_passages
    )
    return Lists(
        features.ravel(), len(ngrams) * lengths_to_offsets(sizes)
    ).as_sets(), lengths_to_offsets(n_passages)


def dual_coordinate_descent(
    features: Lists,
    values: Lists,
    signs: np.ndarray,
    train_idx: np.ndarray,
    cost: float,
) -> np.ndarray:
    """Return the weights, followed by the bias, that minimise |w|² / 2 plus `cost` times the training hinge loss."""
    weights = np.zeros(N_FEATURES)
    bias = 0.0
    alphas = np.zeros(len(signs))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(train_idx):
            indices = features.at(i)
            vector = values.at(i)
            sign = signs[i]
            gradient = sign * (weights[indices] @ vector + bias) - 1
            alpha = min(max(alphas[i] - gradient / (vector @ vector + 1), 0.0), cost)
            if step := (alpha - alphas[i]) * sign:
                weights[indices] += step * vector
                bias, alphas[i], max_violation = (
                    bias + step,
                    alpha,
                    max(max_violation, abs(gradient)),
                )
        if max_violation < _TOLERANCE:
            break
    return np.append(weights, bias)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, max_labels: int
) -> DataFrame:
    """Sample labelled documents and return one row per passage."""

    @arrow_udf("array<array<int>>")
    def featurize(texts: pa.Array) -> pa.Array:
        batches = (
            extract_passage_features(texts[rows]) for rows in slice_by_text_bytes(texts)
        )
        chunks = [
            pa.ListArray.from_arrays(offsets.astype(np.int32), features.to_arrow())
            for features, offsets in batches
        ]
        return pa.chunked_array(chunks, pa.list_(pa.list_(pa.int32()))).combine_chunks()

    valid_labels = (
        labels.where(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("best"))
        .where(col("quality") == col("best"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "quality", xxhash64("doc_id").alias("lot"))
    )
    sampled_labels = broadcast(valid_labels.orderBy("lot").limit(max_labels))
    is_holdout = (pmod("lot", _CALIBRATION_INTERVAL) == 0).alias("is_spare")
    labelled = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    return labelled.select(
        "lot", "quality", is_holdout, explode_outer(featurize("text")).alias("features")
    )


def _sample_for_solver(examples: DataFrame, max_entries: int) -> pa.Table:
    """Collect the first examples in id-hash (`lot`) order, up to a total of `max_entries` features."""
    sizes = (
        examples.groupBy("lot")
        .agg(F.sum(size("features")).alias("size"))
        .toArrow()
        .sort_by("lot")
    )
    excluded_hashes = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_entries
    ]
    sample = (
        examples.where(col("lot") < int(excluded_hashes[0]))
        if len(excluded_hashes)
        else examples
    )
    sort_keys = [("lot", "ascending"), ("tie", "ascending")]
    return sample.withColumn("tie", xxhash64("features")).toArrow().sort_by(sort_keys)


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute the log ratio of each feature's smoothed relative frequency in positive versus negative examples."""
    counts = (
        examples.select("quality", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(F.sum("quality").alias("good"), F.sum(1 - col("quality")).alias("bad"))
        .toArrow()
    )
    feature_ids = counts["feature"].to_numpy()
    pos_counts, neg_counts = (counts[name].to_numpy() + 1.0 for name in ("good", "bad"))
    ratios = np.zeros(N_FEATURES, np.float32)
    ratios[feature_ids] = np.log(pos_counts / pos_counts.sum()) - np.log(
        neg_counts / neg_counts.sum()
    )
    return ratios


def _scale_features(features: Lists, ratios: np.ndarray) -> Lists:
    """Return the features' log-count ratios, L2-normalised per passage so that long and short ones are comparable."""
    values = ratios[features.values]
    norms = np.sqrt(
        np.bincount(features.owners, values * values, len(features.lengths))
    ).astype(np.float32)
    return Lists(
        values / np.repeat(np.where(norms > 0, norms, 1), features.lengths),
        features.offsets,
    )


def _hash_word_shapes(words: Words) -> np.ndarray:
    """Hash the character classes of each word's first and last two bytes, and whether it repeats the previous word."""
    char_classes = np.arange(256, dtype=np.uint64)
    for (low, high), char_class in {
        b"09": "0",
        b"AZ": "A",
        b"az": "a",
        b"\x80\xff": "a",
    }.items():
        char_classes[low : high + 1] = ord(char_class)
    hashes = words.hashes.values
    first = words.starts
    last = words.ends - 1
    is_repeat = np.append(hashes == np.roll(hashes, 1), False)
    is_repeat[words.hashes.offsets] = False
    shapes = is_repeat[:-1].astype(np.uint64)
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | char_classes[words.data[positions]]
    return mix64(shapes)


def _fit_logistic(margins: np.ndarray, is_positive: np.ndarray) -> tuple[float, float]:
    """Fit the log-odds slope and intercept to smoothed labels using Newton's method (Platt scaling)."""
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    targets = np.where(is_positive, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    coefs = np.zeros(2)
    for _ in range(50):
        probs = _sigmoid(inputs @ coefs)
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        coefs -= np.linalg.solve(hessian, inputs.T @ (probs - targets))
    return float(coefs[0]), float(coefs[1])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
