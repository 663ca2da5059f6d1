"""Text classifier using supervised subword embeddings, based on Joulin, Grave, Bojanowski and Mikolov (2017).

Each word and its character n-grams are hashed to learned embeddings. A document is represented by the mean of its
embeddings, which a softmax layer maps to class probabilities. Training runs stochastic gradient descent on the
executors: each shard of the sample trains a local model replica, and the replicas are averaged after every epoch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from flagfall.llm import arrays
from flagfall.llm.parcels import Batches
from flagfall.llm.tables import deduplicate_by_id, settled
from flagfall.llm.texts import Texts, apply_kernel, bounded_slices, code_points
from flagfall.sources import filesystem

REPEATED_WORD_ROW = 0
# Number of blocks each model replica is split into for averaging on the executors.
AVERAGING_BLOCKS = 256
BLOCK_SCHEMA = "block long, values binary"
MODEL_COLUMNS = ["ngram_sizes", "vectors", "weights", "biases"]


@dataclass(frozen=True)
class FeatureConfig:
    """Feature hashing settings that map words to rows of the embedding table.

    Mean pooling cannot distinguish a text that keeps repeating one word from a text about that word, so a word
    identical to the previous one is replaced by a special repeat token with its own embedding.
    """

    buckets: int = 1 << 18
    ngram_sizes: tuple[int, ...] = (3, 4)

    def of(
        self, column: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return two ragged arrays with their offsets: token IDs per text, and embedding rows per token ID."""
        texts = Texts.of(column)
        words = texts.words()
        encoded = pa.array(texts.hashes(words)).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        vocab_positions = np.empty(len(encoded.dictionary), np.int64)
        vocab_positions[word_ids] = np.arange(len(word_ids))

        # Concatenate the distinct words, with a space before and after each as a word boundary marker.
        lengths = words.ends[vocab_positions] - words.starts[vocab_positions] + 1
        vocab_bytes = texts.data[
            arrays.concat_ranges(words.starts[vocab_positions], lengths)
        ]
        vocab_bytes[np.cumsum(lengths) - 1] = ord(" ")
        characters = code_points(" " + vocab_bytes.tobytes().decode(errors="replace"))
        boundaries = np.flatnonzero(characters == ord(" "))

        ngram_counts = [
            np.maximum(np.diff(boundaries) + 2 - size, 0) for size in self.ngram_sizes
        ]
        offsets = arrays.lengths_to_offsets(
            sum(ngram_counts, np.ones(len(vocab_positions), np.int64))
        )
        hashes = np.empty(offsets[-1], np.uint64)
        write_offsets = offsets[:-1] + 1
        hashes[offsets[:-1]] = encoded.dictionary.to_numpy()
        for size, count in zip(self.ngram_sizes, ngram_counts):
            ngrams = arrays.hash_windows(characters, size)
            hashes[arrays.concat_ranges(write_offsets, count)] = ngrams[
                arrays.concat_ranges(boundaries[:-1], count)
            ]
            write_offsets += count

        token_ids = np.full(len(word_ids), len(vocab_positions))
        run_starts = arrays.run_offsets(word_ids, arrays.parent_indices(words.counts))[
            :-1
        ]
        token_ids[run_starts] = word_ids[run_starts]
        rows = np.append((hashes % self.buckets).view(np.int64), REPEATED_WORD_ROW)
        return token_ids, words.offsets, rows, np.append(offsets, len(rows))


@dataclass(frozen=True)
class TrainingConfig:
    """Model and training hyperparameters.

    At most ``max_examples`` labelled documents are sampled by ID hash. Training runs for ``passes`` epochs, in which
    each of the ``shards`` makes ``steps`` updates. The learning rate decays linearly to 0.
    """

    max_examples: int = 20_000
    dimensions: int = 8
    shards: int = 6
    passes: int = 4
    steps: int = 3000
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model: one embedding per feature bucket, and the weights and biases of the softmax layer."""

    features: FeatureConfig
    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as one Parquet row, whose size is set by the buckets and dimensions."""
        fields = self.features.ngram_sizes, self.vectors, self.weights, self.biases
        spark.createDataFrame(
            pa.table([[np.ravel(field)] for field in fields], MODEL_COLUMNS)
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SubwordClassifier":
        """Load a model written by ``save``. The loaded model produces identical probabilities."""
        table = spark.read.parquet(filesystem.literal_path(path)).toArrow()
        ngram_sizes, vectors, weights, biases = (
            arrays.from_list_array(table[name])[0] for name in MODEL_COLUMNS
        )
        weights = weights.reshape(-1, len(biases))
        vectors = vectors.reshape(-1, len(weights))
        return cls(
            FeatureConfig(len(vectors), tuple(ngram_sizes.tolist())),
            vectors,
            weights,
            biases,
        )

    def classify(
        self, documents: DataFrame, output_col: str = "probabilities"
    ) -> DataFrame:
        """Add a column of class probabilities, in class order, computed solely from the full ``text``.

        Null text and text without words map to the zero vector, so only the biases apply. All rows are preserved,
        including duplicates, as are all columns except an existing ``output_col``. No shuffle is required.
        """
        # Mean pooling commutes with the linear output layer, so only the per-bucket logits are broadcast.
        bucket_logits = documents.sparkSession.sparkContext.broadcast(
            self.vectors @ self.weights
        )
        features, biases = self.features, self.biases

        def predict(column: pa.Array) -> pa.Array:
            token_ids, token_offsets, rows, row_offsets = features.of(column)
            token_logits = arrays.row_sums(
                bucket_logits.value.take(rows, axis=0), row_offsets, np.float64
            )
            logit_sums = arrays.row_sums(
                token_logits.take(token_ids, axis=0), token_offsets, np.float64
            )
            feature_counts = arrays.row_sums(
                np.diff(row_offsets)[token_ids], token_offsets
            )
            probabilities = _softmax(
                logit_sums / np.maximum(feature_counts, 1)[:, None] + biases
            )
            return arrays.to_list_array(
                probabilities.ravel(), np.full(len(column), len(biases))
            )

        return documents.withColumn(
            output_col,
            apply_kernel(predict, col("text").cast("string"), "array<double>"),
        )


def train_classifier(
    documents: DataFrame,
    labels: DataFrame,
    num_classes: int = 2,
    training: TrainingConfig = TrainingConfig(),
    features: FeatureConfig = FeatureConfig(),
) -> SubwordClassifier:
    """Train on document ``text`` joined to ``labels`` on ``doc_id``, using labels in ``[0, num_classes)``.

    Null IDs and out-of-range labels are ignored. Duplicate IDs count once, with their minimum label and maximum text.
    With no training examples, the model predicts uniform probabilities. It does not depend on input partitioning.
    """
    valid_df = labels.filter(col("label").between(0, num_classes - 1)).join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    id_hash = xxhash64("doc_id", lit(training.seed))
    deduped_labels = valid_df.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label")
    )
    sampled_labels = settled(
        deduped_labels.orderBy(id_hash, "doc_id").limit(training.max_examples)
    )
    texts = deduplicate_by_id(
        documents.select("doc_id", col("text").cast("string")), "doc_id", "text"
    )
    train_df = texts.join(broadcast(sampled_labels), "doc_id")
    shards = settled(
        train_df.repartitionById(
            training.shards, pmod(id_hash, training.shards).cast("int")
        )
    )

    weights = np.random.default_rng(training.seed).normal(
        0, training.dimensions**-0.5, (training.dimensions, num_classes)
    )
    params = [
        np.zeros((features.buckets, training.dimensions)),
        weights,
        np.zeros(num_classes),
    ]
    params = [param.astype(np.float32) for param in params]
    for epoch in range(training.passes):
        params = _train_averaged_epoch(shards, params, epoch, training, features)
    return SubwordClassifier(features, *params)


def _train_averaged_epoch(
    shards: DataFrame,
    params: list[np.ndarray],
    epoch: int,
    training: TrainingConfig,
    features: FeatureConfig,
) -> list[np.ndarray]:
    broadcast_params = shards.sparkSession.sparkContext.broadcast(params)

    def train_shard(batches: Batches) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            shard = pa.concat_batches(batches).sort_by("doc_id")
            local_params = [param.copy() for param in broadcast_params.value]
            _run_sgd_epoch(
                *local_params, list(_iter_examples(shard, features)), epoch, training
            )
            blocks = np.array_split(
                np.concatenate([param.ravel() for param in local_params]),
                AVERAGING_BLOCKS,
            )
            yield pa.record_batch(
                {
                    "block": np.arange(len(blocks)),
                    "values": [block.tobytes() for block in blocks],
                }
            )

    def average(replicas: pa.Table) -> pa.Table:
        # Sort the replicas so that the floating-point sum is bitwise identical regardless of arrival order.
        mean = np.mean(
            [
                np.frombuffer(buffer, np.float32)
                for buffer in sorted(replicas["values"].to_pylist())
            ],
            axis=0,
        )
        return pa.table({"block": replicas["block"][:1], "values": [mean.tobytes()]})

    means = (
        shards.mapInArrow(train_shard, BLOCK_SCHEMA)
        .groupBy("block")
        .applyInArrow(average, BLOCK_SCHEMA)
        .toArrow()
    )
    broadcast_params.destroy()
    if not means.num_rows:
        return params
    flat_params = np.frombuffer(
        b"".join(means.sort_by("block")["values"].to_pylist()), np.float32
    )
    end_offsets = np.cumsum([param.size for param in params])
    return [
        mean.reshape(param.shape)
        for mean, param in zip(np.split(flat_params, end_offsets), params)
    ]


def _iter_examples(
    shard: pa.RecordBatch, features: FeatureConfig
) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Yield each document's distinct embedding rows, their relative frequencies, and its label."""
    for chunk in bounded_slices(shard["text"]):
        token_ids, token_offsets, rows, row_offsets = features.of(shard["text"][chunk])
        lengths = np.diff(row_offsets)
        rows = rows.astype(np.int32)
        for ids, label in zip(
            np.split(token_ids, token_offsets[1:-1]), shard["label"][chunk].to_pylist()
        ):
            buckets, counts = np.unique(
                rows[arrays.concat_ranges(row_offsets[ids], lengths[ids])],
                return_counts=True,
            )
            yield buckets, (counts / max(counts.sum(), 1)).astype(np.float32), label


def _run_sgd_epoch(
    vectors: np.ndarray,
    weights: np.ndarray,
    biases: np.ndarray,
    examples: list,
    epoch: int,
    training: TrainingConfig,
) -> None:
    """Run one epoch of stochastic gradient descent on the cross-entropy loss, updating parameters in place."""
    order = np.resize(
        np.random.default_rng([training.seed, epoch]).permutation(len(examples)),
        training.steps,
    )
    for step, (rows, freqs, label) in enumerate(examples[index] for index in order):
        lr = training.learning_rate * (
            1 - (epoch + step / training.steps) / training.passes
        )
        embeddings = vectors.take(rows, axis=0)
        hidden = freqs @ embeddings
        grad_logits = _softmax(hidden @ weights + biases)
        grad_logits[label] -= 1
        # Normalize the update so that the mean embedding moves as far for a long, varied text as for a single word.
        vectors[rows] = embeddings - np.outer(
            freqs / (freqs @ freqs or 1), lr * (weights @ grad_logits)
        )
        weights -= lr / (1 + hidden @ hidden) * np.outer(hidden, grad_logits)
        biases -= lr * grad_logits


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
