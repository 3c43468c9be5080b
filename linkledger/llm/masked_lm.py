"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context by a ``WindowNetwork``. The sum of
these conditional log-probabilities measures how closely a document resembles the training corpus.

Training uses all documents and never shuffles them. Spark counts every token. The most frequent tokens get their own
ids; the rest share one out-of-vocabulary (OOV) class, within which ``RareTokenModel`` scores them by frequency. In each
round, every task trains a replica of the network on its partition, and a grouped aggregation averages the replicas.
The driver collects only the network's vocabulary and one set of weights, whose sizes are set by the configuration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkledger.functions.naming import unique_column_name
from linkledger.llm.batches import (
    SLICE_SIZE,
    split_bytes,
    flatten_bytes,
    apply_in_batches,
    parent_indices,
    iter_slices,
)
from linkledger.llm.columns import make_struct, text_or_empty, with_struct_fields
from linkledger.llm.rare_tokens import (
    TOKEN_COUNTS_TYPE,
    TokenGainLookup,
    RareTokenModel,
)
from linkledger.llm.window_network import WindowNetwork
from linkledger.operators.joins import salted_join
from linkledger.operators.scratch import materialize

# Longer tokens always fall back to byte-level scoring, which bounds the vocabulary size in bytes.
MAX_TOKEN_BYTES = 64

_UNKNOWN_TOKEN_ID = 0
_NUM_WEIGHT_BLOCKS = 256
_BLOCK_SCHEMA = "block INT, examples BIGINT, weights BINARY"
_SCORE_TYPE = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("n_unknown", pa.int64()),
        ("partial", pa.float64()),
        ("tally", TOKEN_COUNTS_TYPE),
    ]
)

# Tokenizer class of each UTF-8 byte. The lead bytes of general punctuation, symbols, East Asian scripts and emoji
# start single-character tokens, like ASCII punctuation.
_SPACE, _LETTER, _ALONE, _CONTINUES = range(4)
_BYTE_CLASSES = np.array(
    [
        _SPACE if byte <= 32 else _LETTER if chr(byte).isalnum() else _ALONE
        for byte in range(0x80)
    ]
    + [
        _CONTINUES if byte < 0xC0 else _LETTER if byte < 0xE2 else _ALONE
        for byte in range(0x80, 0x100)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the masked language model.

    Attributes:
        vocabulary_size: number of token ids. The most frequent tokens get their own; the rest share one and are
            scored by frequency.
        mask_rate: fraction of each document's tokens that is masked and predicted per epoch.
        rounds: number of weight-averaging rounds per epoch. Each round trains on its own subset of the documents.
        max_held_tokens: maximum number of token counts kept in task memory to avoid a join. Only affects performance.
    """

    vocabulary_size: int = 8100
    reach: int = 2
    mask_rate: float = 0.15
    epochs: int = 1
    rounds: int = 3
    batch_size: int = 1024
    learning_rate: float = 0.1
    seed: int = 0
    max_held_tokens: int = 1 << 20


@dataclass(frozen=True, eq=False)
class Predictor:
    """Model state sent to tasks. ``vocabulary`` lists tokens by id; the first is empty and represents OOV tokens."""

    vocabulary: list[bytes]
    network: WindowNetwork
    weights: np.ndarray

    def token_log_probabilities(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's row index, id and log-probability given its context, for a batch of texts.

        OOV tokens fall back to byte-level scoring.
        """
        return self._predict(*tokenize(texts))

    def score(self, gain_lookup: TokenGainLookup, texts: pa.Array) -> pa.Array:
        """Return each text's token counts, partial score and counts of rare tokens not resolved by ``gain_lookup``.

        The partial score is the sum of the log-probabilities and the gains found in ``gain_lookup``.
        """
        tokens, offsets = tokenize(texts)
        row_indices, ids, log_probs = self._predict(tokens, offsets)
        needs_lookup = (ids == _UNKNOWN_TOKEN_ID) & (
            pc.binary_length(tokens).to_numpy() <= MAX_TOKEN_BYTES
        )
        gains, unresolved_counts = gain_lookup.look_up(
            tokens.filter(needs_lookup), row_indices[needs_lookup], len(texts)
        )
        fields = [
            np.diff(offsets),
            np.bincount(row_indices[ids == _UNKNOWN_TOKEN_ID], minlength=len(texts)),
            np.bincount(row_indices, log_probs, len(texts)).astype(np.float64) + gains,
            unresolved_counts,
        ]
        return pa.StructArray.from_arrays(fields, fields=list(_SCORE_TYPE))

    def _predict(
        self, tokens: pa.Array, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = self.ids_of(tokens)
        row_indices = parent_indices(offsets)
        log_probs = self.network.log_probabilities(
            self.weights, self.contexts(ids, row_indices, np.arange(len(ids))), ids
        )
        log_probs[ids == _UNKNOWN_TOKEN_ID] += self.spelling(
            tokens.filter(ids == _UNKNOWN_TOKEN_ID)
        )
        return row_indices, ids, log_probs

    def ids_of(self, tokens: pa.Array) -> np.ndarray:
        return (
            pc.index_in(tokens, pa.array(self.vocabulary, tokens.type))
            .fill_null(_UNKNOWN_TOKEN_ID)
            .to_numpy()
        )

    def contexts(
        self, ids: np.ndarray, row_indices: np.ndarray, masked_positions: np.ndarray
    ) -> np.ndarray:
        """Return the context window of each masked position. Windows never cross text boundaries."""
        radius = self.network.reach
        padded_positions = np.arange(len(ids)) + (row_indices + 1) * radius
        padded_ids = np.full(
            padded_positions.max(initial=0) + radius + 1,
            self.network.n_tokens,
            np.int32,
        )
        padded_ids[padded_positions] = ids
        return np.column_stack(
            [
                padded_ids.take(padded_positions[masked_positions] + offset)
                for offset in range(-radius, radius + 1)
                if offset
            ]
        )

    def spelling(self, tokens: pa.Array) -> np.ndarray:
        """Return the log-probability of each token's bytes and terminator, using the vocabulary's byte frequencies."""
        byte_counts = (
            np.bincount(
                np.frombuffer(b" ".join(self.vocabulary), np.uint8), minlength=256
            )
            + 1
        )
        log_probs = np.log(byte_counts / byte_counts.sum())
        data, offsets = flatten_bytes(tokens)
        return np.add.reduceat(log_probs[data], offsets[:-1]) + log_probs[ord(" ")]


@dataclass(frozen=True)
class MaskedModel:
    predictor: Predictor
    rare_tokens: RareTokenModel


def train_masked_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaskedModel:
    """Count tokens and train the network on the ``text`` column.

    Frequency ties are broken by the tokens' byte values. Duplicate rows are counted every time they occur.
    With no text, the vocabulary is empty and all tokens use byte-level scoring. The weights depend on the partitioning.
    """
    texts_df = docs.select(text_or_empty().alias("text"))
    counts_df = (
        texts_df.mapInArrow(_count_tokens, "token BINARY, n BIGINT")
        .groupBy("token")
        .agg(F.sum("n").alias("n"))
    )
    counts_df = materialize(counts_df)
    top_tokens = counts_df.orderBy(F.desc("n"), "token").take(
        training.vocabulary_size
    ) or [(b"", 0)]
    counts = np.array([count for _, count in top_tokens])
    counts[_UNKNOWN_TOKEN_ID] -= counts[1:].sum()
    network = WindowNetwork(len(counts), training.reach)
    weights = network.initial_weights(counts, training.seed)
    predictor = Predictor([bytes(token) for token, _ in top_tokens], network, weights)
    cutoff_token, cutoff_count = top_tokens[-1]
    rare_df = counts_df.filter(
        (F.col("n") < cutoff_count)
        | ((F.col("n") == cutoff_count) & (F.col("token") > F.lit(cutoff_token)))
    )
    rare_tokens = RareTokenModel.from_counts(
        rare_df,
        int(counts[_UNKNOWN_TOKEN_ID]),
        predictor.spelling,
        training.max_held_tokens,
    )
    return MaskedModel(_fit_predictor(predictor, docs, training), rare_tokens)


def score_documents(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``n_unknown``, ``pseudo_log_likelihood`` in nats, and ``mean_log_probability`` per token.

    ``n_unknown`` counts the tokens outside the network's vocabulary. Null and blank texts have no tokens, a sum of 0
    and a null mean. Scores do not depend on other rows, and duplicate texts get the same score. Scores are joined back
    on a hash of the text, so only the columns used downstream are shuffled.
    """
    join_key = unique_column_name("digest", docs)
    score_col = unique_column_name("score", docs)
    digest = F.unhex(F.sha2(text_or_empty(), 256))
    prediction = apply_in_batches(
        partial(model.predictor.score, model.rare_tokens.held),
        text_or_empty(),
        _SCORE_TYPE,
    )
    predictions_df = docs.select(digest.alias("digest"), prediction.alias("found"))
    predictions_df = materialize(
        predictions_df.select(
            "digest", "found.*", F.monotonically_increasing_id().alias("row")
        )
    )
    log_likelihood = (
        F.col("partial")
        + F.col("n_unknown") * model.rare_tokens.log_novelty
        + F.zeroifnull("gain")
    )
    score_struct = make_struct(
        n_tokens=F.col("n_tokens"),
        n_unknown=F.col("n_unknown"),
        pseudo_log_likelihood=log_likelihood,
        mean_log_probability=F.try_divide(log_likelihood, "n_tokens"),
    )
    scores_df = (
        predictions_df.join(
            model.rare_tokens.total_gains(predictions_df), "row", "left"
        )
        .groupBy(F.col("digest").alias(join_key))
        .agg(F.min(score_struct).alias(score_col))
    )
    return with_struct_fields(
        salted_join(docs.withColumn(join_key, digest), scores_df, [join_key]),
        F.col(score_col),
    ).drop(join_key, score_col)


def tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split a batch of texts into lowercased words and symbols. Return the tokens as bytes and per-text offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    byte_classes = _BYTE_CLASSES.take(data)
    in_word = (byte_classes == _LETTER) | (byte_classes == _CONTINUES)
    wide_char_starts = np.flatnonzero(data >= 0xE2)
    in_word[wide_char_starts + 2 + (data[wide_char_starts] >= 0xF0)] = False
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_token_start = (byte_classes == _ALONE) | (
        (byte_classes == _LETTER) & ~prev_in_word[:-1]
    )
    in_token = byte_classes != _SPACE
    return split_bytes(
        data[in_token], np.flatnonzero(is_token_start[in_token])
    ), np.flatnonzero(is_token_start).searchsorted(offsets)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield token counts for each slice, with the total count keyed by the empty token."""
    for batch in batches:
        for texts in iter_slices(batch["text"], 4 * SLICE_SIZE):
            tokens, _ = tokenize(texts)
            values, counts = tokens.value_counts().flatten()
            counts_batch = pa.record_batch(
                {"token": values.cast(pa.binary()), "n": counts}
            )
            yield counts_batch.filter(
                pc.less_equal(pc.binary_length(values), MAX_TOKEN_BYTES)
            )
            yield pa.record_batch({"token": [b""], "n": [len(tokens)]})


def _fit_predictor(
    model: Predictor, docs: DataFrame, training: TrainingConfig
) -> Predictor:
    for round_number in range(training.epochs * training.rounds):
        round_df = docs.filter(
            F.pmod(F.xxhash64("text"), F.lit(training.rounds))
            == round_number % training.rounds
        )
        replicas_df = round_df.select(text_or_empty().alias("text")).mapInArrow(
            partial(_train_partition, model, training, round_number), _BLOCK_SCHEMA
        )
        blocks = sorted(
            replicas_df.repartition("block")
            .mapInArrow(_average_weight_blocks, _BLOCK_SCHEMA)
            .collect()
        )
        if blocks:
            model = replace(
                model,
                weights=np.frombuffer(
                    b"".join(block.weights for block in blocks), np.float32
                ),
            )
    return model


def _train_partition(
    model: Predictor,
    training: TrainingConfig,
    round_number: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Train on one partition with Adagrad. Masking is deterministic across task retries."""
    rng = np.random.default_rng(
        [training.seed, round_number, TaskContext.get().partitionId()]
    )
    weights, squared_grad_sum, n_examples = (
        model.weights.copy(),
        np.ones_like(model.weights),
        0,
    )
    learning_rate = training.learning_rate / (1 + round_number) ** 0.5
    for batch in batches:
        for texts in iter_slices(batch["text"]):
            tokens, offsets = tokenize(texts)
            ids = model.ids_of(tokens)
            masked_positions = rng.permutation(
                np.flatnonzero(rng.random(len(ids)) < training.mask_rate)
            )
            contexts = model.contexts(ids, parent_indices(offsets), masked_positions)
            targets = ids[masked_positions]
            for start in range(0, len(masked_positions), training.batch_size):
                minibatch = slice(start, start + training.batch_size)
                gradient = model.network.gradient(
                    weights, contexts[minibatch], targets[minibatch]
                )
                squared_grad_sum += gradient * gradient
                weights -= learning_rate * gradient / np.sqrt(squared_grad_sum)
            n_examples += len(masked_positions)
    if n_examples:
        yield _to_record_batch(
            [
                (block_id, n_examples, block)
                for block_id, block in enumerate(
                    np.array_split(weights, _NUM_WEIGHT_BLOCKS)
                )
            ]
        )


def _average_weight_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Average each block across replicas, weighted by example count. Only running sums are kept in memory."""
    sums: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        for block_id, n_examples, weights in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            count, weighted_sum = sums.get(block_id, (0, 0.0))
            sums[block_id] = (
                count + n_examples,
                weighted_sum
                + n_examples * np.frombuffer(weights, np.float32).astype(np.float64),
            )
    if sums:
        yield _to_record_batch(
            [
                (block_id, count, weighted_sum / count)
                for block_id, (count, weighted_sum) in sums.items()
            ]
        )


def _to_record_batch(blocks: list[tuple[int, int, np.ndarray]]) -> pa.RecordBatch:
    block_ids, example_counts, block_weights = zip(*blocks)
    serialized_weights = [
        weights.astype(np.float32).tobytes() for weights in block_weights
    ]
    return pa.record_batch(
        {
            "block": pa.array(block_ids, pa.int32()),
            "examples": example_counts,
            "weights": serialized_weights,
        }
    )
