"""Infer behaviour states from distance alone using a hidden Markov model fitted by Baum-Welch.

Each state emits either zero or a log-normally distributed distance. A gap in the samples restarts the
chain, and a null or negative distance is treated as unobserved.

Each recording is aligned to a grid of sampling periods and stored as one row per hour (a segment), which bounds
the row size. To match the result of an unsegmented chain, each segment is reduced to one small transfer matrix.
Each fish's matrices are combined into forward and backward messages at the segment boundaries, which are joined back
to the segments. The messages have little effect on the parameters, so the fit starts without them and refreshes them
only when the likelihood plateaus; each iteration is one scan. The fit ends when it plateaus immediately after a
refresh, and those messages are used for labelling.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    lit,
    log,
    octet_length,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    when,
    zeroifnull,
)

from statecourse.functions.times import HOUR, time_bucket
from statecourse.models.tasks import ConvergenceError, apply_to_groups, sum_over_batches
from statecourse.operators.joins import join_lookup
from statecourse.operators.summaries import summarise
from statecourse.protocol import DISTANCE, FISH_ID, SAMPLE_PERIOD, TIME
from statecourse.sources.scratch import staged

STATE_NAMES = ("deep_rest", "quiet_wake", "swimming")
SEGMENT_STEPS = HOUR // SAMPLE_PERIOD

_STEPS_AT_ONCE = 500_000
_MIN_SD = 0.05
_PSEUDO_COUNT = 0.01
_SEGMENT = ["_sequence", "_segment"]
_INFORMED = ["ticks", "distances", "before", "after"]
# Estimated memory for a segment's labels: bytes per tick from its first to its last, and fixed overhead per row.
_LABEL_BYTES, _ROW_BYTES = 13, 160


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM parameters, with one entry or row per state."""

    initial: np.ndarray
    transition: np.ndarray
    still: np.ndarray
    log_mean: np.ndarray
    log_sd: np.ndarray

    def log_evidence(self, distance: np.ndarray) -> np.ndarray:
        """Return the emission log-likelihood, up to a constant, of each distance under each state."""
        is_moving = (distance > 0)[:, None]
        z = (
            np.log(np.where(is_moving, distance[:, None], 1)) - self.log_mean
        ) / self.log_sd
        still_log_prob = np.where((distance == 0)[:, None], np.log(self.still), 0)
        return np.where(
            is_moving,
            np.log((1 - self.still) / self.log_sd) - z * z / 2,
            still_log_prob,
        )

    def smooth(
        self,
        distance: np.ndarray,
        run_starts: np.ndarray,
        segment_steps: int = SEGMENT_STEPS,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the forward-backward algorithm to concatenated runs; ``run_starts`` marks the first step of each.

        This is the in-memory equivalent of the Spark job: it splits runs into blocks and passes messages between them.
        """
        block_starts = _positions_in_run(run_starts) % segment_steps == 0
        return self.smooth_pieces(
            distance,
            block_starts,
            *self.messages(
                self.transfers(distance, block_starts), ~run_starts[block_starts]
            ),
        )

    def smooth_pieces(
        self,
        distance: np.ndarray,
        block_starts: np.ndarray,
        before: np.ndarray,
        after: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply forward-backward to blocks of runs given their ``messages``; ``block_starts`` marks where each begins.

        Returns the state posteriors, incoming transition posteriors and log-likelihood term of every step.
        The computation is vectorised across blocks, so the Python loops only span the longest block.
        """
        emission, log_max = self._evidence(distance)
        positions = _positions_in_run(block_starts)
        rows_by_position = np.split(
            np.argsort(positions, kind="stable"), np.cumsum(np.bincount(positions))[:-1]
        )
        prior = np.where(
            before.any(axis=1, keepdims=True), before @ self.transition, self.initial
        )

        forward = np.empty_like(emission)
        scale = np.empty(len(distance))
        for position, rows in enumerate(rows_by_position):
            joint = (
                forward[rows - 1] @ self.transition if position else prior
            ) * emission[rows]
            scale[rows] = joint.sum(axis=1)
            forward[rows] = joint / scale[rows, None]
        emission /= scale[:, None]
        backward = np.empty_like(emission)
        block_ends = np.roll(rows_by_position[0], -1) - 1
        backward[block_ends] = after / (after * forward[block_ends]).sum(
            axis=1, keepdims=True
        )
        for rows in reversed(rows_by_position[1:]):
            backward[rows - 1] = (emission[rows] * backward[rows]) @ self.transition.T

        prev_forward = np.roll(forward, 1, axis=0)
        prev_forward[block_starts] = before
        transition_posteriors = (
            prev_forward[:, :, None]
            * self.transition
            * (emission * backward)[:, None, :]
        )
        return forward * backward, transition_posteriors, np.log(scale) + log_max

    def transfers(self, distance: np.ndarray, block_starts: np.ndarray) -> np.ndarray:
        """Return each block's transfer matrix: P(observations, last state (column) | first state (row)), rescaled."""
        emission = self._evidence(distance)[0]
        start_indices = np.flatnonzero(block_starts)
        lengths = np.diff(start_indices, append=len(distance))
        active = np.arange(len(start_indices))
        matrices = emission[start_indices, None] * np.eye(len(self.initial))
        for position in range(1, lengths.max()):
            active = active[lengths[active] > position]
            product = (
                matrices[active]
                @ self.transition
                * emission[start_indices[active] + position, None]
            )
            matrices[active] = product / product.sum(axis=(1, 2), keepdims=True)
        return matrices

    def messages(
        self, transfer_matrices: np.ndarray, is_continuation: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute each block's boundary messages; ``is_continuation`` marks blocks in the same run as the previous one.

        ``before`` is the state distribution one step before the block given past observations, or zeros at the
        start of a run. ``after`` is the likelihood of future observations given the block's last state.
        """
        before = np.zeros(transfer_matrices.shape[:2])
        after = np.ones(transfer_matrices.shape[:2])
        continuation_blocks = np.flatnonzero(is_continuation)
        for block in continuation_blocks:
            prior = (
                before[block - 1] @ self.transition
                if is_continuation[block - 1]
                else self.initial
            )
            message = prior @ transfer_matrices[block - 1]
            before[block] = message / message.sum()
        for block in continuation_blocks[::-1]:
            message = self.transition @ transfer_matrices[block] @ after[block]
            after[block - 1] = message / message.sum()
        return before, after

    def _evidence(self, distance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each step's emission likelihoods divided by their maximum, and the log of that maximum."""
        log_emission = self.log_evidence(distance)
        log_max = log_emission.max(axis=1)
        return np.exp(log_emission - log_max[:, None]), log_max


def _positions_in_run(starts: np.ndarray) -> np.ndarray:
    index = np.arange(len(starts))
    return index - np.maximum.accumulate(np.where(starts, index, 0))


class _SegmentChunk:
    """A slice of segment ``rows``, concatenated and split into blocks at segment boundaries and sample gaps."""

    def __init__(self, ticks: pa.ListArray, distances: pa.ListArray, rows: slice):
        offsets = ticks[rows].offsets.to_numpy()
        self.rows = rows
        self.offsets = offsets - offsets[0]
        self.distance = distances[rows].flatten().to_numpy(zero_copy_only=False)
        self.ticks = ticks[rows].flatten().to_numpy()
        self.starts = np.diff(self.ticks, prepend=0) != 1
        self.starts[self.offsets[:-1]] = True
        block_ids = np.cumsum(self.starts) - 1
        self.first, self.last = (
            block_ids[self.offsets[:-1]],
            block_ids[self.offsets[1:] - 1],
        )

    def transfers(self, model: HiddenMarkovModel) -> np.ndarray:
        """Return one transfer matrix per segment. A gap makes the last state independent of the first."""
        matrices = model.transfers(self.distance, self.starts)
        gap_matrices = (
            matrices[self.first].sum(axis=2, keepdims=True)
            * (model.initial @ matrices[self.last])[:, None]
        )
        return np.where(
            (self.first == self.last)[:, None, None], matrices[self.first], gap_matrices
        )

    def smooth(
        self, model: HiddenMarkovModel, before: pa.ListArray, after: pa.ListArray
    ) -> tuple[np.ndarray, ...]:
        """Call ``smooth_pieces`` with each segment's messages applied to its first and last blocks."""
        shape = (self.last[-1] + 1, len(model.initial))
        forward_messages = np.zeros(shape)
        backward_messages = np.ones(shape)
        forward_messages[self.first] = (
            before[self.rows].flatten().to_numpy().reshape(-1, shape[1])
        )
        backward_messages[self.last] = (
            after[self.rows].flatten().to_numpy().reshape(-1, shape[1])
        )
        return model.smooth_pieces(
            self.distance, self.starts, forward_messages, backward_messages
        )

    def by_tick(self, values: np.ndarray) -> pa.ListArray:
        """Group per-step values into one list per segment, zero-padding gaps so it can be indexed by tick offset."""
        strides = np.diff(self.ticks, prepend=0)
        strides[self.offsets[:-1]] = 1
        indices = np.cumsum(strides) - 1
        padded = np.zeros(indices[-1] + 1, values.dtype)
        padded[indices] = values
        return pa.ListArray.from_arrays(
            np.append(indices[self.offsets[:-1]], len(padded)), padded
        )


def _iter_segment_chunks(
    ticks: pa.ListArray, distances: pa.ListArray
) -> Iterator[_SegmentChunk]:
    chunk_ids = ticks.offsets.to_numpy()[:-1] // _STEPS_AT_ONCE
    for start, count in zip(
        *np.unique(chunk_ids, return_index=True, return_counts=True)[1:], strict=True
    ):
        yield _SegmentChunk(ticks, distances, slice(start, start + count))


def _expected_counts(batch: pa.RecordBatch, model: HiddenMarkovModel) -> np.ndarray:
    """Sum per state: run starts, still and moving steps, log distances, their squares, log-likelihood, transitions."""
    counts = 0
    for chunk in _iter_segment_chunks(batch["ticks"], batch["distances"]):
        posteriors, transition_posteriors, log_likelihood = chunk.smooth(
            model, batch["before"], batch["after"]
        )
        distance = chunk.distance
        run_starts = ~transition_posteriors.any(axis=(1, 2))
        log_distance = np.log(np.where(distance > 0, distance, 1))
        terms = np.column_stack(
            [
                run_starts,
                distance == 0,
                distance > 0,
                log_distance,
                log_distance * log_distance,
                log_likelihood,
            ]
        )
        counts += np.hstack([posteriors.T @ terms, transition_posteriors.sum(axis=0)])
    return counts


def _m_step(counts: np.ndarray) -> HiddenMarkovModel:
    n_starts, n_still, n_moving = counts[:, :3].T + _PSEUDO_COUNT
    mean, mean_square = counts[:, 3:5].T / n_moving
    n_transitions = counts[:, 6:] + _PSEUDO_COUNT
    sd = np.sqrt(np.maximum(mean_square - mean**2, _MIN_SD**2))
    return HiddenMarkovModel(
        n_starts / n_starts.sum(),
        n_transitions / n_transitions.sum(axis=1, keepdims=True),
        n_still / (n_still + n_moving),
        mean,
        sd,
    )


def _with_tick_and_segment(samples: DataFrame) -> DataFrame:
    """Add the ``_SEGMENT`` key columns and ``_tick``. A sample with a null fish ID or time forms its own sequence."""
    has_fish_and_time = col(FISH_ID).isNotNull() & col(TIME).isNotNull()
    sequence_key = when(has_fish_and_time, concat(lit("fish "), FISH_ID)).otherwise(
        concat(lit("row "), "row_id")
    )
    keyed_df = samples.withColumns(
        {
            "_sequence": sequence_key,
            "_tick": zeroifnull(time_bucket(TIME, SAMPLE_PERIOD)),
        }
    )
    return keyed_df.withColumn("_segment", _segment_index("_tick"))


def _segment_index(tick_col: str) -> Column:
    return expr(f"({tick_col} - pmod({tick_col}, {SEGMENT_STEPS})) DIV {SEGMENT_STEPS}")


def _build_segments(keyed_df: DataFrame) -> DataFrame:
    """Return one row per sequence and hour, with its ``ticks``, ``distances``, and ``first`` and ``last`` tick."""
    valid_distance = when(col(DISTANCE) >= 0, col(DISTANCE))
    steps_df = summarise(
        keyed_df,
        [col("_tick").alias("ticks"), "_sequence"],
        distances=avg(valid_distance),
    )
    # Partial aggregation cannot shrink the steps any further, so repartition by segment before collect_list.
    partitioned_df = steps_df.withColumn(
        "_segment", _segment_index("ticks")
    ).repartition(*_SEGMENT)
    segments_df = summarise(
        partitioned_df,
        _SEGMENT,
        steps=sort_array(collect_list(struct("ticks", "distances"))),
    )
    tick_bounds = {"first": element_at("ticks", 1), "last": element_at("ticks", -1)}
    return segments_df.select(*_SEGMENT, "steps.ticks", "steps.distances").withColumns(
        tick_bounds
    )


def _default_messages(n_states: int) -> dict[str, Column]:
    return {"before": lit([0.0] * n_states), "after": lit([1.0] * n_states)}


def _with_messages(segments_df: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Add each segment's ``before`` and ``after`` messages. A task holds all of one fish's matrices in memory."""

    @arrow_udf("array<double>")
    def compute_transfers(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for ticks, distances in batches:
            for chunk in _iter_segment_chunks(ticks, distances):
                yield pa.array(list(map(np.ravel, chunk.transfers(model))))

    def compute_messages(
        first: np.ndarray, last: np.ndarray, through: np.ndarray
    ) -> dict:
        order = np.argsort(first)
        first = first[order]
        through = np.stack(through[order]).reshape(-1, *model.transition.shape)
        before, after = model.messages(
            through, np.append(False, first[1:] == last[order][:-1] + 1)
        )
        return {
            "_segment": first // SEGMENT_STEPS,
            "before": list(before),
            "after": list(after),
        }

    touches_boundary = (col("first") % SEGMENT_STEPS == 0) | (
        (col("last") + 1) % SEGMENT_STEPS == 0
    )
    boundary_segments_df = segments_df.filter(
        touches_boundary & col("_sequence").startswith("fish ")
    )
    transfers_df = boundary_segments_df.select(
        "_sequence",
        "first",
        "last",
        compute_transfers("ticks", "distances").alias("through"),
    )
    schema = "_segment bigint, before array<double>, after array<double>"
    messages_df = apply_to_groups(transfers_df, ["_sequence"], compute_messages, schema)
    message_cols = {
        name: coalesce(name, default)
        for name, default in _default_messages(len(model.initial)).items()
    }
    return join_lookup(segments_df, messages_df, _SEGMENT, "left").withColumns(
        message_cols
    )


def _init_model(n_states: int, log_mean: float, log_sd: float) -> HiddenMarkovModel:
    spread = max(log_sd, _MIN_SD)
    return HiddenMarkovModel(
        initial=np.full(n_states, 1 / n_states),
        transition=0.85 * np.eye(n_states) + 0.15 / n_states,
        still=np.geomspace(0.4, 0.02, n_states),
        log_mean=log_mean + spread * np.linspace(-1, 1, n_states),
        log_sd=np.full(n_states, spread / 2),
    )


def _fit_hmm(
    segments_df: DataFrame,
    model: HiddenMarkovModel,
    min_gain: float,
    max_iterations: int,
) -> tuple[HiddenMarkovModel, DataFrame]:
    """Run EM until the log-likelihood gain is at most ``min_gain``; return the model and segments with its messages."""
    n_states = len(model.initial)
    with_messages_df = segments_df.withColumns(_default_messages(n_states))
    message_model = None
    log_likelihoods = []
    for _ in range(max_iterations):
        e_step = partial(_expected_counts, model=model)
        counts = sum_over_batches(
            with_messages_df.select(_INFORMED),
            e_step,
            (n_states, 6 + n_states),
            _STEPS_AT_ONCE,
        )
        model = _m_step(counts)
        log_likelihoods.append(counts[:, 5].sum())
        if (
            len(log_likelihoods) > 1
            and log_likelihoods[-1] - log_likelihoods[-2] <= min_gain
        ):
            if message_model and len(log_likelihoods) == 2:
                return message_model, with_messages_df
            with_messages_df = staged(
                _with_messages(segments_df, model), "informed-segments"
            )
            message_model = model
            log_likelihoods = []
    raise ConvergenceError(
        f"the likelihood still rises after {max_iterations} iterations"
    )


def _labels(with_messages_df: DataFrame, model: HiddenMarkovModel) -> DataFrame:
    """Return each segment's ``_labels``: most likely ``states`` and ``probabilities``, by offset from ``_first``."""

    @arrow_udf("struct<states: array<int>, probabilities: array<double>>")
    def decode_states(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for ticks, distances, before, after in batches:
            for chunk in _iter_segment_chunks(ticks, distances):
                posteriors = chunk.smooth(model, before, after)[0]
                columns = [
                    posteriors.argmax(axis=1).astype(np.int32),
                    posteriors.max(axis=1) / posteriors.sum(axis=1),
                ]
                yield pa.StructArray.from_arrays(
                    list(map(chunk.by_tick, columns)), ["states", "probabilities"]
                )

    return with_messages_df.select(
        *_SEGMENT,
        col("first").alias("_first"),
        decode_states(*_INFORMED).alias("_labels"),
    )


@dataclass(frozen=True)
class Segmentation:
    """The fitted model, its state names, and the labelled samples."""

    model: HiddenMarkovModel
    names: list[str]
    samples: DataFrame


def segment_behaviour(
    samples: DataFrame,
    state_names: tuple[str, ...] = STATE_NAMES,
    tolerance: float = 2e-4,
    max_iterations: int = 1000,
) -> Segmentation:
    """Fit the model and add the most likely ``hidden_state`` and its ``probability`` to every sample.

    ``state_names`` are ordered from least to most active. Fitting stops once an iteration gains less than
    ``tolerance`` in log-likelihood per step, or raises ``ConvergenceError``. The scored ``state`` is not used.
    Segments hold only times and distances; their labels are joined back to the samples and looked up by tick.
    """
    keyed_df = _with_tick_and_segment(samples)
    segments_df = staged(_build_segments(keyed_df), "segments")
    segment_bytes = (
        _LABEL_BYTES * (col("last") - col("first") + 1)
        + octet_length("_sequence")
        + _ROW_BYTES
    )
    steps_df = segments_df.select(segment_bytes.alias("size"), posexplode("distances"))
    log_distance = log("col")
    agg_exprs = (
        F.count("*"),
        F.sum(when(col("pos") == 0, col("size"))),
        avg(log_distance),
        stddev_pop(log_distance),
    )
    n_steps, label_bytes, *moments = steps_df.agg(*map(zeroifnull, agg_exprs)).first()

    model, with_messages_df = _fit_hmm(
        segments_df,
        _init_model(len(state_names), *moments),
        tolerance * n_steps,
        max_iterations,
    )
    activity = model.log_mean + np.log1p(-model.still)
    names = [state_names[rank] for rank in np.argsort(np.argsort(activity))]

    joined_df = join_lookup(
        keyed_df, _labels(with_messages_df, model), _SEGMENT, lookup_bytes=label_bytes
    )
    tick_offset = (col("_tick") - col("_first")).cast("int")
    state, probability = (
        get(f"_labels.{field}", tick_offset) for field in ("states", "probabilities")
    )
    labelled_df = joined_df.withColumns(
        {"hidden_state": get(lit(names), state), "probability": probability}
    )
    return Segmentation(
        model, names, labelled_df.drop(*_SEGMENT, "_tick", "_first", "_labels")
    )
