"""Segment each home's timeline into occupancy states: away, asleep, at home or crowded.

A hidden Markov model runs over each day's 15-minute slots. It observes the air and temperature of
every indoor room, normalised against that home's medians so that one model serves all homes.
Heuristics provide the initial labels and define the states. Viterbi training then learns each
state's emission, hour-of-day and transition probabilities until the labels converge. Tasks decode
their days and return fixed-size sufficient statistics, which Spark sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.analytics.episodes import EPISODE_GAP
from hearthline.errors import NotConvergedError
from hearthline.functions import clock
from hearthline.functions.climate import null_if_implausible
from hearthline.operators.chunks import Series
from hearthline.operators.runs import find_runs
from hearthline.operators.workers import register_pickle_by_value
from hearthline.sources import tables
from hearthline.sources.scratch import materialize

register_pickle_by_value(__name__)

STATES = ("away", "asleep", "at_home", "crowded")
# Office work produces very different signals from an evening in the living room, so it has its
# own hidden state, which is reported as "at_home".
_HIDDEN_STATES = (*STATES, "working")
_REPORTED_STATES = (*STATES, "at_home")

_SLOTS_PER_DAY = 96
_HOUR_OF_SLOT = np.arange(_SLOTS_PER_DAY) // 4
_SIGNALS = ("salon_air", "bedroom_air", "office_air", "office_heat", "bedroom_heat")
_MIN_VARIANCE = 1e-3
# Cap on the squared z-score, so that no single signal dominates.
_MAX_EMISSION_PENALTY = 16
_OCCUPIED_AIR_THRESHOLD = np.log(1.15)
# "crowded" requires living-room air this far above the median. The state is heavily penalised
# below the threshold so that training does not extend it to ordinary evenings at home.
_CROWDED_AIR_THRESHOLD = np.log(1.5)
_IMPOSSIBLE_STATE_PENALTY = 1000
# Training has converged once a pass relabels at most this fraction of the slots.
_CONVERGENCE_TOLERANCE = 1e-3
_MAX_PASSES = 300
# Decoding uses many times the memory of its input, so tasks process days in small batches.
_DAY_BATCH_SIZE = 256


@dataclass(frozen=True)
class _OccupancyModel:
    """Per-state Gaussian emission parameters, and hour-of-day and transition log probabilities."""

    means: np.ndarray
    variances: np.ndarray
    log_hours: np.ndarray
    log_moves: np.ndarray

    @classmethod
    def from_sums(cls, sums: np.ndarray) -> _OccupancyModel:
        """Estimate a model from the summed output of :func:`_compute_sufficient_statistics`.

        Unobserved states get zero probability.
        """
        split_indices = np.cumsum([len(_SIGNALS)] * 3 + [24])
        counts, totals, squares, hours, transitions = np.split(
            sums.reshape(len(_HIDDEN_STATES), -1), split_indices, 1
        )
        means = totals / np.maximum(counts, 1)
        variances = np.maximum(
            squares / np.maximum(counts, 1) - means**2, _MIN_VARIANCE
        )
        log_hours, log_transitions = (
            np.log((n + 1) / (n + 1).sum(1)[:, None]) for n in (hours, transitions)
        )
        log_hours[hours.sum(axis=1) == 0] = -np.inf
        return cls(means, variances, log_hours, log_transitions)

    def decode(self, signals: np.ndarray) -> np.ndarray:
        """Return each day's most likely state sequence using the Viterbi algorithm."""
        z_squared = (signals[:, :, None] - self.means) ** 2 / self.variances
        log_emissions = (
            -np.nansum(
                np.minimum(z_squared, _MAX_EMISSION_PENALTY) + np.log(self.variances),
                axis=3,
            )
            / 2
        )
        scores = log_emissions + self.log_hours.T[_HOUR_OF_SLOT]
        scores[..., _HIDDEN_STATES.index("crowded")] -= _IMPOSSIBLE_STATE_PENALTY * (
            signals[..., 0] <= _CROWDED_AIR_THRESHOLD
        )
        for slot in range(1, _SLOTS_PER_DAY):
            scores[:, slot] += (scores[:, slot - 1, :, None] + self.log_moves).max(
                axis=1
            )
        states = scores.argmax(axis=2)
        for slot in reversed(range(_SLOTS_PER_DAY - 1)):
            states[:, slot] = (
                scores[:, slot] + self.log_moves.T[states[:, slot + 1]]
            ).argmax(1)
        return states


def _label_with_heuristics(signals: np.ndarray) -> np.ndarray:
    salon_air, bedroom_air, office_air, office_heat, _ = np.moveaxis(signals, 2, 0)
    is_night = (_HOUR_OF_SLOT >= 22) | (_HOUR_OF_SLOT < 8)
    rules = {
        "crowded": salon_air > _CROWDED_AIR_THRESHOLD,
        "working": (office_air > _OCCUPIED_AIR_THRESHOLD) | (office_heat > 1.5),
        "at_home": salon_air > _OCCUPIED_AIR_THRESHOLD,
        "asleep": is_night & (bedroom_air > 0),
    }
    return np.select(
        list(rules.values()),
        list(map(_HIDDEN_STATES.index, rules)),
        _HIDDEN_STATES.index("away"),
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _DAY_BATCH_SIZE):
            yield batch.slice(start, _DAY_BATCH_SIZE)


def _label(
    batch: pa.RecordBatch, model: _OccupancyModel | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signals and per-slot states for a batch of days; slots without data get -1."""
    slots = batch["slots"].flatten()
    day_index = np.repeat(np.arange(len(batch)), batch["slots"].value_lengths())
    signals = np.full((len(batch), _SLOTS_PER_DAY, len(_SIGNALS)), np.nan)
    signals[day_index, slots.field("slot_no").to_numpy()] = np.column_stack(
        [slots.field(name).to_numpy(zero_copy_only=False) for name in _SIGNALS]
    )
    states = model.decode(signals) if model else _label_with_heuristics(signals)
    return signals, np.where(np.isnan(signals).all(axis=2), -1, states)


def _compute_sufficient_statistics(
    signals: np.ndarray, states: np.ndarray
) -> np.ndarray:
    """Return per-state signal counts, sums and sums of squares, plus hour and transition counts."""
    parts = []
    for state in range(len(_HIDDEN_STATES)):
        in_state = states == state
        observed = signals[in_state]
        next_states = states[:, 1:][in_state[:, :-1]]
        parts += [
            np.isfinite(observed).sum(0),
            np.nansum(observed, 0),
            np.nansum(observed**2, 0),
        ]
        parts.append(np.bincount(_HOUR_OF_SLOT, weights=in_state.sum(axis=0)))
        parts.append(
            np.bincount(next_states[next_states >= 0], minlength=len(_HIDDEN_STATES))
        )
    return np.concatenate(parts)


def _build_daily_signals(readings: DataFrame) -> DataFrame:
    """Build one row per home and day, with the signals of up to 96 ``slots``."""
    log_air = {
        room: F.log(F.avg(null_if_implausible(f"air_{room}")))
        for room in ("salon", "chambre", "bureau")
    }
    # Weather and heating affect all rooms alike, so differences between rooms isolate occupancy.
    temperature_diffs = {
        name: F.avg(
            null_if_implausible(f"temperature_{room}")
            - null_if_implausible("temperature_salon")
        )
        for name, room in (("office_heat", "bureau"), ("bedroom_heat", "chambre"))
    }
    signal_aggs = log_air | temperature_diffs
    slot = clock.period_index("ts", clock.QUARTER_HOUR).alias("slot")
    slots = readings.groupBy("home_id", slot).agg(
        *(signal_aggs[name].alias(name) for name in signal_aggs)
    )
    # These windows hold one row per 15-minute slot, regardless of the sampling rate. Bedroom
    # heating is seasonal, so its baseline is the median of the same day.
    baseline_windows = dict.fromkeys(signal_aggs, Window.partitionBy("home_id"))
    baseline_windows["bedroom_heat"] = Window.partitionBy("home_id", "day")
    centred = slots.withColumn("day", F.expr(f"slot div {_SLOTS_PER_DAY}")).withColumns(
        {
            name: F.col(name) - F.median(name).over(baseline_windows[name])
            for name in signal_aggs
        }
    )
    observation = F.expr(f"""struct(
        slot % {_SLOTS_PER_DAY} AS slot_no, salon AS salon_air, chambre AS bedroom_air,
        bureau AS office_air, office_heat, bedroom_heat
    )""")
    return centred.groupBy("home_id", "day").agg(
        F.collect_list(observation).alias("slots")
    )


def _run_training_pass(
    days: DataFrame, model: _OccupancyModel | None, previous: _OccupancyModel | None
) -> np.ndarray:
    """Return the slot count, the number relabelled since ``previous``, and sufficient statistics."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = 0
        for batch in _split_batches(batches):
            signals, states = _label(batch, model)
            num_relabelled = (states != _label(batch, previous)[1]).sum()
            sums += np.r_[
                (states >= 0).sum(),
                num_relabelled,
                _compute_sufficient_statistics(signals, states),
            ]
        if np.ndim(sums):
            yield pa.record_batch({"place": np.arange(len(sums)), "amount": sums})

    by_index = days.mapInArrow(
        compute_partial_sums, "place bigint, amount double"
    ).groupBy("place")
    return np.array([total for _, total in sorted(by_index.sum("amount").collect())])


def _train(days: DataFrame) -> _OccupancyModel | None:
    """Run Viterbi training to convergence and return the model, or None if ``days`` is empty."""
    model = previous = None
    for _ in range(_MAX_PASSES):
        sums = _run_training_pass(days, model, previous)
        if not len(sums) or (model and sums[1] <= _CONVERGENCE_TOLERANCE * sums[0]):
            return model
        model, previous = _OccupancyModel.from_sums(sums[2:]), model
    raise NotConvergedError(
        f"The occupancy model did not settle in {_MAX_PASSES} passes."
    )


def infer_occupancy_states(readings: DataFrame, learn: bool = True) -> DataFrame:
    """Return each home's ``state`` segments, from ``segment_start`` to ``segment_end`` (exclusive).

    ``slots`` counts the 15-minute slots observed in a segment. Periods without readings are
    omitted. If ``learn`` is false, only the heuristics are applied.
    """
    days = materialize(_build_daily_signals(readings))
    model = _train(days) if learn else None

    def label_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            _, states = _label(batch, model)
            row, slot_no = np.nonzero(states >= 0)
            slot = batch["day"].to_numpy()[row] * _SLOTS_PER_DAY + slot_no
            state = pa.array(_REPORTED_STATES).take(states[row, slot_no])
            home_id = batch["home_id"].take(row)
            yield pa.record_batch({"home_id": home_id, "slot": slot, "state": state})

    timeline = days.mapInArrow(
        label_slots, "home_id bigint, slot bigint, state string"
    ).withColumn("ts", clock.period_start("slot", clock.QUARTER_HOUR))
    series = Series(["home_id"], ["ts"], clock.period_index("ts", clock.DAY))
    return find_runs(timeline, series, "state", max_gap=EPISODE_GAP).select(
        "home_id",
        F.col("run_start").alias("segment_start"),
        (F.col("run_end") + clock.interval(clock.QUARTER_HOUR)).alias("segment_end"),
        "state",
        F.col("run_length").alias("slots"),
    )


def query_occupancy_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home's timeline as away, asleep, at home and crowded segments."""
    return infer_occupancy_states(tables.READINGS.read(spark, data_dir))
