"""Elastic-net multinomial logistic regression for sparse counts of very many features.

MLlib fetches eight bytes for every class and feature in every iteration. Here the executors add the penalty
to the gradient themselves. The slope that remains is 0 for every weight that the L1 penalty holds at 0, and
tends to 0 for the others, so that two bytes of it lead to the same optimum. Weights and objective keep
double precision, and every iteration examines every row and feature. Neither weights nor slopes travel
if they are 0.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.workspace import materialize

_PACK_DTYPES = {
    "labels": np.int32,
    "sizes": np.int32,
    "places": np.int32,
    "counts": np.int32,
}
# The arrays of this many reviews stay in a core's cache.
_ROWS_PER_PACK = 2000
# A task that adds up gradients gets stripes that amount to this many whole ones.
_GRADIENTS_PER_SUM = 4
# The optimizer's memory, the span over which it tests for convergence, and its line search.
_LBFGS_HISTORY_SIZE = 10
_CONVERGENCE_WINDOW = 20
_ARMIJO_CONSTANT = 1e-4
_MIN_STEP_SIZE = 1e-10

# Executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class ElasticNetPenalty:
    """The factors of the standardised weights' absolute values, and of half their squares."""

    l1: float
    l2: float


class WideRegression:
    """Examples of ``label`` and sparse ``counts``, packed once for any number of fits.

    ``columns`` lists every index that occurs. The features are the counts there, times the ``scales``.
    """

    def __init__(
        self, examples: DataFrame, columns: np.ndarray, scales: np.ndarray, tasks: int
    ) -> None:
        examples = examples.coalesce(tasks)
        summary = Summarizer.metrics("count", "mean", "std").summary(F.col("counts"))
        self.rows, means, deviations = examples.select(summary).first()[0]
        # The intercept is the weight of a last feature that is always 1.
        self._scales = np.append(scales, 1)
        self.means = np.append(means.toArray()[columns], 0)
        self._deviations = np.append(deviations.toArray()[columns], 1) * (
            self._scales != 0
        )
        self.factors = _safe_reciprocal(self._deviations)
        self.stripes = math.ceil(tasks / _GRADIENTS_PER_SUM)
        self.packs = materialize(_pack_examples(examples, columns))

    def fit(
        self,
        start: np.ndarray,
        penalty: ElasticNetPenalty,
        max_iterations: int,
        tolerance: float,
    ) -> tuple[np.ndarray, list[float]]:
        """The fitted coefficients, and the objective from iteration 0 on.

        Coefficients, like ``start``, have a row for each class: its weights, and then its intercept.
        """
        point = start * self._scales * self._deviations
        point[:, -1] += (start * self._scales * self.means).sum(axis=1)
        with closing(_Objective(self, len(start), penalty)) as objective:
            point, history = _minimise_owlqn(
                objective, point.ravel(), max_iterations, tolerance
            )
        coefficients = _unstandardise_coefficients(
            point, self.means, self.factors
        ) * _safe_reciprocal(self._scales)
        coefficients[:, -1] -= coefficients[:, -1].mean()
        return coefficients, history


class _Objective:
    """The penalised mean log loss at a point: the coefficients of centred features of deviation 1, flattened."""

    def __init__(
        self, regression: WideRegression, classes: int, penalty: ElasticNetPenalty
    ) -> None:
        self._regression = regression
        self._penalty = penalty
        self._width = len(regression.means)
        self._context = regression.packs.sparkSession.sparkContext
        self._scaling = self._context.broadcast((regression.means, regression.factors))
        self._is_weight = _is_weight(np.arange(classes * self._width), self._width)
        self.l1 = penalty.l1 * self._is_weight

    def close(self) -> None:
        """Free what the executors hold."""
        self._scaling.destroy()

    def cheapest(self, point: np.ndarray) -> np.ndarray:
        """The point with the least penalty among those that shift all weights of a feature alike.

        Such a shift changes no probability, so steps along the gradient would take long to find it.
        """
        l1, l2 = self._penalty.l1, self._penalty.l2
        matrix = point.reshape(-1, self._width).copy()
        pull = np.abs(l1 * np.sign(matrix).sum(axis=0) + l2 * matrix.sum(axis=0))
        loose = np.flatnonzero((pull > l1 * (matrix == 0).sum(axis=0))[:-1])
        weights = matrix[:, loose]
        balances = np.arange(-len(matrix), len(matrix) + 1, 2) / len(matrix)
        # The best shift is the median of the weights and of the lowest points of the parabolas between them.
        lowest = weights.mean(axis=0) + balances[:, None] * (
            l1 / l2 if l2 else np.finfo(float).max
        )
        matrix[:, loose] -= np.sort(np.vstack([weights, lowest]), axis=0)[len(matrix)]
        return matrix.ravel()

    def at(self, point: np.ndarray) -> tuple[float, np.ndarray]:
        """The objective and its slopes. At a weight of 0 that is the slope of the side that falls, if any."""
        rows = self._regression.rows
        penalty = self._penalty
        scaling = self._scaling
        width = self._width
        bounds = np.linspace(0, len(point), self._regression.stripes + 1).astype(int)
        shared = self._context.broadcast(_encode_sparse(point))

        def differentiate(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            means, factors = scaling.value
            weights = _decode_sparse(shared.value, np.float64, bounds[-1])
            loss, gradient = _compute_loss_and_gradient(
                batches, _unstandardise_coefficients(weights, means, factors)
            )
            gradient = (
                ((gradient - gradient[:, -1:] * means) * (factors / rows))
                .astype(np.float32)
                .ravel()
            )
            for stripe, part in enumerate(np.split(gradient, bounds[1:-1])):
                yield pa.record_batch(
                    {
                        "stripe": [stripe],
                        "loss": [loss / rows],
                        "gradient": [part.tobytes()],
                    }
                )

        def add_up(parts: pa.Table) -> pa.Table:
            stripe = parts["stripe"][0].as_py()
            places = np.arange(bounds[stripe], bounds[stripe + 1])
            weights = _decode_sparse(shared.value, np.float64, bounds[-1])[places]
            is_weight = _is_weight(places, width)
            gradient = penalty.l2 * is_weight * weights
            l1 = penalty.l1 * is_weight
            for part in parts["gradient"]:
                gradient += np.frombuffer(part.as_buffer(), np.float32)
            slopes = gradient + np.where(
                weights == 0, -np.clip(gradient, -l1, l1), l1 * np.sign(weights)
            )
            unit = (
                np.abs(slopes).max(initial=0) / float(np.finfo(np.float16).max) or 1.0
            )
            packed = _encode_sparse((slopes / unit).astype(np.float16))
            loss = math.fsum(parts["loss"].to_pylist())
            return pa.table(
                {"stripe": [stripe], "loss": [loss], "unit": [unit], "slopes": [packed]}
            )

        parts = self._regression.packs.mapInArrow(
            differentiate, "stripe long, loss double, gradient binary"
        )
        sums = parts.groupBy("stripe").applyInArrow(
            add_up, "stripe long, loss double, unit double, slopes binary"
        )
        try:
            # At most two bytes and a bit for each class and feature, however many rows and tasks there are.
            stripes = sorted(sums.collect())
        finally:
            shared.destroy()
        slopes = [
            _decode_sparse(row.slopes, np.float16, np.diff(bounds)[row.stripe])
            * row.unit
            for row in stripes
        ]
        weights = point[self._is_weight & (point != 0)]
        value = (
            stripes[0].loss
            + penalty.l1 * np.abs(weights).sum()
            + penalty.l2 / 2 * _dot(weights, weights)
        )
        return float(value), np.concatenate(slopes)


def _encode_sparse(values: np.ndarray) -> bytes:
    """A compressed bitmap of the values that are not 0, followed by those values."""
    filled = values != 0
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return (
        compressor.compress(np.packbits(filled))
        + compressor.flush()
        + values[filled].tobytes()
    )


def _decode_sparse(packed: bytes, kind: type, size: int) -> np.ndarray:
    """The ``size`` values of one ``kind`` that :func:`_without_zeros` was given, in double precision."""
    values = np.zeros(size)
    decompressor = zlib.decompressobj()
    bitmap = np.frombuffer(decompressor.decompress(packed), np.uint8)
    values[np.unpackbits(bitmap, count=size).view(bool)] = np.frombuffer(
        decompressor.unused_data, kind
    )
    return values


def _is_weight(places: np.ndarray, width: int) -> np.ndarray:
    return places % width < width - 1


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros(len(values)), where=values != 0)


def _unstandardise_coefficients(
    point: np.ndarray, means: np.ndarray, factors: np.ndarray
) -> np.ndarray:
    """The coefficients that give plain counts the scores of a point."""
    coefficients = point.reshape(-1, len(factors)) * factors
    coefficients[:, -1] -= (coefficients * means).sum(axis=1)
    return coefficients


def _dot(left: np.ndarray, right: np.ndarray) -> float:
    """Unlike ``@``, this starts no threads that would compete with the tasks."""
    return float(np.einsum("i,i", left, right, dtype=float))


def _pack_examples(examples: DataFrame, columns: np.ndarray) -> DataFrame:
    """Rows that each hold the arrays of many examples as bytes, which pass to Python without conversion."""

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place_of = np.zeros(columns.max() + 1, np.int32)
        place_of[columns] = np.arange(len(columns))
        for batch in batches:
            for first in range(0, len(batch), _ROWS_PER_PACK):
                labels, indices, counts = batch.slice(first, _ROWS_PER_PACK).columns
                sizes = indices.value_lengths().to_numpy()
                arrays = {
                    "labels": labels.to_numpy(),
                    "sizes": sizes + 1,
                    "places": np.insert(
                        place_of[indices.flatten().to_numpy()],
                        sizes.cumsum(),
                        len(columns),
                    ),
                    "counts": np.insert(counts.flatten().to_numpy(), sizes.cumsum(), 1),
                }
                yield pa.record_batch(
                    {
                        name: [arrays[name].astype(kind).tobytes()]
                        for name, kind in _PACK_DTYPES.items()
                    }
                )

    vector = F.unwrap_udt("counts")
    entries = examples.select(
        "label", vector["indices"].alias("indices"), vector["values"].alias("counts")
    )
    return entries.mapInArrow(
        pack, ", ".join(f"{name} binary" for name in _PACK_DTYPES)
    )


def _compute_loss_and_gradient(
    batches: Iterable[pa.RecordBatch], coefficients: np.ndarray
) -> tuple[float, np.ndarray]:
    """The log loss and its gradient, summed over the examples of some packs."""
    loss, gradient = 0.0, np.zeros(coefficients.shape)
    # Only differences between scores count, and errors add up to 0, so the first class follows from the others.
    differences = coefficients[1:] - coefficients[0]
    for batch in batches:
        for pack in range(len(batch)):
            labels, sizes, places, counts = (
                np.frombuffer(batch[name][pack].as_buffer(), kind)
                for name, kind in _PACK_DTYPES.items()
            )
            places, counts = places.astype(np.intp), counts.astype(float)
            starts, truth = sizes.cumsum() - sizes, (labels, np.arange(len(labels)))
            sums = (
                np.add.reduceat(row.take(places) * counts, starts)
                for row in differences
            )
            scores = np.stack([np.zeros(len(labels)), *sums])
            scores -= scores.max(axis=0)
            scores -= np.log(np.exp(scores).sum(axis=0))
            loss -= scores[truth].sum()
            errors = np.exp(scores)
            errors[truth] -= 1
            for row, error in zip(gradient[1:], errors[1:], strict=True):
                np.add.at(row, places, counts * error.repeat(sizes))
    gradient[0] = -gradient.sum(axis=0)
    return loss, gradient


def _minimise_owlqn(
    objective: _Objective, point: np.ndarray, max_iterations: int, tolerance: float
) -> tuple[np.ndarray, list[float]]:
    """Orthant-wise L-BFGS: no step carries a weight that the L1 penalty acts on across 0."""
    value, slopes = objective.at(point)
    history = [value]
    corrections = deque(maxlen=_LBFGS_HISTORY_SIZE)
    while (
        len(history) <= max_iterations
        and math.sqrt(_dot(slopes, slopes)) > tolerance * value
    ):
        signs = _get_orthant_signs(point, slopes)
        length = 1.0
        direction = _compute_search_direction(slopes, corrections)
        direction[direction * slopes >= 0] = 0
        while True:
            moved = point + length * direction
            moved[objective.l1 * moved * signs < 0] = 0
            wanted = value + _ARMIJO_CONSTANT * min(_dot(slopes, moved - point), 0)
            moved = objective.cheapest(moved)
            new_value, new_slopes = objective.at(moved)
            if new_value <= wanted:
                break
            length /= 2
            if length < _MIN_STEP_SIZE:
                return point, history
        # The curvature of the loss shows in the slopes that are known at both ends, less their L1 part.
        new_signs = _get_orthant_signs(moved, new_slopes)
        known = np.flatnonzero(signs * new_signs)
        step = (moved[known] - point[known]).astype(np.float32)
        change = (new_slopes - slopes - objective.l1 * (new_signs - signs))[
            known
        ].astype(np.float32)
        if (curvature := _dot(step, change)) > 0:
            corrections.append((known, step, change, curvature))
        point = moved
        value = new_value
        slopes = new_slopes
        history.append(value)
        if history[-_CONVERGENCE_WINDOW:][0] - value <= tolerance * history[0]:
            break
    return point, history


def _get_orthant_signs(point: np.ndarray, slopes: np.ndarray) -> np.ndarray:
    """The sign that each weight has or is about to get; 0 if it stays at 0."""
    return np.sign(np.where(point == 0, -slopes, point)).astype(np.int8)


def _compute_search_direction(slopes: np.ndarray, corrections: deque) -> np.ndarray:
    """The way down, corrected by the curvature that the last steps met."""
    if not corrections:
        return slopes * (-0.5 / math.sqrt(_dot(slopes, slopes)))
    direction, shares = -slopes, []
    for known, step, change, curvature in reversed(corrections):
        shares.append(_dot(step, direction[known]) / curvature)
        direction[known] -= shares[-1] * change
    _, _, change, curvature = corrections[-1]
    direction *= curvature / _dot(change, change)
    for known, step, change, curvature in corrections:
        direction[known] += (
            shares.pop() - _dot(change, direction[known]) / curvature
        ) * step
    return direction
