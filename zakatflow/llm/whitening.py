"""Whitening of embeddings along their leading principal components.

The components are found without a covariance matrix. A block of orthonormal columns
Q is multiplied by the covariance in a pass over all vectors: every task centres its
vectors, adds up their products with Q, and sends one small matrix. A Chebyshev
recurrence of such passes damps the directions outside the block, a QR decomposition
makes it orthonormal again, and the Rayleigh-Ritz step turns it into estimates. They
are done once every residual is as small as rounding allows.

Vectors hold whole numbers (:func:`quantised` makes them), so that counts and sums are
exact and don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import store

#: Columns of the block beyond the components asked for; they set how fast it settles.
GUARD = 16
#: Passes of one Chebyshev recurrence.
DEGREE = 10
#: Residuals accepted, as a share of the largest eigenvalue.
CERTIFIED = 1e-13
#: Tasks that add up the matrices of all others before they go to the driver.
ADDERS = 4


def quantised(vector: Column | str, scale: int, offset: int = 0) -> Column:
    """``floor(scale * c) + offset`` of every entry, as array<long>; null where the vector or an entry is null or not finite."""
    entries = F.col(vector) if isinstance(vector, str) else vector
    entries = entries.cast("array<double>")
    finite = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(entries, lambda c: F.floor(c * scale).cast("long") + offset))


@dataclass(frozen=True)
class Whitening:
    """Means and leading eigenpairs of a covariance, largest eigenvalue first."""

    rows: int
    sums: np.ndarray  # exact, a whole number a dimension
    directions: np.ndarray  # a unit column a component
    values: np.ndarray
    trace: float
    identity_error: float  # largest entry of (covariance of the whitened vectors - identity)


def matrix_of(vectors: pa.Array) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def centred(x: np.ndarray, rows: int, sums: np.ndarray) -> np.ndarray:
    """``x`` less the mean, subtracted as whole numbers as far as these go."""
    whole = sums // rows
    return (x - whole).astype(float) - (sums - whole * rows) / rows


def _sum(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray], size: int, kind: str = "<f8") -> np.ndarray:
    """The sum of ``part(matrix of a batch)`` over all rows of the column ``x``: one array a task, added up in two steps."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            if batch.num_rows:
                total += part(matrix_of(batch["x"]))
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, kind)
        for batch in batches:
            for held in batch["part"]:
                total += np.frombuffer(held.as_buffer(), kind)
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["part"])

    parts = vectors.select("x").mapInArrow(each, "part binary").repartition(ADDERS).mapInArrow(add, "part binary")
    return sum((np.frombuffer(row["part"], kind) for row in parts.collect()), np.zeros(size, kind))


def fit(vectors: DataFrame, column: str, components: int = 32) -> Whitening | None:
    """The leading ``components`` of all vectors of ``column`` (array<long> of one length); None over no vectors.

    Null vectors are left out, repeated rows count each time. Directions in which the
    vectors don't differ are no components, so fewer may be returned.
    """
    known = store(vectors.where(F.col(column).isNotNull()).select(F.col(column).alias("x")), "whitening")
    lengths = known.agg(F.min(F.size("x")), F.max(F.size("x"))).first()
    if not lengths[0]:
        return None
    if lengths[0] != lengths[1]:
        raise ValueError(f"vectors of {column} have between {lengths[0]} and {lengths[1]} entries")
    width = lengths[0]
    count, *sums = _sum(known, lambda x: np.append(len(x), x.sum(axis=0)), width + 1, "<i8").tolist()
    sums = np.array(sums)

    def products(q: np.ndarray) -> np.ndarray:
        """The covariance times ``q``."""

        def part(x: np.ndarray) -> np.ndarray:
            c = centred(x, count, sums)
            return (c.T @ (c @ q)).ravel()

        return _sum(known, part, q.size).reshape(q.shape) / count

    trace = float(_sum(known, lambda x: np.array([np.square(centred(x, count, sums)).sum()]), 1)[0]) / count
    directions, values = leading(products, width, components)
    real = values > CERTIFIED * max(trace, 1e-300) * width
    directions, values = directions[:, real], values[real]
    scaled = directions / np.sqrt(values)

    def squares(x: np.ndarray) -> np.ndarray:
        w = centred(x, count, sums) @ scaled
        return (w.T @ w).ravel()

    found = _sum(known, squares, len(values) ** 2).reshape(len(values), len(values)) / count
    return Whitening(count, sums, directions, values, trace, float(np.abs(found - np.eye(len(values))).max(initial=0)))


def leading(products: Callable[[np.ndarray], np.ndarray], width: int, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The leading eigenvectors and eigenvalues of the symmetric matrix that ``products`` multiplies by, none of them negative."""
    random = np.random.default_rng(12)
    wanted = min(components, width)
    block = np.linalg.qr(random.standard_normal((width, min(wanted + GUARD, width))))[0]
    low, before = None, np.inf
    while True:
        image = products(block)
        small = block.T @ image
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        errors = np.linalg.norm(image - block * values, axis=0)
        worst, most = errors[:wanted].max(), max(values[0], 0)
        if worst <= CERTIFIED * most or block.shape[1] == width:
            return block[:, :wanted], values[:wanted]
        if worst > before / 2:
            if worst <= 100 * CERTIFIED * most:  # as exact as rounding allows
                return block[:, :wanted], values[:wanted]
            # Many equal eigenvalues at the edge of the block: widen it.
            more = random.standard_normal((width, min(block.shape[1], width - block.shape[1])))
            block, before, low = np.linalg.qr(np.hstack([block, more]))[0], np.inf, None
            continue
        before = worst
        if low is None:
            low = max(values[-1] - errors[-1], 0)
        block = np.linalg.qr(filtered(products, block, image, low, values[-1], most))[0]


def filtered(products: Callable, block: np.ndarray, image: np.ndarray, low: float, high: float, most: float) -> np.ndarray:
    """A Chebyshev polynomial of the matrix times ``block``, small where eigenvalues lie from ``low`` to ``high`` and 1 at ``most``.

    ``image`` is the matrix times ``block``.
    """
    half, middle = max((high - low) / 2, 1e-12 * most), (high + low) / 2
    first = scale = half / (most - middle)
    last, now = block, (image - middle * block) * (scale / half)
    for _ in range(DEGREE - 1):
        new = 1 / (2 / first - scale)
        last, now = now, 2 * new / half * (products(now) - middle * now) - scale * new * last
        scale = new
    return now


def whiten(rows: DataFrame, model: Whitening, column: str, out_col: str = "whitened") -> DataFrame:
    """``rows`` with a struct ``out_col``: ``values``, the vector's place along every component in standard
    deviations, and ``deviation``, the exact sum over dimensions of (rows * x - sum of x) squared.

    A null vector has a null struct. An existing ``out_col`` is replaced; other columns and
    repeated rows stay as they are.
    """
    scaled, count, sums = model.directions / np.sqrt(model.values), model.rows, model.sums

    @F.arrow_udf("deviation decimal(38,0), values array<double>")
    def place(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            known = batch.drop_null()
            x = matrix_of(known) if len(known) else np.zeros((0, len(sums)), np.int64)
            far = x - sums // count
            apart = count * far - (sums - sums // count * count)
            if len(x) and (float(np.abs(far).max()) + 1) ** 2 * count**2 * len(sums) > 2.0**62:
                apart = count * far.astype(object) - (sums - sums // count * count)
            deviation = pa.array([int(d) for d in (apart**2).sum(axis=1)], pa.int64() if apart.dtype != object else pa.decimal128(38, 0))
            w = centred(x, count, sums) @ scaled
            values = pa.FixedSizeListArray.from_arrays(pa.array(w.ravel()), max(w.shape[1], 1)).cast(pa.list_(pa.float64())) if w.size else pa.array([[]] * len(x), pa.list_(pa.float64()))
            found = pa.StructArray.from_arrays([deviation.cast(pa.decimal128(38, 0)), values], ["deviation", "values"])
            place_of = np.cumsum(batch.is_valid().to_numpy(zero_copy_only=False)) - 1
            yield found.take(pa.array(place_of, mask=~batch.is_valid().to_numpy(zero_copy_only=False)))

    return rows.withColumn(out_col, place(column))
