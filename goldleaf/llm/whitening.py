"""Whitening of embeddings: coordinates of equal variance along the main directions.

The directions are eigenvectors of the vectors' covariance, found without ever forming that
matrix.  Spark multiplies it with a few directions at once, as centred sums over all vectors;
the Jacobi-Davidson method turns these products into ever better directions.  Each round solves
the correction equations of all open directions by MINRES, enlarges the search space by
the solutions, and locks directions whose residual has reached double precision.

What comes back to the driver has the size of the directions, never that of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from .storage import stored
from .vector_search import whole_components

#: Residuals count as zero below this share of the largest eigenvalue.
PRECISION = 2e-14
#: MINRES steps of one correction, and search directions beyond the wanted ones.
STEPS = 4
SPARE = 8
#: The search space starts anew from its best part beyond this many directions a component.
LARGEST_SPACE = 6

Product = Callable[[np.ndarray], np.ndarray]


def _totals(vectors: DataFrame, partial: Callable[[np.ndarray], np.ndarray], size: int, kind: str) -> np.ndarray:
    """The sum over all batches of vectors (rows of a matrix) of an array of fixed shape."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(partial(_matrix(batch["v"], size)).ravel() for batch in batches if len(batch))
        if isinstance(total, np.ndarray):
            places = np.arange(len(total), dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total)], names=["place", "value"])

    summed = vectors.select("v").mapInArrow(add, f"place int, value {kind}").groupBy("place").agg(F.sum("value"))
    return np.array([value for _, value in sorted(summed.collect())])


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _orthonormal(new: np.ndarray, *known: np.ndarray) -> np.ndarray:
    """``new`` made orthogonal to the known directions and to itself; what is then left of a
    column by rounding alone is dropped."""
    kept = np.hstack(known)
    columns = []
    for column in new.T:
        length = np.linalg.norm(column)
        for _ in range(2):
            column = column - kept @ (kept.T @ column)
        if np.linalg.norm(column) > 1e-8 * length > 0:
            column = column / np.linalg.norm(column)
            columns.append(column)
            kept = np.column_stack([kept, column])
    return np.column_stack(columns) if columns else new[:, :0]


def minres(apply: Product, right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of a symmetric equation for each column of ``right``, all advanced
    together, so that each step takes one product."""
    tiny = np.finfo(float).tiny
    beta = np.linalg.norm(right, axis=0)
    left, last, now = np.zeros_like(right), np.zeros_like(right), right / np.maximum(beta, tiny)
    older, old = np.zeros_like(right), np.zeros_like(right)
    error, coupling = beta, np.zeros_like(beta)
    c0, c1, s0, s1 = (np.full_like(beta, x) for x in (1, 1, 0, 0))
    for _ in range(steps):
        image = apply(now)
        alpha = (now * image).sum(axis=0)
        following = image - alpha * now - coupling * last
        beta = np.linalg.norm(following, axis=0)
        turned = c1 * alpha - c0 * s1 * coupling
        size = np.maximum(np.hypot(turned, beta), tiny)
        step = (now - (s1 * alpha + c0 * c1 * coupling) * old - s0 * coupling * older) / size
        c0, c1, s0, s1 = c1, turned / size, s1, beta / size
        left = left + c1 * error * step
        error = -s1 * error
        older, old = old, step
        last, now, coupling = now, following / np.maximum(beta, tiny), beta
    return left


def leading_directions(product: Product, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix without negative ones, falling,
    and their unit eigenvectors as columns; ``product`` multiplies the matrix with columns."""
    count = min(count, size)
    start = np.random.default_rng(0).standard_normal((size, min(count + SPARE, size)))
    space = np.linalg.qr(start)[0]
    image = product(space)
    locked, values = np.zeros((size, 0)), np.zeros(0)
    while True:
        # Rayleigh-Ritz: the best directions within the space, best first.
        small = space.T @ image
        ritz, turn = np.linalg.eigh((small + small.T) / 2)
        ritz, turn = ritz[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        open_ = count - len(values)
        residual = (image - space * ritz)[:, :open_]
        residual -= locked @ (locked.T @ residual)
        largest = np.max([ritz[0], *values[:1]])
        done = np.linalg.norm(residual, axis=0) <= PRECISION * largest
        # A space of all directions holds the exact ones.
        ready = open_ if space.shape[1] + len(values) == size else int(np.argmin([*done, False]))
        locked, values = np.hstack([locked, space[:, :ready]]), np.append(values, ritz[:ready])
        if len(values) == count:
            order = np.argsort(-values, kind="stable")
            return values[order], locked[:, order]
        space, image, ritz, residual = space[:, ready:], image[:, ready:], ritz[ready:], residual[:, ready:]
        open_ -= ready
        if space.shape[1] + open_ > LARGEST_SPACE * (count + SPARE):
            space, image = space[:, : open_ + SPARE], image[:, : open_ + SPARE]
        shift, known = ritz[:open_], np.hstack([locked, space[:, :open_]])

        def away(x: np.ndarray) -> np.ndarray:
            return x - known @ (known.T @ x)

        fix = minres(lambda x: away(product(x) - x * shift), -away(residual), STEPS)
        new = _orthonormal(np.hstack([fix, residual]), locked, space)[:, : max(open_, 1)]
        if not new.shape[1]:
            new = _orthonormal(np.random.default_rng(len(values)).standard_normal((size, 1)), locked, space)
        space, image = np.hstack([space, new]), np.hstack([image, product(new)])


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening.  Directions are unit columns, by falling variance."""

    scale: int
    rows: int
    sums: np.ndarray
    values: np.ndarray
    directions: np.ndarray
    trace: float
    identity_error: float

    def apply(self, vector: str) -> Column:
        """Per vector a struct of ``deviation``, the squared distance from the mean times the
        squared number of fitted rows (null beyond a long), and ``whitened``, its coordinates.
        Null for vectors that can't be whitened: null, of another length, or with a null or
        non-finite component."""
        whole, part = np.divmod(self.sums, max(self.rows, 1))
        rows, turned = self.rows, self.directions / np.sqrt(self.values)
        size = len(self.sums)

        @arrow_udf("struct<deviation:bigint,whitened:array<double>>")
        def coordinates(vectors: pa.Array) -> pa.Array:
            x = _matrix(vectors.drop_null(), size) - whole
            rough = ((rows * x.astype(float) - part) ** 2).sum(axis=1)
            apart = rows * x - part
            exact = pa.array((apart * apart).sum(axis=1), mask=rough >= 2.0**63)
            places = (x - part / max(rows, 1)) @ turned
            bounds = pa.array(np.arange(len(x) + 1, dtype=np.int32) * turned.shape[1])
            found = pa.StructArray.from_arrays(
                [exact, pa.ListArray.from_arrays(bounds, pa.array(places.ravel()))], names=["deviation", "whitened"]
            )
            known = vectors.is_valid().to_numpy(zero_copy_only=False)
            return found.take(pa.array(np.cumsum(known) - 1, mask=~known))

        usable = usable_vector(vector, self.scale)
        return coordinates(F.when(F.size(usable) == size, usable))


def usable_vector(vector: str, scale: int) -> Column:
    """Each component x as floor(scale * x); null for vectors that are null, empty or hold a
    component that is null, not finite, or too large to count with exactly."""
    whole = whole_components(vector, scale)
    small = F.forall(whole, lambda x: F.abs(x) < (1 << 40))
    return F.when((F.size(whole) > 0) & small, whole)


def fit(vectors: DataFrame, vector: str = "embedding", count: int = 16, scale: int = 64) -> Whitening | None:
    """The whitening of all distinct vectors by their ``count`` main directions.

    Components count as floor(scale * x).  Vectors of another length than most take no part.
    Directions without variance are left out.  None if no vector can be used.
    """
    whole = vectors.select(usable_vector(vector, scale).alias("v")).where("v is not null")
    size = whole.agg(F.mode(F.size("v"), True)).first()[0]
    if size is None:
        return None
    fitted = stored(whole.where(F.size("v") == size).distinct(), "distinct-vectors")
    counted = _totals(fitted, lambda x: np.append(x.sum(axis=0), len(x)), size, "long")
    sums, rows = counted[:-1], int(counted[-1])
    mean, part = np.divmod(sums, rows)

    def product(directions: np.ndarray) -> np.ndarray:
        def partial(x: np.ndarray) -> np.ndarray:
            centred = (x - mean) - part / rows
            return centred.T @ (centred @ directions)

        return _totals(fitted, partial, size, "double").reshape(directions.shape) / rows

    trace = _totals(fitted, lambda x: np.array([(((x - mean) - part / rows) ** 2).sum()]), size, "double")[0] / rows
    values, directions = leading_directions(product, size, count)
    real = values > 1e-12 * max(trace, 1e-300)
    values, directions = values[real], directions[:, real]
    error = 0.0
    if len(values):
        turned = directions / np.sqrt(values)
        error = float(np.abs(turned.T @ product(turned) - np.eye(len(values))).max())
    return Whitening(scale, rows, sums, values, directions, float(trace), error)


def whiten(vectors: DataFrame, vector: str = "embedding", count: int = 16, scale: int = 64) -> DataFrame:
    """One row per vector that can be whitened and component, from 1: the other columns of
    ``vectors``, ``component``, ``n`` (fitted rows), ``deviation``, ``whitened``, ``explained``
    (its share of all variance) and ``identity_error``: the largest entry by which the fitted
    rows' covariance, once whitened, differs from the identity.

    Columns of ``vectors`` with those names are replaced.  Repeated rows are fitted once and
    returned each.  Without variance there are no components, and so no rows.
    """
    added = ["component", "n", "deviation", "whitened", "explained", "identity_error"]
    kept = [F.col(f"`{name}`") for name in vectors.columns if name not in (vector, *added)]
    model = fit(vectors, vector, count, scale)
    if model is None or not len(model.values):
        kinds = ["int", "long", "long", "double", "double", "double"]
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in zip(added, kinds)]
        return vectors.select(*kept, *nothing).where(F.lit(False))
    explained = F.array(*[F.lit(float(value / model.trace)) for value in model.values])
    return (
        vectors.select(*kept, model.apply(vector).alias("__found"))
        .where("__found is not null")
        .select(*kept, F.col("__found.deviation").alias("deviation"), F.posexplode("__found.whitened").alias("__at", "whitened"))
        .select(
            *kept,
            (F.col("__at") + 1).alias("component"),
            F.lit(model.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(explained, "__at").alias("explained"),
            F.lit(model.identity_error).alias("identity_error"),
        )
    )
