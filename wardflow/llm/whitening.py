"""Whitening of vectors along the leading components of their covariance.

For a symmetric matrix V, the factorisation V - s I = L D L^T has as
many positive pivots in D as V has eigenvalues above s. Halving intervals by such counts isolates each leading
eigenvalue; Rayleigh quotient iteration then finds it and its vector, tripling the correct digits at each step, and
two more counts just beside the result prove its place in the order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.llm.vectors import finite, matrix, usual_length

SCALE = 256  # steps for each unit of a component
_PIVOT = (1 + 17 ** 0.5) / 8  # below this share of the greatest entry a diagonal entry is no stable pivot


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed `shift`: positive pivots of its shifted factorisation.

    Rows and columns are swapped so that each pivot is the greatest entry left; where that lies off the diagonal, two
    rows go at once, whose 2 x 2 block has one eigenvalue of each sign.
    """
    rest, positive = matrix - shift * np.eye(len(matrix)), 0
    while len(rest):
        size, diagonal = np.abs(rest), np.abs(np.diag(rest))
        i, j = np.unravel_index(size.argmax(), size.shape)
        if size[i, j] == 0:
            break
        one = diagonal.max() >= _PIVOT * size[i, j]
        for place, lead in enumerate([diagonal.argmax()] if one else sorted((i, j))):
            rest[[place, lead]] = rest[[lead, place]]
            rest[:, [place, lead]] = rest[:, [lead, place]]
        cut = 1 if one else 2
        positive += int(rest[0, 0] > 0) if one else 1
        side = rest[cut:, :cut]
        rest = rest[cut:, cut:] - side @ np.linalg.solve(rest[:cut, :cut], side.T)
    return positive


def _refine(v: np.ndarray, start: np.ndarray, shift: float, found: np.ndarray) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from `start`, kept at right angles to the components found before."""
    def clear(x: np.ndarray) -> np.ndarray:
        for _ in range(2):
            x = x - found.T @ (found @ x)
        return x / np.linalg.norm(x)

    size, x = np.abs(v).sum(1).max(), clear(start)
    for turn in range(30):
        try:
            x = clear(np.linalg.solve(v - shift * np.eye(len(v)), x))
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            x = clear(np.linalg.solve(v - (shift + 1e-15 * size) * np.eye(len(v)), x))
        if turn >= 1:  # the first steps draw the vector to the interval that the shift lies in
            shift = float(x @ v @ x)
        if turn >= 2 and np.linalg.norm(v @ x - shift * x) <= 1e-14 * size:
            break
    return float(x @ v @ x), x


def leading(v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The `k` greatest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Fewer come back where fewer exceed rounding errors. Of equal eigenvalues each is listed, with vectors at right
    angles. Each vector's greatest entry is positive.
    """
    values, vectors, random = [], np.zeros((0, len(v))), np.random.default_rng(1)
    size = float(np.abs(v).sum(1).max()) if len(v) else 0.0
    least = 1e-12 * size
    k = min(k, above(v, least)) if size > 0 else 0
    top = size * (1 + 1e-12)
    for number in range(1, k + 1):
        # At least `number` eigenvalues lie above low, fewer above high.
        (low, over_low), (high, over_high) = (least, above(v, least)), (top, 0)
        while True:
            tied = high - low <= 1e-10 * size
            if tied or (over_low == number and over_high == number - 1):
                value, vector = _refine(v, random.normal(size=len(v)), (low + high) / 2, vectors)
                beside = max(1e-11 * size, high - low if tied else 0.0)
                if above(v, value - beside) >= number > above(v, value + beside):
                    break
                if tied:
                    raise ArithmeticError(f"component {number} can't be told from its neighbours")
            middle = (low + high) / 2
            over = above(v, middle)
            if over >= number:
                low, over_low = middle, over
            else:
                high, over_high = middle, over
        values.append(value)
        vectors = np.vstack([vectors, vector * np.sign(vector[np.abs(vector).argmax()])])
    return np.array(values), vectors


def steps(vector: str) -> Column:
    """A vector's components in whole steps of 1 / `SCALE`, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))


def covariance(points: DataFrame, length: int) -> tuple[int, list[int], np.ndarray]:
    """Count, exact sums and covariance (divisor: the count) of a table's one column of whole-number vectors `x`.

    Two passes: sums first, then products of centred values. Every task returns one matrix, Spark adds them up, and
    only length x length numbers reach the caller, however many rows there are.
    """
    sums = [F.sum(F.get("x", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(length)]
    n, *total = points.agg(F.count("*"), *sums).first()
    if not n:
        return 0, [], np.zeros((0, 0))
    total = [int(s) for s in total]
    mean = np.array([s / n for s in total])

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        products = np.zeros((length, length))
        for b in batches:
            if len(b):
                centred = matrix(b["x"]) - mean
                products += centred.T @ centred
        yield pd.DataFrame({"row": range(length), "products": list(products)})

    parts = points.mapInPandas(multiply, "row int, products array<double>")
    cells = parts.select("row", F.posexplode("products").alias("col", "product")).groupBy("row", "col").agg(
        F.sum("product").alias("product")).toPandas()
    v = np.zeros((length, length))
    v[cells["row"], cells["col"]] = cells["product"] / n
    return n, total, (v + v.T) / 2


def whiten(vectors: DataFrame, k: int = 4) -> DataFrame:
    """Each vector's place along the `k` leading components, in standard deviations: one row per vector and component.

    Vectors (`vec_id`, `embedding`) are taken in whole steps (`steps`); each distinct one counts once in the mean and
    the covariance. Vectors that are null, empty or hold null or non-finite components are left out, as are those whose
    length isn't the most common one. Repeated rows and null vec_ids get their own result rows; other columns are
    ignored. An empty table, or one whose vectors are all equal, has no components and gives no rows.

    Columns: vec_id, component (from 1), n (distinct vectors), deviation (sum of (n x - sum)^2 over the components,
    exact; null if beyond a long), whitened, explained (the component's share of the whole variance), identity_error
    (how far the covariance of all whitened values is from the identity, at most, over its entries).
    """
    clean = vectors.select("vec_id", "embedding").where(finite("embedding"))
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    length = usual_length(clean)
    if length is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = clean.where(F.size("embedding") == length).select("vec_id", steps("embedding").alias("x"))
    n, sums, v = covariance(rows.select("x").distinct().checkpoint(), length)
    values, axes = leading(v, k)
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)[:, None]
    error = float(np.abs(scaled @ v @ scaled.T - np.eye(len(values))).max())
    explained, mean = values / np.trace(v), np.array([s / n for s in sums])
    exact_sums = np.array(sums, dtype=object)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(column: pd.Series) -> pd.DataFrame:
        if not len(column):
            return pd.DataFrame({"deviation": [], "whitened": []})
        x = matrix(column, np.int64)
        apart = float(np.abs(x).max()) * n + max(map(abs, sums))
        if length * apart ** 2 < 2 ** 62:
            deviation = ((n * x - exact_sums.astype(np.int64)) ** 2).sum(1)
        else:
            deviation = ((n * x.astype(object) - exact_sums) ** 2).sum(1)
        return pd.DataFrame({"deviation": pd.array([int(d) if d < 2 ** 63 else None for d in deviation], "Int64"),
                             "whitened": list((x - mean) @ scaled.T)})

    placed = rows.select("vec_id", project("x").alias("p")).select(
        "vec_id", "p.deviation", F.posexplode("p.whitened").alias("place", "whitened"))
    return placed.select(
        F.col("vec_id").cast("long"), (F.col("place") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
        "deviation", "whitened", F.get(F.lit(explained.tolist()), "place").alias("explained"),
        F.lit(error).alias("identity_error"))
