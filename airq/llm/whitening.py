"""Whitening of embeddings with components from an exact characteristic polynomial.

The covariance is fitted on each distinct vector of whole numbers once.  Its sums of
products are exact whole numbers, whatever the order in which tasks add them up, and
`n` squared times the covariance is a matrix of whole numbers.  That matrix alone,
which doesn't grow with the table, reaches the driver:

1. its characteristic polynomial is computed modulo many primes, each by Hessenberg
   reduction in a task of its own, and put together by the Chinese remainder theorem;
2. the polynomial only has real roots, so the sign changes of its coefficients after
   a shift count the roots above a point exactly.  Halving isolates each root and
   narrows it down to far more digits than a double has;
3. inverse iteration with many digits finds the null space of the matrix less its root.

Equal roots get perpendicular components.  Cases: vectors that are null or hold null
or non-finite entries, or have another length than most, are no vectors; directions
without any variance are no components, so a table of equal vectors has none.
"""

import decimal
import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airq.llm.lineage import stored

COMPONENTS = 16
#: Entries are split into digits of so many bits, whose products add up exactly in doubles.
DIGIT = 20
ROWS_AT_ONCE = 4096
#: Binary places of a root, and decimal digits for its components.
PLACES = 96
PRECISION = 80


class Whitening(NamedTuple):
    """A fitted whitening: `rows` distinct vectors, their `sums` by dimension, and by component
    its `axes` (divided by the standard deviation) and `explained` share of the variance."""

    rows: int
    sums: list[int]
    axes: np.ndarray
    explained: list[float]


def usable(vector: Column) -> Column:
    """Whether a vector and all its entries are there and finite."""
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False)) & (F.size(vector) > 0)


def usual_length(vectors: DataFrame) -> int:
    """The length that most vectors in the one column have; the longer one of two as common, 0 without any."""
    sizes = vectors.groupBy(F.size(vectors.columns[0]).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    found = sizes.agg(F.max(F.struct("n", "size")).alias("most")).first()["most"]
    return found["size"] if found else 0


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _digits(values: np.ndarray) -> list[np.ndarray]:
    """Whole numbers as digits in base 2**DIGIT, the lowest first; the highest carries the sign."""
    digits = []
    while len(values) and max(-int(values.min()), int(values.max())) >= 1 << DIGIT:
        digits.append((values & ((1 << DIGIT) - 1)).astype(np.float64))
        values = values >> DIGIT
    return [*digits, values.astype(np.float64)]


def _products(shift: int):
    """A function for `mapInArrow` from vectors to the sums of products of any two of their
    entries, less `shift`, where entry 0 is always 1; sums are given by power of 2**DIGIT."""

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                vectors = _matrix(batch.column(0).slice(start, ROWS_AT_ONCE)) - shift
                digits = _digits(np.column_stack([np.ones(len(vectors), np.int64), vectors]))
                i, j = np.triu_indices(vectors.shape[1] + 1)
                by_power: dict[int, np.ndarray] = {}
                for a, left in enumerate(digits):
                    for b, right in enumerate(digits):
                        by_power[a + b] = by_power.get(a + b, 0) + (left.T @ right)[i, j].astype(np.int64)
                for power, found in by_power.items():
                    yield pa.RecordBatch.from_pydict({"power": pa.array(np.full(len(i), power)), "i": pa.array(i), "j": pa.array(j), "total": pa.array(found)})

    return sums


def moments(vectors: DataFrame, length: int, shift: int = 0) -> list[list[int]]:
    """The exact sums of products of the entries of `vectors`, less `shift`: row and column 0 have
    the number of vectors and the sums of entries."""
    found = (
        vectors.mapInArrow(_products(shift), "power bigint, i bigint, j bigint, total bigint")
        .groupBy("power", "i", "j").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"))
    )
    out = [[0] * (length + 1) for _ in range(length + 1)]
    for power, i, j, total in found.collect():  # one row for two dimensions and a power
        out[i][j] += int(total) << (DIGIT * power)
    return [[out[min(i, j)][max(i, j)] for j in range(length + 1)] for i in range(length + 1)]


def scatter(sums: list[list[int]]) -> list[list[int]]:
    """The number of vectors squared times their covariance, from their `moments`."""
    n, places = sums[0][0], range(1, len(sums))
    return [[n * sums[i][j] - sums[0][i] * sums[0][j] for j in places] for i in places]


def _primes(bits: int) -> list[int]:
    """The largest primes below 2**31 whose product has more than `bits` bits."""
    found, product, candidate = [], 1, (1 << 31) - 1
    while product.bit_length() <= bits:
        odd, twos = candidate - 1, 0
        while odd % 2 == 0:
            odd, twos = odd // 2, twos + 1
        # These bases tell primes from all other numbers below 2**31.
        if all(any(pow(base, odd << k, candidate) == candidate - 1 for k in range(twos)) or pow(base, odd, candidate) == 1 for base in (2, 3, 5, 7)):
            found.append(candidate)
            product *= candidate
        candidate -= 2
    return found


def polynomial_modulo(matrix: list[list[int]], prime: int) -> list[int]:
    """The characteristic polynomial of `matrix` modulo `prime`, lowest power first."""
    h = np.array([[value % prime for value in row] for row in matrix], np.int64)
    d = len(h)
    for k in range(1, d - 1):  # to Hessenberg form: zeros below the first lower diagonal
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        pivot = k + int(below[0])
        h[[k, pivot]] = h[[pivot, k]]
        h[:, [k, pivot]] = h[:, [pivot, k]]
        factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, prime) % prime
        h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % prime) % prime
        for factor, column in zip(factors, range(k + 1, d)):
            h[:, k] = (h[:, k] + factor * h[:, column]) % prime
    leading = np.zeros((d + 1, d + 1), np.int64)  # row k: the polynomial of the first k rows and columns
    leading[0, 0] = 1
    for k in range(1, d + 1):
        leading[k, 1:] = leading[k - 1, :-1]
        leading[k] = (leading[k] - h[k - 1, k - 1] * leading[k - 1]) % prime
        chain = 1
        for i in range(k - 1, 0, -1):
            chain = chain * int(h[i, i - 1]) % prime
            if not chain:
                break
            leading[k] = (leading[k] - chain * int(h[i - 1, k - 1]) % prime * leading[i - 1]) % prime
    return leading[d].tolist()


def characteristic_polynomial(spark: SparkSession, matrix: list[list[int]]) -> list[int]:
    """The characteristic polynomial of a matrix without negative roots, lowest power first."""
    d = len(matrix)
    # The sizes of all coefficients add up to the product of 1 + root, which is largest for equal roots.
    largest = (sum(matrix[i][i] for i in range(d)) // d + 2).bit_length() * d
    primes = _primes(largest + 1)

    def reduce(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chosen = batch.column("prime")
            found = [polynomial_modulo(matrix, prime) for prime in chosen.to_pylist()]
            yield pa.RecordBatch.from_pydict({"prime": chosen, "coefficients": pa.array(found, pa.list_(pa.int64()))})

    rows = spark.createDataFrame([(prime,) for prime in primes], "prime bigint").mapInArrow(reduce, "prime bigint, coefficients array<bigint>").collect()
    product = math.prod(primes)
    weights = [(product // p) * pow(product // p, -1, p) for p, _ in rows]
    found = [sum(weight * row[1][k] for weight, row in zip(weights, rows)) % product for k in range(d + 1)]
    return [value - product if value > product // 2 else value for value in found]


def largest_roots(polynomial: list[int], wanted: int) -> list[tuple[int, int]]:
    """At least the `wanted` largest positive roots of a polynomial with only real roots that
    aren't negative, if it has as many: (root times 2**PLACES, how often), the largest first."""
    d = len(polynomial) - 1
    scaled = [value << (PLACES * (d - k)) for k, value in enumerate(polynomial)]

    def above(point: int) -> int:
        shifted = list(scaled)
        for k in range(d):
            for i in range(d - 1, k - 1, -1):
                shifted[i] += point * shifted[i + 1]
        signs = [value > 0 for value in shifted if value]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def positive(point: int) -> bool:
        value = 0
        for factor in reversed(scaled):
            value = value * point + factor
        return value > 0

    found, top = [], (1 - polynomial[-2]) << PLACES
    open_ranges = [(0, above(0), top, 0)]
    while open_ranges and sum(times for _, times in found) < wanted:
        low, low_above, high, high_above = open_ranges.pop()
        times = low_above - high_above
        if times == 0:
            continue
        if high - low == 1:
            found.append((high, times))
        elif times == 1:
            # The sign changes at the root only; it is + above the largest root.
            upper = high_above % 2 == 0
            while high - low > 1:
                middle = (low + high) // 2
                low, high = (low, middle) if positive(middle) == upper else (middle, high)
            found.append((high, 1))
        else:
            middle = (low + high) // 2
            middle_above = above(middle)
            open_ranges += [(low, low_above, middle, middle_above), (middle, middle_above, high, high_above)]
    return found


def null_vectors(matrix: list[list[int]], root: int, times: int) -> list[list[float]]:
    """`times` perpendicular unit vectors that `matrix` stretches by `root` / 2**PLACES, by inverse iteration."""
    with decimal.localcontext(prec=PRECISION):
        d = len(matrix)
        number = np.vectorize(decimal.Decimal, otypes=[object])
        a = number(np.array(matrix, object))
        a[np.diag_indices(d)] -= decimal.Decimal(root) / (1 << PLACES)
        least = decimal.Decimal(10) ** (10 - PRECISION) * max(1, *(abs(value) for row in matrix for value in row))
        found = list(number(np.random.default_rng(1).integers(-999, 999, (times, d)).astype(object)))
        steps = []
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]] = a[[pivot, k]]
            if abs(a[k, k]) < least:
                a[k, k] = least
            factors = a[k + 1 :, k] / a[k, k]
            a[k + 1 :, k:] -= factors[:, None] * a[k, k:]
            steps.append((pivot, factors))
        for _ in range(3):
            for v in found:
                for k, (pivot, factors) in enumerate(steps):
                    v[[k, pivot]] = v[[pivot, k]]
                    v[k + 1 :] -= factors * v[k]
                for k in range(d - 1, -1, -1):
                    v[k] = (v[k] - a[k, k + 1 :] @ v[k + 1 :]) / a[k, k] if k + 1 < d else v[k] / a[k, k]
            for i, v in enumerate(found):
                for other in found[:i]:
                    v -= (v @ other) * other
                v /= (v @ v).sqrt()
        return [[float(value) for value in v] for v in found]


def fit(vectors: DataFrame, length: int, components: int = COMPONENTS, shift: int = 0) -> Whitening:
    """The whitening of `vectors`, one column of distinct lists of `length` whole numbers.

    `shift` is a number near the entries; it only keeps the sums short.
    """
    spark = vectors.sparkSession
    sums = moments(vectors, length, shift) if length else [[0]]
    n, matrix = sums[0][0], scatter(sums)
    trace = sum(matrix[i][i] for i in range(length))
    roots = largest_roots(characteristic_polynomial(spark, matrix), components) if trace else []

    def solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, root, times in zip(*(batch.column(i).to_pylist() for i in range(3))):
                axes = null_vectors(matrix, int(root), times)
                yield pa.RecordBatch.from_pydict({"place": pa.array([place] * times), "axis": pa.array(axes, pa.list_(pa.float64()))})

    axes, explained = [], []
    if roots:
        rows = [(place, str(root), times) for place, (root, times) in enumerate(roots)]
        solved = spark.createDataFrame(rows, "place bigint, root string, times int").mapInArrow(solve, "place bigint, axis array<double>").collect()
        for place, axis in sorted(solved)[:components]:
            root = roots[place][0]
            axes.append(np.array(axis) / math.sqrt(root / (n * n << PLACES)))
            explained.append(root / (trace << PLACES))
    return Whitening(n, [total + n * shift for total in sums[0][1:]], np.array(axes).reshape(len(axes), length), explained)


def applied(fitted: Whitening):
    """A function from a column of whole vectors to their `deviation`, the sum of squares of n times
    the vector less the sums (null if it doesn't fit a long), and `whitened`, a value for each component."""
    middle = np.array(fitted.sums, object)
    rough = np.array([total // max(fitted.rows, 1) for total in fitted.sums], np.int64)
    rest = (middle - rough.astype(object) * fitted.rows).astype(np.int64)

    @F.arrow_udf("struct<deviation:bigint,whitened:array<double>>")
    def whiten(vectors: pa.Array) -> pa.Array:
        n, k = len(vectors), len(fitted.axes)
        if not n:
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        near = _matrix(vectors) - rough
        largest = int(np.abs(near).max()) * fitted.rows + fitted.rows
        exact = near * fitted.rows - rest if largest < 1 << 62 else near.astype(object) * fitted.rows - rest
        small = largest * largest * near.shape[1] < 1 << 63
        squares = (exact * exact).sum(axis=1) if small else (exact.astype(object) ** 2).sum(axis=1)
        deviation = pa.array([value if value < 1 << 63 else None for value in squares.tolist()], pa.int64())
        values = (exact / fitted.rows).astype(np.float64) @ fitted.axes.T
        whitened = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * k), pa.array(values.ravel()))
        return pa.StructArray.from_arrays([deviation, whitened], ["deviation", "whitened"])

    return whiten


def identity_error(vectors: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened `vectors` is from the identity, at its worst entry."""
    k = len(fitted.axes)
    if not k:
        return 0.0
    values = [F.col("w")[i] for i in range(k)]
    rows = vectors.select(applied(fitted)(F.col(vectors.columns[0]))["whitened"].alias("w"))
    pairs = [(i, j) for i in range(k) for j in range(i, k)]
    found = rows.agg(*(F.covar_pop(values[i], values[j]) for i, j in pairs)).first()
    return max(abs(value - (i == j)) for value, (i, j) in zip(found, pairs))


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """Each vector of the one column once, stored for several passes."""
    return stored(vectors.distinct())
