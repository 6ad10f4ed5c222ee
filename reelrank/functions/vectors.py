"""Double-precision arithmetic on ``features`` arrays."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, arrow_udf, expr

from reelrank.kernels.arrays import row_dots, to_matrix

# A longer sum would exceed the JVM's method size limit for JIT compilation.
_MAX_INLINE_FACTORS = 24


def dot(left: str, right: str, n_factors: int) -> Column:
    """Return the dot product of two array columns of length ``n_factors``; null if either is null.

    Short vectors use an inline sum in generated code and long ones use an Arrow UDF. Both are
    several times faster than ``aggregate(zip_with(...))``, which Spark interprets element by
    element, and both sum from left to right, so their results are bit-identical to it.
    """
    if n_factors > _MAX_INLINE_FACTORS:
        return arrow_udf(_dot_batch, "double")(left, right)
    terms = (
        f"double(`{left}`[{i}]) * double(`{right}`[{i}])" for i in range(n_factors)
    )
    return expr(" + ".join(terms) or "double(null)")


def _dot_batch(left: pa.Array, right: pa.Array) -> pa.Array:
    is_valid = pc.and_(left.is_valid(), right.is_valid())
    dots = row_dots(to_matrix(left.filter(is_valid)), to_matrix(right.filter(is_valid)))
    return pc.replace_with_mask(
        pa.nulls(len(left), pa.float64()), is_valid, pa.array(dots)
    )


def is_nonzero(features: str) -> Column:
    """Return whether the vector is nonzero, as required for cosine similarity."""
    return (array_max(features) != 0) | (array_min(features) != 0)
