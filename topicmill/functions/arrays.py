"""Array expressions, mostly for topic distributions and class scores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    explode,
    lit,
)


def array_sum(values: Column | str, dtype: str = "double") -> Column:
    """Return the sum of an array's elements, or 0 for an empty array."""
    return aggregate(values, lit(0).cast(dtype), lambda acc, x: acc + x)


def argmax(values: Column | str) -> Column:
    """Return the zero-based index of the first occurrence of the largest element."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def unrolled_array(sql_template: str, length: int) -> Column:
    """Build a fixed-length array by substituting each index for ``{i}`` in ``sql_template``.

    Unlike ``transform`` and ``zip_with``, this supports codegen and may contain aggregates.
    """
    return F.expr(
        f"array({', '.join(sql_template.format(i=i) for i in range(length))})"
    )


def with_pushdown_barrier(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so downstream filters do not re-evaluate it.

    Spark pushes a filter below a projection by inlining the projected expressions. The inlined
    copies may also be evaluated on nulls that an upstream filter was meant to exclude.
    """
    return explode(array(expr))
