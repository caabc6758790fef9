"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Project ``columns`` behind a predicate pushdown barrier so that downstream filters reuse their values.

    Spark pushes a filter below a projection by inlining the expression at every reference to the column.
    It does not push the filter below a generator, and this generator emits exactly one row per input row.
    """
    return F.inline(
        F.array(F.struct(*[column.alias(name) for name, column in columns.items()]))
    )
