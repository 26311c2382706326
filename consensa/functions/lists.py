"""Column expressions over small literal lists that are known before the job starts."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD_BITS = 64


def sql_literal(value: str | int | float | Sequence) -> str:
    """Render a string, a number or a nested list of them as a Spark SQL literal."""
    if isinstance(value, str):
        # An unescaped dollar sign could trigger Spark's ${...} variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
            + "'"
        )
    if isinstance(value, int):
        return f"{value}L"
    if isinstance(value, float):
        return f"double('{value}')"
    return f"array({', '.join(map(sql_literal, value))})"


def literal_array(values: Sequence) -> Column:
    """Build an array literal with a single JVM call instead of one per element."""
    return F.expr(sql_literal(values))


def position_in(value: Column, values: Sequence[str]) -> Column:
    """Return the 1-based position of ``value`` in ``values``, or null if it is absent."""
    position = F.array_position(_string_array(values), value)
    return F.nullif(position.cast("int"), F.lit(0))


def map_lookup(value: Column, mapping: Mapping[str, str]) -> Column:
    """Look up ``value`` in ``mapping``, returning null if the key is missing."""
    return F.try_element_at(
        F.map_from_arrays(
            _string_array(mapping.keys()), _string_array(mapping.values())
        ),
        value,
    )


def collect_indexes(index: Column, size: int) -> Column:
    """Aggregate the distinct values of ``index``, from 0 to ``size`` - 1, into a sorted array.

    The set is stored as bitmasks. Unlike ``collect_set``, this supports Spark's hash aggregation, so rows are
    partially aggregated before the shuffle without a sort, and each group needs only a small fixed-size buffer.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), index % _WORD_BITS)
    bitmasks = F.array(
        *[
            F.bit_or(F.when(index.between(offset, offset + _WORD_BITS - 1), bit))
            for offset in range(0, max(size, 1), _WORD_BITS)
        ]
    )
    return F.filter(
        literal_array(range(size)).cast("array<int>"),
        lambda i: F.getbit(bitmasks[(i / _WORD_BITS).cast("int")], i % _WORD_BITS) == 1,
    )


def collect_allowed_values(value: Column, allowed_values: Sequence[str]) -> Column:
    """Aggregate the distinct ``allowed_values`` that occur in the group, preserving their listed order."""
    indexes = collect_indexes(
        position_in(value, allowed_values) - 1, len(allowed_values)
    )
    return F.transform(indexes, lambda i: _string_array(allowed_values)[i])


def _string_array(values: Iterable[str]) -> Column:
    return literal_array(list(values)).cast("array<string>")
