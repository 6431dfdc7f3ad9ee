"""Helpers for building structs and arrays, and for counting elements in a poll's record array."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def struct_of(fields: Mapping[str, Column]) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. A direct reference in a lambda is re-evaluated per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return F.array_remove(
        F.array(
            *(
                F.when(condition, name).otherwise("")
                for name, condition in conditions.items()
            )
        ),
        "",
    )


def count_matching(items: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.array_size(F.filter(items, predicate))


def count_duplicates(keys: Column) -> Column:
    """Count the structs that have a duplicate, treating null fields as equal. A duplicate pair counts as 2."""

    def count_adjacent_duplicates(sorted_keys: Column) -> Column:
        duplicates = F.filter(
            sorted_keys,
            lambda key, i: (key == F.get(sorted_keys, i - 1))
            | (key == F.get(sorted_keys, i + 1)),
        )
        return F.array_size(duplicates)

    return bind_once(F.sort_array(keys), count_adjacent_duplicates)
