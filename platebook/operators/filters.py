"""Slicer filters: which values of which dimension attributes are selected."""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Between:
    """Values from `low` to `high`, both included; an end that is None is open."""

    low: object = None
    high: object = None


@dataclass(frozen=True)
class Except:
    """Every value but these."""

    values: Collection[object]


# Attribute name to one value, a list of values, `Between`, `Except`, or None for no filter. Labels
# compare exactly.
Filters = Mapping[str, object]


def matches(filters: Filters) -> Column:
    """Whether a row passes all of the filters."""
    conditions = [
        _build_predicate(F.col(name), value)
        for name, value in active_filters(filters).items()
    ]
    return reduce(and_, conditions) if conditions else F.lit(True)


def split_filters(
    filters: Filters | None, attributes: Collection[str]
) -> tuple[Filters, Filters]:
    """The filters on `attributes`, and the others."""
    active = active_filters(filters)
    chosen = {name: value for name, value in active.items() if name in attributes}
    others = {name: value for name, value in active.items() if name not in attributes}
    return chosen, others


def active_filters(filters: Filters | None) -> Filters:
    """The filters that restrict anything."""
    return {
        name: selected
        for name, selected in (filters or {}).items()
        if selected is not None
    }


def _as_list(selected: object) -> list[object]:
    if isinstance(selected, Collection) and not isinstance(selected, str):
        return list(dict.fromkeys(selected))
    return [selected]


def _build_predicate(column: Column, selected: object) -> Column:
    if isinstance(selected, Between):
        above = F.lit(True) if selected.low is None else column >= selected.low
        below = F.lit(True) if selected.high is None else column <= selected.high
        return above & below
    if isinstance(selected, Except):
        return ~column.isin(_as_list(selected.values))
    return column.isin(_as_list(selected))
