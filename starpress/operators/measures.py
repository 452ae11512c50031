"""A catalogue of a fact's measures, and sums of them by any dimension attributes.

What may be done with a measure depends on its kind. An additive one can be summed, a flag is
counted, and one that describes something other than the row (an article's length, repeated on every
event of the article) has a least and a greatest value but no sum.

Results are made of parts that can be merged: first per surrogate key, then per attribute. The parts
can also be stored per day or batch and merged later.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import count_true, ratio
from .joins import join_slice

ADDITIVE, FLAG, NON_ADDITIVE = "additive", "flag", "non-additive"
ALLOWED = {ADDITIVE: ("sum", "average", "least", "greatest"), FLAG: ("count", "rate"),
           NON_ADDITIVE: ("least", "greatest")}
ROWS = "rows"  # the number of rows of the fact, which every result has


@dataclass(frozen=True)
class Catalogue:
    """``measures``: column -> kind. ``keys``: dimension -> the key column in the fact and the dimension."""

    measures: dict[str, str]
    keys: dict[str, str]

    def check(self, column: str, how: str) -> None:
        kind = self.measures.get(column)
        if kind is None:
            raise ValueError(f"{column} is no measure of the fact")
        if how not in ALLOWED[kind]:
            raise ValueError(f"{column} is {kind}: it has no {how}, only {', '.join(ALLOWED[kind])}")


# How a part is made from rows, and from parts of parts.
PARTS = {"sum": (F.sum, F.sum), "known": (F.count, F.sum), "true": (count_true, F.sum), "least": (F.min, F.min),
         "greatest": (F.max, F.max)}
NEEDED = {"sum": ("sum",), "average": ("sum", "known"), "least": ("least",), "greatest": ("greatest",),
          "count": ("true",), "rate": ("true",)}


def _needed(wanted: dict[str, tuple[str, str]]) -> list[tuple[str, str]]:
    return list(dict.fromkeys((column, part) for column, how in wanted.values() for part in NEEDED[how]))


def partial_measures(fact: DataFrame, catalogue: Catalogue, keys: Sequence[str],
                     wanted: dict[str, tuple[str, str]]) -> DataFrame:
    """Parts of the wanted results per combination of the fact's key columns ``keys``.

    ``wanted`` maps result names to (measure, how). Asking for what a measure's kind doesn't allow is
    an error.
    """
    for column, how in wanted.values():
        catalogue.check(column, how)
    return fact.groupBy(*keys).agg(F.count(F.lit(1)).alias(ROWS), *[
        PARTS[part][0](column).alias(f"{column}:{part}") for column, part in _needed(wanted)])


def merge_measures(parts: DataFrame, by: Sequence[str], wanted: dict[str, tuple[str, str]]) -> DataFrame:
    """The wanted results by the columns ``by`` of a table of parts, with the number of ``rows``."""
    merged = parts.groupBy(*by).agg(F.sum(ROWS).cast("long").alias(ROWS), *[
        PARTS[part][1](f"`{column}:{part}`").alias(f"{column}:{part}") for column, part in _needed(wanted)])

    def result(column: str, how: str) -> Column:
        first = F.col(f"`{column}:{NEEDED[how][0]}`")
        if how == "average":
            return ratio(first, F.col(f"`{column}:known`"))
        return ratio(first, F.col(ROWS)) if how == "rate" else first

    return merged.select(*by, ROWS, *[result(*what).alias(name) for name, what in wanted.items()])


def summarize(fact: DataFrame, dims: dict[str, DataFrame], catalogue: Catalogue, by: Sequence[str],
              wanted: dict[str, tuple[str, str]]) -> DataFrame:
    """Results by dimension attributes, written ``dimension.attribute``.

    The fact is grouped by the keys of those dimensions before they are joined. Rows without a
    dimension row have null attributes.
    """
    chosen: dict[str, list[str]] = {}
    for name in by:
        dimension, attribute = name.split(".")
        if dimension not in catalogue.keys or attribute not in dims[dimension].columns:
            raise ValueError(f"the fact has no attribute {name}")
        chosen.setdefault(dimension, []).append(attribute)
    keys = [catalogue.keys[dimension] for dimension in chosen]
    parts = partial_measures(fact, catalogue, keys, wanted)
    for dimension, attributes in chosen.items():
        key = catalogue.keys[dimension]
        named = dims[dimension].select(key, *[F.col(a).alias(f"{dimension}_{a}") for a in attributes])
        parts = join_slice(parts, named, key, "left")
    columns = [name.replace(".", "_") for name in by]
    merged = merge_measures(parts, columns, wanted)
    return merged.withColumnsRenamed({c: name.split(".")[1] for c, name in zip(columns, by)})
