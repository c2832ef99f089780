"""Repeatable splits, folds and resamples of exact size.

Each function needs a unique ``key`` and adds a column instead of returning several tables. Random
order is the order of a seeded hash of the key, so results do not depend on row order or partitioning
and are the same when a lost task runs again.

Splits and folds never shuffle the table. They look up the hash or key at each cut with
``OrderStatistics``; assigning a row is then a comparison with a few constants.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Hashable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tabwright.functions.columns import column
from tabwright.operators.frames import select_columns
from tabwright.operators.joins import join_lookup
from tabwright.operators.ranking import add_bucket_index, add_row_number
from tabwright.operators.selection import OrderStatistics, Series, TooManyStrataError
from tabwright.storage import checkpoint

SPLIT = "split_name"
FOLD = "fold"
DRAW = "draw_no"
TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# From the size of each stratum to the zero-based ranks at which its later parts start.
SplitPointRule = Callable[[dict[Hashable, int]], dict[Hashable, Sequence[int]]]


def part(df: DataFrame, name: str) -> DataFrame:
    """The rows of a split table that belong to ``TRAIN``, ``VALIDATION`` or ``TEST``."""
    return df.filter(F.col(SPLIT) == name)


def split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Mark a random ``test_size`` of the rows, rounded up, as test and the others as train."""
    return stratified_split(df, key, None, test_size, seed)


def stratified_split(
    df: DataFrame, key: str, label: str | None, test_size: float = 0.2, seed: int = 123
) -> DataFrame:
    """Like ``split``, with the test rows shared among the classes by the largest remainder method."""
    share = _to_exact_fraction(test_size)

    def quotas(sizes: dict[Hashable, int]) -> dict[Hashable, list[int]]:
        rows = sum(sizes.values())
        tests = math.ceil(rows * share)
        whole = {stratum: size * tests // rows for stratum, size in sizes.items()}
        by_remainder = sorted(
            sizes, key=lambda stratum: (-(sizes[stratum] * tests % rows), str(stratum))
        )
        favoured = set(by_remainder[: tests - sum(whole.values())])
        return {stratum: [whole[stratum] + (stratum in favoured)] for stratum in sizes}

    order = _random_sort_key(df, key, "split", seed)
    try:
        parts = _cut(df, order, label, quotas, SPLIT)
    except TooManyStrataError:
        parts = _stratified_split_by_rank(df, order, label, share)
    return _assign_split_names(parts, [TEST, TRAIN])


def three_way_split(
    df: DataFrame, key: str, held_out: float = 0.2, seed: int = 42
) -> DataFrame:
    """Hold out a random share, rounded up. Half of it, rounded up, is test and the rest validation."""
    share = _to_exact_fraction(held_out)

    def starts(rows: int) -> list[int]:
        held = math.ceil(rows * share)
        return [(held + 1) // 2, held]

    parts = _cut(
        df,
        _random_sort_key(df, key, "split", seed),
        None,
        _per_stratum_rule(starts),
        SPLIT,
    )
    return _assign_split_names(parts, [TEST, VALIDATION, TRAIN])


def hash_split(
    df: DataFrame,
    key: str,
    test_size: float = 0.1,
    validation_size: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Split by the key alone: sizes are approximate, but a row keeps its part as the table grows."""
    held_out = _to_exact_fraction(test_size) + _to_exact_fraction(validation_size)
    uniform = F.shiftrightunsigned(_random_sort_key(df, key, "split", seed), 11) / 2**53
    name = (
        F.when(uniform < test_size, TEST)
        .when(uniform < float(held_out), VALIDATION)
        .otherwise(TRAIN)
    )
    return df.withColumn(SPLIT, name)


def assign_folds(
    df: DataFrame, key: str, k: int = 5, shuffle: bool = False, seed: int = 42
) -> DataFrame:
    """Cut the rows, in key order or shuffled, into ``k`` folds as equal as possible, larger ones first."""
    return stratified_kfold(df, key, None, k, shuffle, seed)


def stratified_kfold(
    df: DataFrame,
    key: str,
    label: str | None,
    k: int = 5,
    shuffle: bool = False,
    seed: int = 123,
) -> DataFrame:
    """Like ``kfold`` within each class, so that every fold keeps the class shares."""
    rule = _per_stratum_rule(_fold_boundaries(k))
    order = _random_sort_key(df, key, "fold", seed) if shuffle else column(key)
    try:
        return (
            _cut(df, order, label, rule, FOLD)
            if shuffle
            else _split_in_key_order(df, key, label, rule, FOLD)
        )
    except TooManyStrataError:
        passed = f"filter(sequence(1, {k - 1}), cut -> _place > cut * (_rows DIV {k}) + least(cut, _rows % {k}))"
        ranked = add_row_number(df, [order], [label], "_place", size="_rows")
        return ranked.withColumn(FOLD, F.size(F.expr(passed))).drop("_place", "_rows")


def assign_equal_bands(
    df: DataFrame, key: str, bands: int, name: str = "band"
) -> DataFrame:
    """Put the row at zero-based place ``i`` of ``n``, in key order, in band ``bands * i // n``."""
    rule = _per_stratum_rule(
        lambda rows: [
            math.ceil(Fraction(band * rows, bands)) for band in range(1, bands)
        ]
    )
    return _split_in_key_order(df, key, None, rule, name)


def bootstrap(
    df: DataFrame, key: str, fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Draw ``fraction`` of the rows, rounded down, with replacement; ``DRAW`` numbers the draws from 0."""
    rows = df.count()
    place = (
        F.pmod(F.xxhash64(F.lit("draw"), F.lit(seed), "id"), F.lit(max(rows, 1))) + 1
    )
    draws = df.sparkSession.range(math.floor(rows * _to_exact_fraction(fraction)))
    draws = draws.select(F.col("id").alias(DRAW), place.alias("_place"))
    return draws.join(add_row_number(df, [key], name="_place"), "_place").drop("_place")


def assign_bootstrap_folds(
    draws: DataFrame, key: str, k: int = 5, seed: int = 42
) -> DataFrame:
    """Cut the draws of ``bootstrap`` into ``k`` random folds as equal as possible, larger ones first.

    Copies of a row stay together, except where a cut falls between them, so that a model is not
    scored on rows that it was trained on.
    """
    placed = add_row_number(
        draws, [_random_sort_key(draws, key, "fold", seed), DRAW], name="_place"
    )
    starts = _fold_boundaries(k)(draws.count())
    return add_bucket_index(
        placed, F.col("_place") - 1, F.lit(starts), len(starts), FOLD
    ).drop("_place")


def _cut(
    df: DataFrame, order: Column, stratum: str | None, rule: SplitPointRule, name: str
) -> DataFrame:
    """Add ``name``: the zero-based part of each row when its stratum is cut along the integer ``order``."""
    ordered = df.withColumn("_order", order)
    statistics = OrderStatistics(ordered, ["_order"], stratum)
    sizes = {series.stratum: size for series, size in statistics.sizes.items()}
    cuts = {
        value: [
            (Series("_order", value), rank) for rank in ranks if rank < sizes[value]
        ]
        for value, ranks in rule(sizes).items()
    }
    found = statistics.values_at(
        cut for stratum_cuts in cuts.values() for cut in stratum_cuts
    )

    boundaries = F.lit(None).cast("array<bigint>")
    for value in sorted(cuts, key=str):
        starts = F.from_json(
            F.lit(json.dumps([found[cut] for cut in cuts[value]])), "array<bigint>"
        )
        boundaries = (
            F.when(column(stratum).eqNullSafe(value), starts).otherwise(boundaries)
            if stratum
            else starts
        )
    most = max(map(len, cuts.values()), default=0)
    return add_bucket_index(ordered, F.col("_order"), boundaries, most, name).drop(
        "_order"
    )


def _stratified_split_by_rank(
    df: DataFrame, order: Column, label: str, share: Fraction
) -> DataFrame:
    """The parts of ``stratified_split`` for any number of strata, whose quotas stay on the cluster."""
    rows = df.count()
    tests = math.ceil(rows * share)
    keyed = df.withColumn("_stratum", F.struct(column(label).alias("value")))
    due = f"CAST(count AS DECIMAL(18)) * {tests}"
    strata = keyed.groupBy("_stratum").count()
    strata = checkpoint(
        strata.selectExpr(
            "_stratum", f"{due} DIV {rows} AS whole", f"bigint({due} % {rows}) AS rest"
        )
    )
    spare = tests - strata.agg(F.sum("whole")).first()[0]
    by_remainder = add_row_number(
        strata, [-F.col("rest"), F.expr("coalesce(string(_stratum.value), 'None')")]
    )
    quotas = checkpoint(
        by_remainder.selectExpr(
            "_stratum", f"whole + int(position <= {spare}) AS _quota"
        )
    )
    placed = join_lookup(
        add_row_number(keyed, [order], [label], "_place"),
        quotas,
        ["_stratum"],
        keys=keyed,
    )
    return select_columns(
        placed.withColumn(SPLIT, F.expr("int(_place > _quota)")),
        dict.fromkeys([*df.columns, SPLIT]),
    )


def _split_in_key_order(
    df: DataFrame, key: str, stratum: str | None, rule: SplitPointRule, name: str
) -> DataFrame:
    if isinstance(df.schema[key].dataType, IntegralType):
        return _cut(df, column(key), stratum, rule, name)
    return _cut(
        add_row_number(df, [key], name="_place"), F.col("_place"), stratum, rule, name
    ).drop("_place")


def _random_sort_key(df: DataFrame, key: str, purpose: str, seed: int) -> Column:
    """A 64-bit hash, one to one on integer keys; ``purpose`` makes splits and folds independent."""
    is_integer = isinstance(df.schema[key].dataType, IntegralType)
    return F.xxhash64(
        F.lit(purpose),
        F.lit(seed),
        column(key).cast("bigint") if is_integer else column(key),
    )


def _per_stratum_rule(starts: Callable[[int], Sequence[int]]) -> SplitPointRule:
    return lambda sizes: {stratum: starts(size) for stratum, size in sizes.items()}


def _fold_boundaries(k: int) -> Callable[[int], list[int]]:
    if k < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {k}")
    return lambda rows: [
        fold * (rows // k) + min(fold, rows % k) for fold in range(1, k)
    ]


def _assign_split_names(parts: DataFrame, names: list[str]) -> DataFrame:
    return parts.withColumn(SPLIT, F.get(F.lit(names), F.col(SPLIT)))


def _to_exact_fraction(share: float) -> Fraction:
    """The share as the decimal that was written, so that 0.2 of 15 rows is 3 and never 4."""
    if not 0 <= share <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {share}")
    return Fraction(str(share))
