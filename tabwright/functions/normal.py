"""Standard normal quantiles (inverse CDF), for which Spark has no built-in function."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.columns import ColumnOrName, column

# (numerator, denominator) coefficients in ascending order of degree, from Wichura (1988), "Algorithm AS 241:
# The Percentage Points of the Normal Distribution".
_CENTRAL_COEFFICIENTS = (
    (3.387132872796366608, 1.0),
    (133.14166789178437745, 42.313330701600911252),
    (1971.5909503065514427, 687.1870074920579083),
    (13731.693765509461125, 5394.1960214247511077),
    (45921.953931549871457, 21213.794301586595867),
    (67265.770927008700853, 39307.89580009271061),
    (33430.575583588128105, 28729.085735721942674),
    (2509.0809287301226727, 5226.495278852854561),
)
_NEAR_TAIL_COEFFICIENTS = (
    (1.42343711074968357734, 1.0),
    (4.6303378461565452959, 2.05319162663775882187),
    (5.7694972214606914055, 1.6763848301838038494),
    (3.64784832476320460504, 0.68976733498510000455),
    (1.27045825245236838258, 0.14810397642748007459),
    (0.24178072517745061177, 0.0151986665636164571966),
    (0.0227238449892691845833, 5.475938084995344946e-4),
    (7.7454501427834140764e-4, 1.05075007164441684324e-9),
)
_FAR_TAIL_COEFFICIENTS = (
    (6.6579046435011037772, 1.0),
    (5.4637849111641143699, 0.59983220655588793769),
    (1.7848265399172913358, 0.13692988092273580531),
    (0.29656057182850489123, 0.0148753612908506148525),
    (0.026532189526576123093, 7.868691311456132591e-4),
    (0.0012426609473880784386, 1.8463183175100546818e-5),
    (2.71155556874348757815e-5, 1.4215117583164458887e-7),
    (2.01033439929228813265e-7, 2.04426310338993978564e-15),
)


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the standard normal quantile (inverse CDF) for a probability in (0, 1)."""
    probability = column(probability)
    offset = probability - 0.5
    r = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    tail = F.when(
        r <= 5, _evaluate_rational(_NEAR_TAIL_COEFFICIENTS, r - 1.6)
    ).otherwise(_evaluate_rational(_FAR_TAIL_COEFFICIENTS, r - 5))
    central = offset * _evaluate_rational(
        _CENTRAL_COEFFICIENTS, 0.180625 - offset * offset
    )
    return F.when(F.abs(offset) <= 0.425, central).otherwise(F.signum(offset) * tail)


def plotting_position(rank: ColumnOrName, sample_size: ColumnOrName) -> Column:
    """Return the Q-Q plotting position for a 1-based ``rank`` among ``sample_size`` values (Filliben, 1975)."""
    rank = column(rank)
    sample_size = column(sample_size)
    max_probability = F.pow(0.5, 1 / sample_size)
    return (
        F.when(rank * 2 == sample_size + 1, 0.5)
        .when(rank == sample_size, max_probability)
        .when(rank == 1, 1 - max_probability)
        .otherwise((rank - 0.3175) / (sample_size + 0.365))
    )


def _evaluate_rational(
    coefficients: Sequence[tuple[float, float]], x: Column
) -> Column:
    numerator, denominator = (
        F.aggregate(
            F.lit(list(reversed(terms))), F.lit(0.0), lambda acc, term: acc * x + term
        )
        for terms in zip(*coefficients)
    )
    return numerator / denominator
