"""Preprocessing stages that are fitted on training data and then applied unchanged to any other data.

They are ``pyspark.ml`` estimators and models, so they can be chained in a ``Pipeline`` and saved.
MLlib's built-in stages are avoided where they behave differently: they use an approximate median, the
sample standard deviation, or a vocabulary that must fit in the memory of a single process.
"""

from tabwright.preprocessing.encoders import OneHot, OneHotModel, Ordinal, OrdinalModel
from tabwright.preprocessing.imputers import (
    MedianImputer,
    MedianImputerModel,
    ModeImputer,
    ModeImputerModel,
)
from tabwright.preprocessing.preprocessor import (
    FEATURES,
    Preprocessor,
    PreprocessorModel,
)
from tabwright.preprocessing.scaling import Standardizer, StandardizerModel

__all__ = [
    "FEATURES",
    "MedianImputer",
    "MedianImputerModel",
    "ModeImputer",
    "ModeImputerModel",
    "OneHot",
    "OneHotModel",
    "Ordinal",
    "OrdinalModel",
    "Preprocessor",
    "PreprocessorModel",
    "Standardizer",
    "StandardizerModel",
]
