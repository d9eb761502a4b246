"""Fitting a linear MLlib model to weighted cells, and turning it into a plain expression."""

import logging
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from meterhouse import folders
from meterhouse.functions.quoting import literal

log = logging.getLogger(__name__)


def fit_linear_score(
    learner: LinearRegression | LogisticRegression,
    cells: DataFrame,
    categories: Sequence[str],
    numbers: Sequence[str],
    prior_weight: float,
) -> Column:
    """Fit cells that have a ``label`` and a ``weight``, and return the model's linear score.

    ``categories`` are text columns with few values each. Coefficients are pulled towards zero
    with the force of ``prior_weight`` rows, which keeps rare values from being overrated, and a
    value that no cell had counts for nothing. Unlike ``transform``, the score builds no vectors,
    so rows are scored in generated code.
    """
    with folders.scratch_folder(cells.sparkSession, "cells") as scratch:
        cells = folders.checkpoint_to_storage(cells, f"{scratch}/rows")
        (total_weight,) = cells.selectExpr("sum(weight)").first()
        if not total_weight:
            log.warning("There are no rows to learn from, so every score is 0")
            return lit(0.0)

        indexes = [f"{name}_index" for name in categories]
        indicators = [f"{name}_indicators" for name in categories]
        stages = [
            StringIndexer(inputCols=list(categories), outputCols=indexes),
            OneHotEncoder(inputCols=indexes, outputCols=indicators, dropLast=False),
            VectorAssembler(inputCols=[*numbers, *indicators], outputCol="features"),
            learner.setParams(
                weightCol="weight",
                regParam=prior_weight / total_weight,
                standardization=False,
            ),
        ]
        indexer, *_, model = Pipeline(stages=stages).fit(cells).stages

    coefficients = (
        f"{coefficient:.17e}" for coefficient in model.coefficients.toArray()
    )
    terms = [
        f"{model.intercept:.17e}",
        *(f"{next(coefficients)} * {name}" for name in numbers),
    ]
    for name, values in zip(categories, indexer.labelsArray):
        entries = ", ".join(
            f"{literal(value)}, {next(coefficients)}" for value in values
        )
        terms.append(f"coalesce(map({entries})[{name}], 0d)")
    return expr(" + ".join(terms))
