"""Mixing a corpus to target weights by iterative proportional fitting.

Documents are grouped into cells by their source, language and topic (or any other columns).  The token
weight of the cells is scaled until the shares of every column meet its targets at once.  A document is
then drawn with a probability in proportion to the factor of its cell.  Everything is DataFrame work;
the fitting only touches the table of cells.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.storage import stored

SWEEPS = 5                 # sweeps over all columns between two looks at the error
MAX_SWEEPS = 100
TOLERANCE = 1e-4           # largest difference from a target share that is left
SEED = 11

log = logging.getLogger(__name__)

Target = float | Mapping[str, float]


def _shares(cells: DataFrame, column: str, target: Target, total: float) -> DataFrame:
    """Target share of every value of ``column``, adding up to 1."""
    natural = F.sum("tokens") / F.lit(total)
    values = cells.groupBy(column).agg(natural.alias("_share"))
    if isinstance(target, Mapping):
        given = F.create_map(*[F.lit(x) for pair in target.items() for x in pair])
        values = values.withColumn("_share", F.coalesce(F.try_element_at(given, F.col(column).cast("string")), "_share"))
    else:
        values = values.withColumn("_share", F.pow("_share", F.lit(target)))
    whole = values.agg(F.sum("_share")).first()[0]
    return values.select(F.col(column).alias("_value"), (F.col("_share") / F.lit(whole)).alias(f"_target_{column}"))


def rake(cells: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
    """``cells`` (the columns of ``targets`` and tokens > 0) with the fitted ``weight``.

    Weights keep the total of tokens.  Targets that contradict each other (a source that exists in one language only,
    say) cannot all be met; the fit then ends after MAX_SWEEPS sweeps as close as it got, and logs the difference left.
    """
    total = cells.agg(F.sum("tokens")).first()[0]
    if not total:
        return cells.withColumn("weight", F.col("tokens").cast("double"))
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for column, target in targets.items():
        shares = _shares(cells, column, target, float(total))
        fitted = fitted.join(shares, F.col(column).eqNullSafe(F.col("_value"))).drop("_value")
    fitted = stored(fitted, "cells")
    share = {c: F.sum("weight").over(Window.partitionBy(c)) / F.lit(float(total)) for c in targets}
    left = 0.0
    for _ in range(0, MAX_SWEEPS, SWEEPS):
        for _ in range(SWEEPS):
            for column in targets:
                fitted = fitted.withColumn("weight", F.col("weight") * F.col(f"_target_{column}") / share[column])
        fitted = stored(fitted, "cells")
        error = F.greatest(F.lit(0.0), *[F.abs(share[c] - F.col(f"_target_{c}")) for c in targets])
        left = fitted.select(error.alias("error")).agg(F.max("error")).first()[0]
        if left < TOLERANCE:
            break
    else:
        log.warning("the targets contradict each other: after %d sweeps a share is still off by %.4f", MAX_SWEEPS, left)
    return fitted.select(*cells.columns, "weight")


def mix(docs: DataFrame, targets: Mapping[str, Target], tokens: Column, seed: int = SEED) -> DataFrame:
    """``docs`` with ``tokens``, ``probability`` and ``sampled``.

    ``targets`` names the columns to balance.  A number is an exponent on the natural shares: 1 keeps them
    and less than 1 evens them out.  A mapping gives shares by value, and values it lacks keep their natural share.
    Null is a value like others.  The likeliest cell is drawn whole, so the sample is as large as the
    targets allow.  A document's draw depends on its doc_id and ``seed`` alone; rows that repeat a doc_id
    in one cell are drawn together.  Every document counts at least one token.  Existing columns named
    like the new ones are replaced.
    """
    docs = docs.withColumn("tokens", F.greatest(F.lit(1), F.coalesce(tokens, F.lit(1))).cast("long"))
    docs = docs.drop("probability", "sampled")
    cells = stored(docs.groupBy(*targets).agg(F.sum("tokens").alias("tokens")), "cells")
    factors = rake(cells, targets).withColumn("_factor", F.col("weight") / F.col("tokens"))
    highest = factors.agg(F.max("_factor")).first()[0] or 1.0
    factors = factors.select(*[F.col(c).alias(f"_cell_{c}") for c in targets], (F.col("_factor") / F.lit(highest)).alias("probability"))
    same = [F.col(c).eqNullSafe(F.col(f"_cell_{c}")) for c in targets]
    draw = F.xxhash64("doc_id", F.lit(seed)).bitwiseAND(F.lit(2**52 - 1)) / F.lit(float(2**52))
    return docs.join(factors, same, "left").drop(*[f"_cell_{c}" for c in targets]).withColumn("sampled", draw < F.col("probability"))
