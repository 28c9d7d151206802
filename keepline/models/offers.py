"""What-if analysis of retention offers: rescore each customer with each offer applied to their record."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    lit,
    struct,
)

from keepline.functions.columns import stack, generate_temp_column_names
from keepline.models.stored_trees import StoredTrees
from keepline.schema import CHURN, KEY, STAYED

# Maps each offer name to its column overrides.
Offers = Mapping[str, Mapping[str, Column]]


def standard_offers(charge_multiplier: float = 0.9) -> Offers:
    """Return the standard scenarios: no offer, an annual contract, a two-year contract and a discount."""
    return {
        "none": {},
        "annual": {"contract": lit("Annual")},
        "two_year": {"contract": lit("Two-year")},
        "discount": {"monthlycharges": col("monthlycharges") * charge_multiplier},
    }


def simulate_offers(
    processed_df: DataFrame, model: StoredTrees, offers: Offers
) -> DataFrame:
    """Return one row per offer for each active customer with finite monthly charges.

    ``score`` is the churn probability with the offer applied, and ``expected_revenue`` is the resulting monthly
    charge times the retention probability. Exactly one offer per customer is flagged ``best``: the one with the
    highest expected revenue, with ties going to the first. All variants are scored in one row to avoid a shuffle.

    The model captures correlation, not causation, so treat the result as a starting point for an experiment.
    """
    active_df = processed_df.filter(
        (col(CHURN) == STAYED) & (F.abs("monthlycharges") < math.inf)
    )
    overridden_cols = sorted(
        {name for overrides in offers.values() for name in overrides}
    )
    original_col, *variant_cols = generate_temp_column_names(
        processed_df, "variant", len(offers) + 1
    )
    variants_df = active_df.withColumn(original_col, struct(KEY, *overridden_cols))
    scoring_inputs = struct(model.inputs.alias("inputs"), "monthlycharges")
    for variant_col, overrides in zip(variant_cols, offers.values()):
        variants_df = variants_df.withColumns(dict(overrides)).withColumn(
            variant_col, scoring_inputs
        )
        variants_df = variants_df.withColumns(
            {name: col(original_col)[name] for name in overridden_cols}
        )

    scores = array(
        *[model.probability(col(variant_col)["inputs"]) for variant_col in variant_cols]
    )
    monthly_charges = array(
        *[col(variant_col)["monthlycharges"] for variant_col in variant_cols]
    )
    scored_df = variants_df.select(
        KEY, scores.alias("scores"), monthly_charges.alias("bills")
    )
    offer_indices = range(len(offers))
    revenues = [(1 - get("scores", i)) * get("bills", i) for i in offer_indices]
    best_index = array_position(array(*revenues), array_max(array(*revenues))) - 1
    return scored_df.select(
        KEY,
        stack(
            offer=map(lit, offers),
            score=[get("scores", i) for i in offer_indices],
            expected_revenue=revenues,
            best=[best_index == i for i in offer_indices],
        ),
    )
