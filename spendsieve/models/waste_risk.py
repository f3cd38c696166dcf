"""The risk that a running segment lands in next quarter's wasted-spend cut.

A logistic regression learns from all earlier steps between quarters and is applied to the next one. Its features say
how a segment's past spend and return compare with the thresholds, and how steadily and recently it has run.
"""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsieve.operators.totals import aggregate_roas
from spendsieve.operators.waste import with_flag
from spendsieve.runtime import materialize, materialize_with_metrics
from spendsieve.schema import SEGMENT

# Flagging requires both high spend and low ROAS. As log-probabilities the two are additive, which suits a linear model.
FEATURES = {
    "spends_enough": "-log1p(pow((spend_limit + 1) / (0.6 * last_spend + 0.4 * usual_spend + 1), 1.5))",
    "returns_too_little": "-log1p(pow((usual_roas + 0.1) / (roas_limit + 0.1), 6 * rows_so_far / (rows_so_far + 3)))",
    "log_return": "ln((usual_roas + 0.1) / (roas_limit + 0.1))",
    "log_last_rows": "ln(last_rows)",
    "log_idle_days": "log1p(idle_days)",
    "flagged_last": "double(last_flagged)",
}
L2_PENALTY = 1e-3


def _build_examples(quarterly: DataFrame) -> DataFrame:
    """Build one example per segment and quarter, with features as of the end of that quarter.

    The label, ``was_flagged``, is whether the segment was flagged in the next quarter, ``target``.
    """
    cumulative_window = f"OVER (PARTITION BY {', '.join(SEGMENT)} ORDER BY quarter)"
    history_exprs = {
        "target": "quarter + 1",
        "was_flagged": f"lead(if(is_flagged, quarter, NULL)) {cumulative_window} <=> quarter + 1",
        "rows_so_far": f"sum(row_count) {cumulative_window}",
        "usual_spend": f"avg(double(total_spend)) {cumulative_window}",
        "own_roas": f"try_divide(double(sum(total_revenue) {cumulative_window}), sum(total_spend) {cumulative_window})",
        "last_spend": "double(total_spend)",
        "last_rows": "row_count",
        "last_flagged": "is_flagged",
        "idle_days": "date_diff(add_months(trunc(last_date, 'quarter'), 3), last_date) - 1",
        "spend_limit": "double(median_spend)",
        "roas_limit": "double(coalesce(p25_roas, 0))",
    }
    return (
        quarterly.selectExpr(
            *SEGMENT, *(f"{expr} AS {name}" for name, expr in history_exprs.items())
        )
        .selectExpr("*", "coalesce(own_roas, roas_limit) AS usual_roas")
        .selectExpr(
            *SEGMENT,
            "target",
            "was_flagged",
            *(f"{feature} AS {name}" for name, feature in FEATURES.items()),
        )
    )


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return the predicted probability as a column expression.

    If the labels do not include both classes, fall back to the product of the high-spend and low-ROAS probabilities.
    """
    labelled = examples.selectExpr("double(was_flagged) AS label", *FEATURES)
    if not labelled.selectExpr("min(label) < max(label) AS varies").first().varies:
        return F.expr("exp(spends_enough + returns_too_little)")
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        labelled
    )
    model = GeneralizedLinearRegression(
        family="binomial", regParam=L2_PENALTY, tol=1e-3
    ).fit(vectors)
    terms = " + ".join(
        f"{float(weight)!r}D * {name}"
        for weight, name in zip(model.coefficients, FEATURES)
    )
    return F.expr(f"1 / (1 + exp(-({model.intercept!r}D + {terms})))")


def waste_risk(facts: DataFrame, quarters_ahead: int = 0) -> DataFrame:
    """Return each segment's predicted risk and actual outcome for the latest quarter in the data.

    Use ``quarters_ahead=1`` to predict the upcoming quarter instead.
    """
    quarter = F.expr("year(event_date) * 4 + quarter(event_date) AS quarter")
    totals, metrics = materialize_with_metrics(
        aggregate_roas(
            facts,
            [quarter, *SEGMENT],
            F.expr("count(*) AS row_count"),
            F.expr("max(event_date) AS last_date"),
        ),
        F.expr("coalesce(max(quarter), 0) AS latest"),
    )
    examples = materialize(_build_examples(with_flag(totals, ["quarter"])))
    target = metrics["latest"] + quarters_ahead
    risk = _fit(examples.filter(f"target < {target}"))
    return examples.filter(f"target = {target}").select(
        *SEGMENT, "was_flagged", risk.alias("risk")
    )
