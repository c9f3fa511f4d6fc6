"""Predict the probability that an item is edited in the next period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waymark.defaults import QUARTER_CUTOFF
from waymark.functions.times import sql_date_literal
from waymark.models.fitting import RegressionSpec
from waymark.operators.revisions import is_major_edit, with_edit_days
from waymark.operators.visibility import ITEM_KEY, filter_visible_items
from waymark.sources.export import read_table
from waymark.storage.scratch import materialize, resolve_output_folder

ITEM_CHANGE_SPEC = RegressionSpec(
    family="binomial",
    outcome="revised",
    prediction="chance",
    features={
        "log_age": "log1p(age)",
        "log_idle": "log1p(idle)",
        "log_month": "log1p(edits_month)",
        "log_quarter": "log1p(edits_quarter)",
        "log_year": "log1p(edits_year)",
        "log_ever": "log1p(edits_ever)",
        "log_real": "log1p(real_edits)",
        "log_rate": "ln((edits_ever + 0.3) / (age + 30))",
        "never_edited": "edits_ever = 0",
        "is_page": "post_type = 'page'",
        "is_post": "post_type = 'post'",
    },
)


def learn_item_change(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = QUARTER_CUTOFF,
    period_days: int = 91,
) -> DataFrame:
    """Predict each visible item's edit probability (`chance`) in the `period_days` after `cutoff`.

    Trains on the last two periods up to the cutoff. `revised` is the observed label.
    The model and its metrics are saved under `output/item_change`.
    """
    posts = read_table(spark, source, "posts")
    items = filter_visible_items(posts).select(*ITEM_KEY, "post_type", "published_on")
    history = materialize(with_edit_days(items, posts), "edits")
    scored = ITEM_CHANGE_SPEC.learn(
        past=build_item_examples(history, cutoff, period_days, periods_back=(1, 2)),
        present=build_item_examples(history, cutoff, period_days, periods_back=(0,)),
        folder=f"{resolve_output_folder(spark, output)}/item_change",
    )
    return scored.select(*ITEM_KEY, "revised", "chance")


def build_item_examples(
    history: DataFrame, cutoff: date, period_days: int, periods_back: tuple[int, ...]
) -> DataFrame:
    """Build point-in-time item features for each offset in `periods_back` before `cutoff`.

    The label is whether the item was edited in the following period.
    """

    def count_edits(condition: str) -> str:
        return f"size(filter(known, d -> {condition}))"

    dates = ", ".join(
        f"{sql_date_literal(cutoff)} - {lag * period_days}" for lag in periods_back
    )
    return (
        history.selectExpr("*", f"explode(array({dates})) AS day")
        .where("published_on <= day")
        .selectExpr("*", "filter(edit_days, d -> d <= day) AS known")
        .selectExpr(
            *ITEM_KEY,
            "post_type",
            "datediff(day, published_on) AS age",
            "datediff(day, coalesce(array_max(known), published_on)) AS idle",
            f"{count_edits('d > day - 30')} AS edits_month",
            f"{count_edits('d > day - 91')} AS edits_quarter",
            f"{count_edits('d > day - 365')} AS edits_year",
            f"{count_edits(is_major_edit('d'))} AS real_edits",
            "size(known) AS edits_ever",
            f"exists(edit_days, d -> d > day AND d <= day + {period_days}) AS revised",
        )
    )
