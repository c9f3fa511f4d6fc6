"""Predict the number of new posts per category or tag in the next period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from waymark.defaults import QUARTER_CUTOFF
from waymark.functions.times import sql_date_literal
from waymark.models.fitting import RegressionSpec
from waymark.operators.listings import TERM_KEY, term_posts
from waymark.sources.content import read_content
from waymark.storage.scratch import materialize, resolve_output_folder

LISTING_RATE_SPEC = RegressionSpec(
    family="poisson",
    outcome="new_posts",
    prediction="expected_posts",
    features={
        "log_quarter": "log1p(posts_quarter)",
        "log_year": "log1p(posts_year)",
        "log_ever": "ln(posts_ever)",
        "used_once": "posts_ever = 1",
        "log_idle": "log1p(idle)",
        "log_age": "log1p(age)",
        "is_category": "taxonomy = 'category'",
    },
)


def learn_listing_rate(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cutoff: date = QUARTER_CUTOFF,
    period_days: int = 91,
) -> DataFrame:
    """Predict the new post count of each category and tag in use for the period after `cutoff`.

    Trains on the last two periods up to the cutoff. `new_posts` is the observed count.
    The model and its metrics are saved under `output/listing_rate`.
    """
    post_dates = term_posts(read_content(spark, source)).select(
        *TERM_KEY, "published_on"
    )
    history = materialize(post_dates, "term-posts")
    scored = LISTING_RATE_SPEC.learn(
        past=build_listing_examples(history, cutoff, period_days, periods_back=(1, 2)),
        present=build_listing_examples(history, cutoff, period_days, periods_back=(0,)),
        folder=f"{resolve_output_folder(spark, output)}/listing_rate",
    )
    return scored.select(*TERM_KEY, "new_posts", "expected_posts")


def build_listing_examples(
    history: DataFrame, cutoff: date, period_days: int, periods_back: tuple[int, ...]
) -> DataFrame:
    """Build point-in-time listing features for each offset in `periods_back` before `cutoff`.

    The label is the number of posts published in the following period.
    """
    dates = ", ".join(
        f"{sql_date_literal(cutoff)} - {lag * period_days}" for lag in periods_back
    )
    return (
        history.selectExpr("*", f"explode(array({dates})) AS day")
        .selectExpr("*", "datediff(day, published_on) AS ago")
        .groupBy(*TERM_KEY, "day")
        .agg(
            expr("count_if(ago BETWEEN 0 AND 90) AS posts_quarter"),
            expr("count_if(ago BETWEEN 0 AND 364) AS posts_year"),
            expr("count_if(ago >= 0) AS posts_ever"),
            expr("min(ago) FILTER (WHERE ago >= 0) AS idle"),
            expr("max(ago) AS age"),
            expr(f"count_if(-ago BETWEEN 1 AND {period_days}) AS new_posts"),
        )
        .where("posts_ever > 0")
    )
