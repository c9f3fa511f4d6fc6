"""Weight each listed item by its predicted probability of being crawled."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, expr

from waymark.defaults import AS_OF
from waymark.functions.times import sql_date_literal, utc_date
from waymark.models.fitting import RegressionSpec
from waymark.operators.entries import item_entries
from waymark.operators.joins import join_sites
from waymark.operators.requests import ADDRESS, addressed, with_address
from waymark.sources.content import read_content
from waymark.sources.export import read_table
from waymark.storage.scratch import materialize, resolve_output_folder

URL_PRIORITY_SPEC = RegressionSpec(
    family="binomial",
    outcome="crawled",
    prediction="weight",
    features={
        "log_days": "log1p(crawl_days)",
        "was_crawled": "crawl_days > 0",
        "site_share": "ln((site_crawled - sign(crawl_days) + 1) / (site_items + 5))",
        "log_site_items": "ln(site_items)",
        "log_idle": "log1p(greatest(idle, 0))",
        "undated": "idle IS NULL",
        "is_edited": "interval_days <> 0",
        "log_interval": "log1p(greatest(interval_days, 0))",
        "is_page": "section = 'page'",
        "is_post": "section = 'post'",
        "fixed_priority": "priority",
    },
)


def learn_url_priority(
    spark: SparkSession,
    source: str,
    as_of: date = AS_OF,
    output: str | None = None,
    first_day: date = date(2024, 6, 21),
    period_days: int = 10,
) -> DataFrame:
    """Predict each listed item's probability (`weight`) of a crawl on or after `first_day` (UTC).

    Training labels come from the `period_days` before `first_day` and crawl features from the
    period before that, so later requests do not leak into training. `crawled` is the observed
    label. The model and its metrics are saved under `output/url_priority`.
    """
    crawls = (
        addressed(read_table(spark, source, "crawl_requests"))
        .groupBy(ADDRESS)
        .agg(collect_set(utc_date("ts")).alias("crawled_on"))
    )
    items = materialize(
        with_address(item_entries(read_content(spark, source), as_of))
        .join(materialize(crawls, "crawls"), ADDRESS, "left")
        .selectExpr(
            "site_id",
            "entity_id AS post_id",
            "section",
            "priority",
            "interval_days",
            f"datediff({sql_date_literal(as_of)}, lastmod) AS idle",
            "coalesce(crawled_on, array()) AS crawled_on",
        ),
        "items",
    )
    train_items = items.withColumn(
        "crawled_on",
        expr(f"filter(crawled_on, d -> d < {sql_date_literal(first_day)})"),
    )
    scored = URL_PRIORITY_SPEC.learn(
        past=build_url_examples(
            train_items, first_day - timedelta(days=period_days), period_days
        ),
        present=build_url_examples(items, first_day, period_days),
        folder=f"{resolve_output_folder(spark, output)}/url_priority",
    )
    return scored.select("site_id", "post_id", "crawled", "weight")


def build_url_examples(
    items: DataFrame, first_day: date, period_days: int
) -> DataFrame:
    """Build item- and site-level crawl features from the `period_days` before `first_day`.

    The label is whether the item was crawled on or after `first_day`.
    """
    day = sql_date_literal(first_day)
    item_stats = items.selectExpr(
        "* EXCEPT (crawled_on)",
        f"size(filter(crawled_on, d -> d < {day} AND d >= {day} - {period_days})) AS crawl_days",
        f"exists(crawled_on, d -> d >= {day}) AS crawled",
    )
    site_stats = item_stats.groupBy("site_id").agg(
        expr("count(*) AS site_items"), expr("count_if(crawl_days > 0) AS site_crawled")
    )
    return join_sites(item_stats, site_stats, "post_id")
