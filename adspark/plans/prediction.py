"""Prediction jobs: models that learn from earlier days of the log."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from adspark.operators import bidding, clicks
from adspark.plans.tagging import DEFAULT_DAY
from adspark.session import new_output_dir
from adspark.sources import store
from adspark.sources.tables import read_log_table


def predict_ad_clicks(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, model_path: str | None = None) -> DataFrame:
    """Learns from the sessions before ``day`` which ones end in a click, saves the model, and scores the day's sessions."""
    path = model_path or new_output_dir(spark, "click_model")
    sessions = store.materialize(spark, clicks.ad_sessions(read_log_table(spark, data_dir, spread=True), day), "ad_sessions")
    clicks.fit_click_model(sessions.where("not scored")).write().save(path)
    return clicks.click_probabilities(PipelineModel.load(path), sessions.where("scored"))


# The rising curve at a price is the largest, over all ranges' starts up to it, of the smallest mean over their ends from it.
WIN_PROBABILITY_BY_BID_PRICE_SQL = """
with prices as (
    select adplatformproviderid, bidprice, count(*) as bids, count(*) filter (iswin = 1 and adorderid <> 0) as wins
    from ad_events
    where iseffective = 1 and isbilling = 1 and isbid = 1 and bidprice > 0 and isfinite(bidprice)
    group by 1, 2),
sums as (
    select *, sum(bids) over upto as all_bids, sum(wins) over upto as all_wins
    from prices window upto as (partition by adplatformproviderid order by bidprice)),
ranges as (
    select a.adplatformproviderid, a.bidprice as low, b.bidprice as high,
           (b.all_wins - a.all_wins + a.wins)::double / (b.all_bids - a.all_bids + a.bids)::double as mean
    from sums a join sums b on a.adplatformproviderid = b.adplatformproviderid and a.bidprice <= b.bidprice),
least_means as (
    select adplatformproviderid, high as bidprice,
           min(mean) over (partition by adplatformproviderid, low order by high desc) as least_mean
    from ranges)
select adplatformproviderid, bidprice, any_value(bids) as bids, any_value(wins) as wins, max(least_mean) as win_probability
from prices join least_means using (adplatformproviderid, bidprice) group by 1, 2"""


def win_probability_by_bid_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely a bid is to win at each price, for every ad channel; never falls as the price rises."""
    return bidding.win_probabilities(spark, bidding.bids_by_price(read_log_table(spark, data_dir)))
