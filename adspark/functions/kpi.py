"""The two rule sets for the nine funnel and spend measures.

``WIN_FLAG`` is the rule set of the SQL reports: request stages are cumulative
(processnode >= n) and a win needs ``iswin``. ``BID_FLAG`` is the rule set of
the row-wise reports: request stages are the exact codes 1-3 and a win is a
billed bid with an order, ``iswin`` unread. Spend and cost are summed in
thousandths and divided by 1000 once, so sums of exact prices stay exact.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MEASURES = ("raw_requests", "valid_requests", "ad_requests", "bids", "wins", "impressions", "clicks", "spend", "cost")
COUNT_MEASURES = MEASURES[:7]
MONEY_MEASURES = MEASURES[7:]
# Order of the values in the text export of a report line.
LINE_ORDER = ("raw_requests", "valid_requests", "ad_requests", "bids", "wins", "spend", "cost", "impressions", "clicks")


@dataclass(frozen=True)
class KpiRules:
    name: str
    raw: Callable[[], Column]
    valid: Callable[[], Column]
    ad: Callable[[], Column]
    win: Callable[[], Column]
    paid: Callable[[], Column]  # rows whose winprice and adpayment are summed


def _c(name: str) -> Column:
    return F.col(name)


def billed() -> Column:
    return (_c("iseffective") == 1) & (_c("isbilling") == 1)


def is_request() -> Column:
    return _c("requestmode") == 1


WIN_FLAG = KpiRules(
    name="win_flag",
    raw=lambda: is_request() & (_c("processnode") >= 1),
    valid=lambda: is_request() & (_c("processnode") >= 2),
    ad=lambda: is_request() & (_c("processnode") >= 3),
    win=lambda: billed() & (_c("iswin") == 1) & (_c("adorderid") != 0),
    paid=lambda: billed() & (_c("iswin") == 1),
)

BID_FLAG = KpiRules(
    name="bid_flag",
    raw=lambda: is_request() & _c("processnode").isin(1, 2, 3),
    valid=lambda: is_request() & _c("processnode").isin(2, 3),
    ad=lambda: is_request() & (_c("processnode") == 3),
    win=lambda: billed() & (_c("isbid") == 1) & (_c("adorderid") != 0),
    paid=lambda: billed() & (_c("isbid") == 1) & (_c("adorderid") != 0),
)

RULES = {"win_flag": WIN_FLAG, "bid_flag": BID_FLAG}


def rules_for(rules: KpiRules | str) -> KpiRules:
    return RULES[rules] if isinstance(rules, str) else rules


def measure_conditions(rules: KpiRules | str) -> dict[str, Column]:
    """The row condition each count measure counts."""
    r = rules_for(rules)
    return {
        "raw_requests": r.raw(),
        "valid_requests": r.valid(),
        "ad_requests": r.ad(),
        "bids": billed() & (_c("isbid") == 1),
        "wins": r.win(),
        "impressions": (_c("requestmode") == 2) & (_c("iseffective") == 1),
        "clicks": (_c("requestmode") == 3) & (_c("iseffective") == 1),
    }


#: Sums of values below this are kept as decimals, which add up exactly in any order.
EXACT_BELOW = 1e18


def exact_part(value: Column) -> Column:
    """Sum of the values in decimals of nine places; leaves out those that are too large for them."""
    return F.coalesce(F.sum(F.when(F.abs(value) < EXACT_BELOW, value.cast("decimal(28,9)"))), F.lit(0).cast("decimal(38,9)"))


def vast_part(value: Column) -> Column:
    """Sum of the values that ``exact_part`` leaves out."""
    return F.coalesce(F.sum(F.when(F.abs(value) >= EXACT_BELOW, value)), F.lit(0.0))


def exact_sum(value: str | Column) -> Column:
    """A sum of doubles that doesn't depend on the order of the rows; 0 without rows."""
    value = F.col(value) if isinstance(value, str) else value
    return exact_part(value).cast("double") + vast_part(value)


def money(value: str, cond: Column) -> Column:
    """sum(value where cond) / 1000, and 0 when no row qualifies."""
    return exact_sum(F.when(cond, F.col(value))) / 1000.0


def kpi_aggregates(rules: KpiRules | str = WIN_FLAG) -> list[Column]:
    """Nine aggregate expressions named as ``MEASURES``."""
    r = rules_for(rules)
    counts = [F.count_if(cond).alias(name) for name, cond in measure_conditions(r).items()]
    return counts + [money("winprice", r.paid()).alias("spend"), money("adpayment", r.paid()).alias("cost")]


def kpi_parts(rules: KpiRules | str = WIN_FLAG) -> list[Column]:
    """The measures of a part of the log, in a form that ``kpi_totals`` adds up with other parts."""
    r = rules_for(rules)
    parts = [F.count_if(cond).alias(name) for name, cond in measure_conditions(r).items()]
    for name, column in zip(MONEY_MEASURES, ("winprice", "adpayment"), strict=True):
        value = F.when(r.paid(), F.col(column))
        parts += [exact_part(value).alias(f"{name}_exact"), vast_part(value).alias(f"{name}_vast")]
    return parts


def kpi_totals() -> list[Column]:
    """Nine aggregate expressions over rows of ``kpi_parts``; money is divided by 1000 once, after the last sum."""
    total = lambda name: (F.sum(f"{name}_exact").cast("double") + F.sum(f"{name}_vast")) / 1000.0
    return [F.sum(c).alias(c) for c in COUNT_MEASURES] + [total(c).alias(c) for c in MONEY_MEASURES]
