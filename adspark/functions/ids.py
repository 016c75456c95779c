"""Device IDs of an event: identification, the user key and the ID list."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adspark.functions.parse import text
from adspark.schema import DEVICE_ID_KINDS

UNKNOWN_USER = "未知"  # "unknown": the key of an event without any device ID
USER_KEY_PREFIX = "IM:"  # every ID kind gets this same prefix in the user key


def is_identified() -> Column:
    """True when at least one of the five device IDs is non-empty (a space counts)."""
    cond = None
    for name, _ in DEVICE_ID_KINDS:
        part = text(name) != ""
        cond = part if cond is None else (cond | part)
    return cond


def user_key() -> Column:
    """'IM:' + the first non-empty device ID in priority order, else '未知'."""
    first = F.coalesce(*[F.nullif(text(name), F.lit("")) for name, _ in DEVICE_ID_KINDS])
    return F.coalesce(F.concat(F.lit(USER_KEY_PREFIX), first), F.lit(UNKNOWN_USER))


def device_ids() -> Column:
    """Non-empty IDs in priority order, each prefixed by its kind (IM, MC, ID, OP, AD)."""
    parts = [F.when(text(name) != "", F.concat(F.lit(prefix), F.col(name))) for name, prefix in DEVICE_ID_KINDS]
    return F.array_compact(F.array(*parts))
