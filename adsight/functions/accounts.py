"""Ad account ids: normalisation and the per-account console link."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_account_id(account: Column) -> Column:
    """The text between the first and second ``_`` when the id has one, else the id unchanged.

    ``act_123`` gives ``123``, ``act_1_2`` gives ``1``, ``act_`` and ``a__b`` give the empty
    string, ``_9`` gives ``9``; ``123`` and NULL pass through.
    """
    return F.when(account.contains("_"), F.split_part(account, F.lit("_"), F.lit(2))).otherwise(account)


def account_link(account: Column, manager: Column, base: str, suffix: str) -> Column:
    """``base?act=<account>&business_id=<manager><suffix>``; a missing manager reads ``None``.

    ``base`` and ``suffix`` are inserted verbatim: they are already URL-encoded.
    """
    return F.concat(
        F.lit(base + "?act="),
        F.coalesce(account, F.lit("None")),
        F.lit("&business_id="),
        F.coalesce(manager, F.lit("None")),
        F.lit(suffix),
    )
