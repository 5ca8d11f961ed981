"""Routing events to per-product topics.

One scan feeds every route: a single ``topic`` column is computed with one
``CASE`` over the product, and a sink partitions its output on that column.
Products that match no route get a null topic and are dropped by
:func:`route`; :func:`unrouted` keeps exactly those for reporting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefeed.functions.text import equals_ignore_case, matching_word
from changefeed.schemas import CLIENT_TOPIC_PREFIX, ROUTED_PRODUCTS


def product_topic(product: Column, products: Sequence[str] = ROUTED_PRODUCTS,
                  prefix: str = CLIENT_TOPIC_PREFIX) -> Column:
    """Topic of a product: ``prefix`` plus the product word it equals
    ignoring case, letter by letter, without trimming; null when none."""
    word = matching_word(product, products)
    return F.when(word.isNotNull(), F.concat(F.lit(prefix), word))


def route(df: DataFrame, product_col: str = "product", out: str = "topic", keep_unrouted: bool = False) -> DataFrame:
    """Keep events whose product has a topic, with that topic in ``out``. With
    ``keep_unrouted`` the others stay too, with a null topic."""
    routed = df.withColumn(out, product_topic(F.col(product_col)))
    return routed if keep_unrouted else routed.where(F.col(out).isNotNull())


def unrouted(df: DataFrame, product_col: str = "product") -> DataFrame:
    """Events whose product matches no topic (the ones routing drops)."""
    return df.where(product_topic(F.col(product_col)).isNull())


def filter_ignore_case(df: DataFrame, column: str, word: str) -> DataFrame:
    """Rows whose ``column`` equals ``word`` ignoring case, letter by letter
    (no trimming)."""
    return df.where(equals_ignore_case(F.col(column), word))
