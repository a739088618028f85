"""URL filtering by host and path rules, and by a long list of pages behind a blocked Bloom filter.

The list can be far larger than memory. Its canonical URLs are hashed into a
blocked Bloom filter: a table of 256-bit blocks, each a row of four 64-bit
words, built with ``bit_or`` per block. A URL touches one block only, so a
lookup is one broadcast hash join on the block's number. Nearly all unlisted
URLs end there. The possible hits go on to an exact join with the list, which
removes the false positives.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.llm.urls import canonical_url, url_host, url_path

_BLOCK_BITS = 256
_WORDS = 4
_BITS_PER_URL = 16
#: Most blocks of a filter: 40 MB with their numbers, so it can always be
#: broadcast. A longer list gives more false positives, which cost only time.
_MOST_BLOCKS = 1 << 20


def _masks(key: Column) -> list[Column]:
    """The bits of a URL in the words of its block, two in each."""
    bits = F.xxhash64(F.lit("bits"), key)
    one = F.lit(1).cast("long")

    def bit(n: int) -> Column:
        place = F.shiftrightunsigned(bits, 6 * n).bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("shiftleft", one, place)

    return [bit(2 * w).bitwiseOR(bit(2 * w + 1)) for w in range(_WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(blocks - 1))


def bloom_blocks(listed: DataFrame, blocks: int) -> DataFrame:
    """(block, word0..word3): the filter of the column ``canonical``; blocks without a URL have no row."""
    masks = [m.alias(f"word{w}") for w, m in enumerate(_masks(F.col("canonical")))]
    return (
        listed.select(_block(F.col("canonical"), blocks).alias("block"), *masks)
        .groupBy("block")
        .agg(*[F.bit_or(f"word{w}").alias(f"word{w}") for w in range(_WORDS)])
    )


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """(length, rule, verdict) of the longest of ``rules`` that fits, else null.

    A rule is a verdict and a text such as ``example.org/news/``. It fits its
    host and all subdomains if the path starts with its own.
    """
    found = []
    for verdict, rule in rules:
        at = rule.index("/")
        fits = ((host == rule[:at]) | host.endswith("." + rule[:at])) & path.startswith(rule[at:])
        found.append(
            F.when(fits, F.struct(F.lit(len(rule)).alias("length"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")))
        )
    return F.array_max(F.array(*found, F.lit(None).cast("struct<length:int,rule:string,verdict:string>")))


def judge_urls(pages: DataFrame, listed: DataFrame, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url).

    The longest fitting rule decides; without one, a URL whose canonical form
    is among those of ``listed`` (url) gets ``block`` and any other ``allow``.
    Null URLs and texts that are none have an empty host and path and are
    allowed. Repeated rows are returned as often as they occur; null and
    repeated list entries change nothing.
    """
    entries = listed.select(canonical_url(F.col("url")).alias("canonical")).filter("canonical is not null")
    needed = max(1, entries.count() * _BITS_PER_URL // _BLOCK_BITS)
    blocks = min(_MOST_BLOCKS, 1 << ceil(log2(needed)))
    filled = F.broadcast(bloom_blocks(entries, blocks))

    judged = pages.select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        canonical_url(F.col("url")).alias("canonical"),
    ).withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    open_ = F.when(F.col("match").isNull(), F.col("canonical"))
    possible = F.lit(True)
    for w, mask in enumerate(_masks(F.col("canonical"))):
        possible = possible & (F.col(f"word{w}").bitwiseAND(mask) == mask)
    probed = judged.withColumn("block", _block(open_, blocks)).join(filled, "block", "left").withColumn(
        "possible", F.coalesce(possible & open_.isNotNull(), F.lit(False))
    )
    hits = probed.filter("possible").join(
        entries.distinct().withColumn("listed", F.lit(True)), "canonical", "left"
    )
    rest = probed.filter("not possible").withColumn("listed", F.lit(None).cast("boolean"))
    by_list = F.when(F.col("listed"), "block").otherwise("allow")
    return hits.unionByName(rest).select(
        "page_id", "host", "path", F.col("match.rule").alias("rule"), F.coalesce("match.verdict", by_list).alias("verdict")
    )
