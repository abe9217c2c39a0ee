"""Judging URLs by host and path rules and by a list of blocked pages.

Both lists are kept as keys in one table.  A blocked Bloom filter of the keys, of
fixed size, travels with the plan: each key sets four bits in one 64-bit block.
URLs whose keys all miss are settled at once; only possible hits go on to an
exact join, which removes the false ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.text import let, lower_ascii

# Words that name what a host is for, by topic.  A host is unwanted if one of them is a whole
# part of its name, between dots and hyphens; top-level domains such as ``.casino`` count too.
UNWANTED_HOST_WORDS = {
    "betting": ["baccarat", "bet", "bet365", "bets", "betting", "bingo", "blackjack", "bookmaker", "bookmakers", "casino", "casinos",
                "freebets", "gambling", "jackpot", "onlinecasino", "poker", "roulette", "slots", "sportsbook", "wager"],
    "pharmacy": ["cialis", "levitra", "meds", "pharmacy", "pill", "pills", "steroids", "tramadol", "valium",
                 "viagra", "xanax"],
    "adult": ["adult", "adults", "camgirls", "erotic", "erotica", "escort", "escorts", "fetish", "hentai", "milf", "nsfw", "nude",
              "nudes", "porn", "porno", "sex", "sexcam", "sexy", "webcams", "xxx"],
    "malware": ["botnet", "cracked", "cracks", "keygen", "keygens", "malware", "phish", "phishing", "ransomware",
                "spyware", "trojan", "warez"],
    "advertising": ["adclick", "ads", "adserver", "adservice", "advert", "adverts", "clickbait", "doubleclick",
                    "popunder", "popups"],
    "spam and fraud": ["counterfeit", "linkfarm", "payday", "ponzi", "scam", "scams", "spam", "spammer"],
}

FILTER_BLOCKS = 1 << 15  # 256 kB; about 200,000 keys keep false hits under one in a hundred


def url_host(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z lower-cased."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def on_unwanted_host(url: Column) -> Column:
    """Whether a whole part of the URL's host name is one of ``UNWANTED_HOST_WORDS``."""
    name = F.regexp_replace(url_host(url), r"^.*@|:\d*$", "")
    return F.arrays_overlap(F.split(name, r"[.\-_]"), F.array(*(F.lit(w) for words in UNWANTED_HOST_WORDS.values() for w in words)))


def url_path(url: Column) -> Column:
    """What follows the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_page(host: Column, path: Column) -> Column:
    """One spelling for a page: no ``www.`` or ``m.`` host, no ``.html`` or final slash."""
    return F.concat(F.regexp_replace(host, r"^(www|m)\.", ""), F.regexp_replace(path, r"(\.html?|/+)$", ""))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).cast("int")


def _bits(key: Column) -> Column:
    draws = F.xxhash64(F.lit("bits"), key)
    places = [F.shiftrightunsigned(draws, 6 * n).bitwiseAND(F.lit(63)).cast("int") for n in range(4)]
    bits = [F.call_function("shiftleft", F.lit(1).cast("long"), place) for place in places]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(keys: DataFrame) -> DataFrame:
    """One row with ``blocks``: the filter of column ``key`` as an array of fixed length."""
    filled = keys.groupBy(_block(F.col("key")).alias("block")).agg(F.bit_or(_bits(F.col("key"))).alias("bits"))
    empty = keys.sparkSession.range(FILTER_BLOCKS).select(F.col("id").cast("int").alias("block"), F.lit(0).cast("long").alias("bits"))
    merged = filled.union(empty).groupBy("block").agg(F.bit_or("bits").alias("bits"))
    return merged.agg(F.transform(F.array_sort(F.collect_list(F.struct("block", "bits"))), lambda b: b["bits"]).alias("blocks"))


def judge_urls(pages: DataFrame, rules: DataFrame, blocked: DataFrame, url: str = "url", page_id: str = "page_id") -> DataFrame:
    """The verdict on each page's URL, with the rule behind it.

    ``rules`` has ``host``, ``path`` and ``verdict``: a rule fits its host and
    all subdomains when the URL's path starts with the rule's, and the longest
    rule wins.  A URL that no rule fits is blocked if its page is listed in
    ``blocked`` (column ``url``), however it is spelled there, and allowed
    otherwise.  Returns ``page_id``, ``host``, ``path``, ``rule`` (host and path;
    null without one), ``verdict`` and ``listed``, one row per row of ``pages``.
    URLs that are null or have no ``://`` have an empty host and path and are
    allowed.
    """
    rule_keys = rules.select(
        F.concat_ws("", F.lit("rule "), "host", "path").alias("key"), F.concat("host", "path").alias("rule"), "verdict")
    listed_keys = blocked.select(
        F.concat(F.lit("page "), canonical_page(url_host(F.col("url")), url_path(F.col("url")))).alias("key"),
        F.lit(None).cast("string").alias("rule"), F.lit("block").alias("verdict")).distinct()
    keys = rule_keys.union(listed_keys)
    lengths = rules.agg(F.array_sort(F.collect_set(F.length("path"))).alias("lengths"))  # at most one per possible length

    parsed = pages.select(
        F.col(page_id).alias("page_id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"),
        bloom_filter(keys).scalar().alias("blocks"), lengths.scalar().alias("lengths"))
    labels = F.split("host", r"\.")
    hosts = let(labels, lambda parts: F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, n, F.size(parts)), ".")))
    starts = F.transform(F.filter("lengths", lambda n: n <= F.length("path")), lambda n: F.substr("path", F.lit(1), n))
    rule_candidates = F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda s: F.concat(F.lit("rule "), h, s))))
    page = F.concat(F.lit("page "), canonical_page(F.col("host"), F.col("path")))
    candidates = parsed.withColumn("candidates", F.when(F.col("host") != "", F.array_append(rule_candidates, page))
                                   .otherwise(F.array().cast("array<string>")))
    possible = candidates.withColumn("hits", F.filter(
        "candidates", lambda k: F.col("blocks")[_block(k)].bitwiseAND(_bits(k)) == _bits(k))).select("page_id", "host", "path", "hits")

    opened = possible.where(F.size("hits") > 0)
    judged = (
        opened.select(F.col("host").alias("_host"), F.col("path").alias("_path"), F.explode("hits").alias("key"))
        .join(keys, "key").groupBy("_host", "_path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("best"),
             F.bool_or(F.col("rule").isNull()).alias("listed")))
    looked_up = opened.join(judged, (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")), "left")
    return looked_up.select(
        "page_id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.when(F.col("listed"), "block"), F.lit("allow")).alias("verdict"),
        F.coalesce("listed", F.lit(False)).alias("listed"),
    ).union(possible.where(F.size("hits") == 0).select(
        "page_id", "host", "path", F.lit(None).cast("string"), F.lit("allow"), F.lit(False)))
