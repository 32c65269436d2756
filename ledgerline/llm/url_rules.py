"""Allow or block web addresses by rules that are indexed by their rarest token.

A rule is a regular expression over ``host/path``, with the literal tokens that
any matching address holds. Each rule is filed under the one of its tokens that
fewest addresses have. An address then fetches the rules filed under its own
tokens, and only these few run their expressions. A token's checksum tells where
its rules lie, so a fetch takes as long for ten thousand rules as for ten.
Everything is built from Spark's own functions, without a shuffle of the addresses.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Callable
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[a-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """``tokens``: what every address that ``pattern`` matches has among its tokens."""

    name: str
    pattern: str
    verdict: str
    tokens: tuple[str, ...]
    listed: bool = False


def site_rule(verdict: str, host: str, path: str) -> Rule:
    """Fits a host and its subdomains where the path starts with ``path``; cut off the last token, which may go on."""
    pattern = rf"^([^/]*\.)?{re.escape(host)}{re.escape(path)}"
    tokens = re.findall(TOKEN, host) + re.findall(TOKEN + r"(?=[^A-Za-z0-9])", path)
    return Rule(host + path, pattern, verdict, tuple(tokens), True)


def word_rule(word: str) -> Rule:
    """Blocks addresses that hold a word between other signs."""
    return Rule(word, rf"(^|[^A-Za-z0-9])(?i:{re.escape(word)})([^A-Za-z0-9]|$)", "block", (word,))


#: Site rules in force; of several that fit, the longest counts.
SITE_RULES = (
    site_rule("allow", "org", "/"),
    site_rule("block", "example.org", "/es/"),
    site_rule("block", "example.org", "/en/1"),
    site_rule("allow", "com", "/fr/"),
    site_rule("block", "com", "/de/"),
)
#: Words of addresses that rarely lead to prose. They count where no site rule fits.
WORD_RULES = tuple(
    map(word_rule, ("ads", "adserver", "banner", "bet", "casino", "cart", "checkout", "login", "poker", "porn", "signup", "sex", "tracker", "viagra", "xxx"))
)


def lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER, LOWER)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def tokens_of(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(lower_ascii(address), F.lit(f"({TOKEN})"), 1))


def lookup(values: dict[str, list], kind: str) -> Callable[[Column], Column]:
    """A function that gives the values under a token, an array of ``kind``, which is empty for other tokens.

    There are as many buckets as tokens, and the token's checksum names its bucket.
    """
    buckets: list[list[dict]] = [[] for _ in range(max(1, len(values)))]
    for token, own in values.items():
        buckets[zlib.crc32(token.encode()) % len(buckets)].append({"token": token, "values": own})
    stored = F.from_json(F.lit(json.dumps(buckets)), f"array<array<struct<token:string,values:array<{kind}>>>>")

    def fetch(token: Column) -> Column:
        bucket = F.get(stored, (F.crc32(token) % len(buckets)).cast("int"))
        return F.flatten(F.transform(F.filter(bucket, lambda entry: entry["token"] == token), lambda entry: entry["values"]))

    return fetch


def rule_index(addresses: DataFrame, rules: tuple[Rule, ...]) -> dict[str, list[Rule]]:
    """File each rule under its rarest token among all addresses; what comes back holds a count per rule token at most."""
    wanted = lookup({t: [t] for rule in rules for t in rule.tokens}, "string")
    counts = addresses.select(F.explode(F.flatten(F.transform(tokens_of(F.col("address")), wanted))).alias("token")).groupBy("token").count().collect()
    seen = {row["token"]: row["count"] for row in counts}
    index: dict[str, list[Rule]] = {}
    for rule in rules:
        index.setdefault(min(rule.tokens, key=lambda t: (seen.get(t, 0), t)), []).append(rule)
    return index


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + WORD_RULES, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``page_id`` of each page.

    ``rule`` names the site rule that decided, else it is null; ``verdict`` is
    that rule's, else ``block`` if a word rule fits, else ``default``. A null url, or
    one without ``://``, has an empty host and path. Repeated rows each give a
    row, and other columns are left out.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.withColumn("address", F.concat("host", "path"))
    index = {token: [asdict(rule) for rule in filed] for token, filed in rule_index(judged, rules).items()}
    filed = lookup(index, "struct<name:string,pattern:string,verdict:string,listed:boolean>")
    fetched = F.flatten(F.transform(tokens_of(F.col("address")), filed))
    fitting = F.filter(fetched, lambda rule: F.rlike(F.col("address"), rule["pattern"]))
    longest = F.array_max(
        F.transform(
            fitting, lambda rule: F.struct(rule["listed"], F.length(rule["name"]).alias("size"), rule["name"].alias("name"), rule["verdict"].alias("verdict"))
        )
    )
    return judged.withColumn("best", longest).select(
        "page_id",
        "host",
        "path",
        F.when(F.col("best.listed"), F.col("best.name")).alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
