"""URL allow and block rules, looked up by their rarest literal token.

A rule is a host with its subdomains and a path prefix (``example.com/en/``),
or a pattern: a regular expression with the literal tokens that any match must
contain.  Each rule stands in the index under the one of its tokens that is
rarest in the URLs at hand, so a URL's own tokens fetch the few rules that can
fit, and only those run their regular expression.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from tallyspark.llm.scratch import written

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Pattern(NamedTuple):
    """A regular expression over host + path; every match contains all ``tokens``."""

    regex: str
    tokens: tuple[str, ...]
    verdict: str = "block"


# Words that stand alone, or between dots and hyphens, in hosts of gambling, adult, pill, piracy and advertising sites.
SPAM_WORDS = ("ads", "adserver", "adservice", "bets", "betting", "bingo", "casino", "casinos", "cialis", "doubleclick", "escorts", "gambling",
              "hentai", "jackpot", "keygen", "levitra", "payday", "pills", "poker", "popunder", "porn", "porno", "roulette", "slots",
              "sportsbook", "viagra", "warez", "xxx")
# Words that also name harmless sites, with what has to follow them.
SPAM_PAIRS = (("adult", "x|cam|cams|chat|dating|video|videos"), ("free", "followers|robux|spins"), ("spam", "blast|bot|farm|links"))


def _in_host(words: str) -> str:
    return rf"^([^/]*[.-])?{words}([.:/-]|$)"


SPAM_PATTERNS = (*[Pattern(_in_host(w), (w,)) for w in SPAM_WORDS],
                 *[Pattern(_in_host(f"{w}-({then})"), (w,)) for w, then in SPAM_PAIRS])


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty for null or without ``://``."""
    scheme_end = F.instr(url, "://")
    rest = F.when(scheme_end > 0, F.substring(url, scheme_end + 3, F.length(url)))
    host = F.coalesce(F.regexp_extract(rest, r"(?s)^([^/?#]*)", 1), F.lit(""))
    path = F.coalesce(F.regexp_extract(rest, r"(?s)^[^/?#]*([^?#]*)", 1), F.lit(""))
    return F.translate(host, UPPER, LOWER), path


def _tokens(text: Column) -> Column:
    """Distinct runs of letters and digits; of others, each character may belong to a token."""
    return F.array_distinct(F.filter(F.split(text, r"[\x00-/:-@\[-`{-\x7f]+"), lambda t: t != ""))


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], patterns: Sequence[Pattern] = SPAM_PATTERNS,
                default: str = "allow", id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per input row: page_id, host, path, rule, verdict, pattern.

    ``rules`` are (verdict, host/path-prefix).  The longest fitting rule
    decides; without one the first fitting pattern does, else ``default``.
    Null or malformed URLs have empty host and path and get ``default``.  An
    empty table gives an empty result; other columns are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    urls = written(pages.select(F.col(id_col).alias("page_id"), F.col(url_col).cast("string").alias("url"))
                   .select(F.monotonically_increasing_id().alias("row_id"), "page_id", host.alias("host"), path.alias("path"))
                   .withColumn("tokens", _tokens(F.concat("host", F.translate("path", UPPER, LOWER)))), "urls")
    # Rules and patterns come as Python lists, so their tables are small and go to every task: no common token is shuffled.
    rows = []
    for verdict, rule in rules:
        site, slash, prefix = rule.partition("/")
        end = rf"\Q/{prefix}\E" if slash else "(/|$)"
        regex = rf"(?s)^([^/]*[.])?\Q{site.lower()}\E{end}"
        # A prefix may end inside a token of the URL; only what a separator closes is sure to be one.
        closed = prefix if prefix.endswith("/") else prefix.rpartition("/")[0]
        rows.append((rule, None, verdict, regex, f"{site}/{closed}".lower(), len(rule), 0))
    for place, p in enumerate(patterns):
        rows.append((None, p.regex, p.verdict, p.regex, " ".join(p.tokens), 0, -place))
    known = spark.createDataFrame(
        [(i, *row) for i, row in enumerate(rows)],
        "rule_id int, rule string, pattern string, verdict string, regex string, words string, length int, place int")
    candidates = known.select("rule_id", F.explode(_tokens(F.col("words"))).alias("token"))
    in_urls = (urls.select(F.explode("tokens").alias("token"))
               .join(F.broadcast(candidates), "token", "left_semi")
               .groupBy("token").agg(F.count("*").alias("urls")))
    rarest = (candidates.join(in_urls, "token", "left").groupBy("rule_id")
              .agg(F.min(F.struct(F.coalesce("urls", F.lit(0)), "token"))["token"].alias("token")))
    index = written(known.join(rarest, "rule_id").drop("words", "rule_id"), "rules")
    fitting = (urls.select("row_id", F.concat("host", "path").alias("address"), F.explode("tokens").alias("token"))
               .join(F.broadcast(index), "token").where(F.expr("address rlike regex")))
    best = fitting.groupBy("row_id").agg(F.max(F.struct("length", "place", "rule", "pattern", "verdict")).alias("best"))
    return (urls.join(best, "row_id", "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict"), F.col("best.pattern").alias("pattern")))
