"""Allow or block URLs by rules, and by character models where no rule fits.

The URLs that rules allow or block teach two variable-order Markov models over the characters of host and path.  A character's
probability after a context of three characters is smoothed by that after two, one and none (Witten-Bell), so a model uses as
much context as it has seen.  A URL's score is the difference of its two log-likelihoods per character; it is allowed if
that lies above the threshold halfway between the median scores of allowed and blocked URLs.

All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.text import cut_lineage

ALLOW, BLOCK = "allow", "block"
# Characters of an n-gram: the context and the character after it.
GRAM = 4
# Share of a character in the model without context, before any was seen.
FLOOR = 1 / 256
_START, _END = "\x02", "\x03"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case (A-Z only) and path; both are empty for null and for URLs without ``://``."""
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, capitals, capitals.lower()), path


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null if none does.

    A rule is a verdict and a host with the start of a path, such as ``("block", "example.org/ads/")``; it also fits all
    subdomains.  Of rules of the same length the first in the list wins.
    """
    def fits(rule: str) -> Column:
        name, slash, start = rule.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)

    ordered = sorted(rules, key=lambda r: -len(r[1]))
    rule = F.coalesce(*(F.when(fits(r), r) for _, r in ordered), F.lit(None).cast("string"))
    verdict = F.coalesce(*(F.when(fits(r), v) for v, r in ordered), F.lit(None).cast("string"))
    return rule, verdict


def _grams(urls: DataFrame) -> DataFrame:
    """``urls`` with a row for each character: ``gram`` ends there."""
    padded = F.concat(F.lit(_START * (GRAM - 1)), F.col("chars"), F.lit(_END))
    places = F.sequence(F.lit(1), F.length("chars") + 1)
    return urls.withColumn("place", F.explode(places)).withColumn("gram", padded.substr(F.col("place"), F.lit(GRAM)))


def log_ratios(urls: DataFrame) -> DataFrame:
    """For each ``gram`` of ``urls`` (``chars``, ``verdict``) the log of its probability where allowed over that where blocked.

    URLs without a verdict teach nothing, but their n-grams are listed too.
    """
    counts = _grams(urls).groupBy("gram").agg(*(F.count(F.when(F.col("verdict") == v, 1)).alias(v) for v in (ALLOW, BLOCK)))
    tables = [counts]
    for _ in range(GRAM - 1):
        shorter = F.substring("gram", 2, GRAM)
        tables.append(tables[-1].groupBy(shorter.alias("gram")).agg(*(F.sum(v).alias(v) for v in (ALLOW, BLOCK))))
    lower = None
    for size, table in enumerate(reversed(tables), 1):
        table = table.withColumn("context", F.substring("gram", 1, size - 1))
        seen = table.groupBy("context").agg(*(f.alias(f"{v}_{k}") for v in (ALLOW, BLOCK) for k, f in (
            ("n", F.sum(v)), ("kinds", F.count(F.when(F.col(v) > 0, 1))))))
        table = table.join(seen, "context")
        if lower is not None:
            table = table.withColumn("suffix", F.substring("gram", 2, GRAM)).join(lower, "suffix")
        probabilities = []
        for v in (ALLOW, BLOCK):
            less = F.lit(FLOOR) if lower is None else F.col(f"{v}_lower")
            total = F.col(f"{v}_n") + F.col(f"{v}_kinds")
            probabilities.append(F.when(total > 0, (F.col(v) + F.col(f"{v}_kinds") * less) / total).otherwise(less))
        lower = table.select(F.col("gram").alias("suffix"), *(p.alias(f"{v}_lower") for p, v in zip(probabilities, (ALLOW, BLOCK), strict=True)))
    return lower.select(F.col("suffix").alias("gram"), F.log(F.col(f"{ALLOW}_lower") / F.col(f"{BLOCK}_lower")).alias("ratio"))


def judged(pages: DataFrame, rules: Sequence[tuple[str, str]], url: str = "url") -> DataFrame:
    """``pages`` as ``page`` with ``host``, ``path``, ``rule``, ``verdict`` and ``score``.

    Equal hosts and paths are judged once.  Without both allowed and blocked URLs to learn from, what no rule fits is
    allowed.  Null and malformed URLs have an empty host and path and are judged like any others.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    chars = F.concat("host", "path")
    urls = cut_lineage(rows.select("host", "path").distinct().select(
        "host", "path", chars.alias("chars"), rule.alias("rule"), verdict.alias("verdict")))
    scores = (_grams(urls).join(log_ratios(urls), "gram").groupBy("host", "path")
              .agg((F.sum("ratio") / F.count("ratio")).alias("score")))
    scored = cut_lineage(urls.join(scores, ["host", "path"]))
    medians = scored.agg(*(F.percentile_approx(F.when(F.col("verdict") == v, F.col("score")), 0.5, 10000).alias(v) for v in (ALLOW, BLOCK))).first()
    own = F.lit(ALLOW)
    if medians[ALLOW] is not None and medians[BLOCK] is not None:
        own = F.when(F.col("score") >= (medians[ALLOW] + medians[BLOCK]) / 2, ALLOW).otherwise(BLOCK)
    return rows.join(scored.select("host", "path", "rule", F.coalesce("verdict", own).alias("verdict"), "score"), ["host", "path"])
