"""URL allowlists and blocklists of any size, using only DataFrame operations.

With its labels reversed, a host is a prefix of all its subdomains. One range join finds the listed domains that cover a
URL's host, and a second finds the matching paths under each. A URL is never compared with a rule it does not match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricroll.cluster import checkpoint_df
from metricroll.llm.columns import ascii_lower
from metricroll.llm.prefix_join import join_prefixes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches its host and all subdomains if its path is
    a prefix of the URL's. Host matching ignores ASCII case; path matching is case-sensitive. The rule with the longest
    combined host and path takes precedence, with ties going to the longer host and then to ``block``. If no rule
    matches, ``rule`` is null and ``default`` applies.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, so it includes any port. A URL that is null or has
    no ``://`` gets an empty host and path. Each input row yields one output row, including duplicates. A rule without a
    host or verdict is ignored, and one without a path covers the whole host.
    """
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    pages = pages.drop("rule", "verdict").withColumns(
        {"host": ascii_lower(host), "path": path}
    )
    rules = rules.filter((F.col("host") != "") & F.col("verdict").isNotNull())
    rules = rules.withColumn("domain", _reversed_host(ascii_lower(F.col("host"))))

    # "?" cannot appear in a host, so it is a safe delimiter between host and path.
    domain_prefixes = rules.select(
        F.col("domain").alias("prefix"), F.lit(True).alias("value")
    )
    path_prefixes = rules.select(
        F.concat_ws("", "domain", F.lit("?"), "path").alias("prefix"),
        F.col("verdict").alias("value"),
    )
    domain_matches = join_prefixes(
        pages.select("host", "path").distinct(),
        _reversed_host(F.col("host")),
        domain_prefixes,
    )
    domain_matches = domain_matches.select(
        "host", "path", F.explode("stack.prefix").alias("domain")
    )
    path_matches = join_prefixes(
        domain_matches, F.concat("domain", F.lit("?"), "path"), path_prefixes
    )

    longest_match = F.element_at("stack", -1)
    host_length = F.length("domain") - 1
    rule = F.concat(
        F.right(F.col("host"), host_length),
        F.substr(longest_match["prefix"], host_length + 3),
    )
    precedence = F.struct(
        F.length(rule),
        host_length,
        longest_match["value"].alias("verdict"),
        rule.alias("rule"),
    )
    verdicts = path_matches.groupBy("host", "path").agg(F.max(precedence).alias("best"))
    # Checkpoint so that AQE can split join partitions skewed by a very common URL.
    verdicts = checkpoint_df(
        verdicts.select("host", "path", "best.rule", "best.verdict")
    )
    return pages.join(verdicts, ["host", "path"], "left").withColumn(
        "verdict", F.coalesce("verdict", F.lit(default))
    )


def _reversed_host(host: Column) -> Column:
    """Convert ``example.org`` to ``org.example.``. The trailing dot prevents a prefix match on ``myexample.org``."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))
