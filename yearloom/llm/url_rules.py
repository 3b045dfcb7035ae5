"""Filter URLs with host and path allow/block rules, matched by an equi-join on hash prefixes.

Each URL is expanded into lookup expressions: every host suffix combined with every path prefix.
These are joined to the rules on the first four bytes of their SHA-256 digest. The full digest then
confirms each match, and the longest matching rule applies. Expansion is limited to the depth of
the rules, so a malicious URL with thousands of labels or path segments costs no more than any other.

The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The
path runs from there to ``?`` or ``#``. Nothing else is normalized. A null URL, or one without
``://``, has an empty host and path and matches no rule. Every input row produces an output row,
including duplicates and rows with null IDs. Empty input produces an empty result. Other columns
are never read.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yearloom.functions.once import add_columns_once
from yearloom.llm import tables
from yearloom.operators.skew import repeat_rows
from yearloom.session import get_shuffle_partitions

ALLOW, BLOCK = "allow", "block"
RULES_SCHEMA = "action string, host string, path string"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Apply rules to ``pages`` (``page_id, url``); return ``page_id, url, host, path, rule, verdict``.

    A rule (:data:`RULES_SCHEMA`) matches its host and all subdomains when the URL path starts with
    the rule's path; a null path is treated as empty. Ties between equally long rules go to the
    longer host, then to the block rule. Rules with no host, an unknown action or a relative path
    are ignored. If no rule matches, ``rule`` is null and the verdict is ``default``. The rules
    table can be of any size.
    """
    if default not in (ALLOW, BLOCK) or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            "the default must be allow or block, and the prefix 1 to 7 bytes"
        )

    def hash_prefix(digest_col: str) -> Column:
        return F.conv(F.left(digest_col, F.lit(2 * prefix_bytes)), 16, 10).cast(
            "bigint"
        )

    rules = _normalize_rules(rules)
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule), F.length("host"), "action", rule.alias("rule")
    )
    rule_lookup = rules.select(
        F.sha2(rule, 256).alias("rule_digest"), precedence.alias("precedence")
    )
    prefix_rules = F.collect_list(F.struct("rule_digest", "precedence")).alias("rules")
    rule_lookup = rule_lookup.groupBy(hash_prefix("rule_digest").alias("prefix")).agg(
        prefix_rules
    )

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed = add_columns_once(
        pages.select("page_id", "url"),
        host=_ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
        path=F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
    )
    digests = F.transform(
        _url_lookup_expressions(rules), lambda expression: F.sha2(expression, 256)
    )
    expanded = parsed.select("*", F.posexplode_outer(digests).alias("place", "digest"))
    expanded = expanded.withColumn("prefix", hash_prefix("digest"))

    candidates = tables.skew_safe_left_join(
        expanded, rule_lookup, ["prefix"], ["page_id", "url"]
    )
    matching_rules = F.filter(
        "rules", lambda candidate: candidate.rule_digest == F.col("digest")
    )
    best_matches = candidates.groupBy(*parsed.columns).agg(
        F.max(F.array_max(matching_rules["precedence"])).alias("winner"),
        F.count_if(F.zeroifnull("place") == 0).alias("copies"),
    )
    verdict = F.coalesce("winner.action", F.lit(default)).alias("verdict")
    results = best_matches.select(*parsed.columns, "winner.rule", verdict, "copies")
    num_partitions = get_shuffle_partitions(pages.sparkSession)
    duplicates = repeat_rows(
        results.filter(F.col("copies") > 1), "copies", num_partitions
    )
    return results.filter(F.col("copies") == 1).drop("copies").union(duplicates)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    host = F.col("host")
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("action").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
    )
    valid_rules = rules.filter(is_valid).select("action", _ascii_lower(host), path)
    return valid_rules.toDF("action", "host", "path").distinct()


def _url_lookup_expressions(rules: DataFrame) -> Column:
    """Build a URL's host-suffix and path-prefix combinations, limited to those a rule could match."""
    path_length = F.length("path")
    is_directory = F.col("path").endswith("/")
    max_labels, directory_lengths, other_lengths = rules.agg(
        F.max(_host_label_count()),
        F.collect_set(F.when(is_directory, path_length)),
        F.collect_set(F.when(~is_directory, path_length)),
    ).first()

    def path_prefixes(lengths: list[int]) -> Column:
        valid_lengths = F.filter(
            F.lit(sorted(lengths)).cast("array<int>"),
            lambda length: length <= path_length,
        )
        return F.transform(valid_lengths, lambda length: F.left("path", length))

    directories = F.filter(
        path_prefixes(directory_lengths), lambda prefix: prefix.endswith("/")
    )
    paths = F.concat(directories, path_prefixes(other_lengths))
    depths = F.sequence(F.lit(1), F.least(_host_label_count(), F.lit(max_labels or 1)))
    host_suffixes = F.transform(
        depths,
        lambda depth: F.call_function(
            "substring_index", F.col("host"), F.lit("."), -depth
        ),
    )
    return F.flatten(
        F.transform(
            host_suffixes,
            lambda host: F.transform(paths, lambda path: F.concat(host, path)),
        )
    )


def _host_label_count() -> Column:
    return F.length("host") - F.length(F.replace("host", F.lit("."))) + 1
