"""Allow or block URLs by host and path rules, without joining the corpus to the rules.

A URL's candidate keys pair each suffix of its host with each prefix of its path. The candidates of
the whole corpus form the universe of a Bloom filter cascade that encodes the rules. The cascade
then classifies every URL exactly, in a scan with no shuffle or Python UDF.

Every task holds the entire cascade, so its size must stay bounded as the rule list grows. A long
list is therefore hash-partitioned, with one cascade per partition. The cascades are applied in
sequence, keeping each URL's best match so far.
"""

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.bloom_cascade import BloomCascade
from reeltally.sources.scratch import materialize_iteration

VERDICTS = ("allow", "block")
# A cascade with this many rules takes about 5 MB for a universe of a trillion keys.
RULES_PER_CASCADE = 1_000_000

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Classify each page's ``url`` using rules with ``host``, ``path`` and ``verdict`` columns.

    The host extends from the first '://' to '/', '?' or '#', with A-Z lowercased; the path follows,
    up to '?' or '#'. Both are empty if the URL is null or has no '://'. A rule matches its host and
    all subdomains if its path is a prefix of the URL's. The longest match wins; ties go to the
    longer host, then to 'block'.

    Returns one row per input row, including duplicates: ``page_id``, ``host``, ``path``, the
    matched ``rule`` (host and path concatenated) and its ``verdict``. If no rule matches, the last
    two are null and ``default``. A null rule path is treated as empty. Rules with no host, or with
    a verdict other than 'allow' or 'block', are ignored. Other columns are not read.

    ``rules_per_cascade`` does not affect the result, but each additional partition of the rules
    materializes the rows again.
    """
    classified = _apply_rules(
        pages.select("page_id", "url"), rules, default, rules_per_cascade
    )
    return classified.select("row.page_id", "host", "path", "rule", "verdict")


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_cascade: int = RULES_PER_CASCADE,
) -> DataFrame:
    """Return the rows that ``classify_urls`` allows, preserving all columns."""
    classified = _apply_rules(pages, rules, default, rules_per_cascade)
    return classified.filter(F.col("verdict") == "allow").select("row.*")


def _apply_rules(
    pages: DataFrame, rules: DataFrame, default: str, rules_per_cascade: int
) -> DataFrame:
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}, not {default!r}")
    rules = rules.select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter((F.col("host") != "") & F.col("verdict").isin(*VERDICTS))
    urls = pages.select(
        F.struct("*").alias("row"),
        _ascii_lower(_url_part(1)).alias("host"),
        _url_part(2).alias("path"),
    )
    n_urls = urls.count()
    n_partitions = max(1, math.ceil(rules.count() / rules_per_cascade))
    partition = F.pmod(F.xxhash64("host", "path"), F.lit(n_partitions))

    classified = urls.withColumn(
        "winner", _best_matching_rule(urls, n_urls, rules.filter(partition == 0))
    )
    for partition_id in range(1, n_partitions):
        urls = materialize_iteration(urls, classified)
        candidate = _best_matching_rule(
            urls, n_urls, rules.filter(partition == partition_id)
        )
        classified = urls.withColumn("winner", F.greatest("winner", candidate))
    return classified.withColumns(
        {
            "rule": F.concat("winner.host", "winner.path"),
            "verdict": F.coalesce("winner.verdict", F.lit(default)),
        }
    )


def _best_matching_rule(urls: DataFrame, n_urls: int, rules: DataFrame) -> Column:
    """Return the key of each URL's highest-precedence matching rule, or null if none matches."""
    # Only host suffixes and path prefixes with the same lengths as some rule can match.
    shapes = rules.select(
        F.size(F.split("host", r"\.")), F.length("path"), "verdict"
    ).distinct()
    shapes = shapes.toDF("n_labels", "n_characters", "verdict")
    agg_exprs = F.to_json(F.sort_array(F.collect_list(F.struct("*")))), F.count("*")
    shapes_json, n_shapes = shapes.agg(*agg_exprs).first()
    candidate_keys = F.transform(
        F.from_json(F.lit(shapes_json), f"array<{shapes.schema.simpleString()}>"),
        lambda shape: _key(
            F.call_function(
                "substring_index", F.col("host"), F.lit("."), -shape["n_labels"]
            ),
            F.left("path", shape["n_characters"]),
            shape["verdict"],
        ),
    )
    cascade = BloomCascade.build(
        rules.select(_key(F.col("host"), F.col("path"), F.col("verdict")).alias("key")),
        urls.select(F.explode(candidate_keys).alias("key")),
        n_shapes * n_urls,
    )
    return F.array_max(F.filter(candidate_keys, cascade.contains))


def _key(host: Column, path: Column, verdict: Column) -> Column:
    """Build a rule key as a struct, such that higher-precedence rules compare greater."""
    return F.struct(
        (F.length(host) + F.length(path)).alias("length"),
        F.length(host).alias("host_length"),
        verdict.alias("verdict"),
        host.alias("host"),
        path.alias("path"),
    )


def _url_part(group: int) -> Column:
    return F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH_PATTERN, group)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
