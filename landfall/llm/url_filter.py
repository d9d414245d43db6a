"""URL filtering by explicit host and path rules, then by association rules mined from labels.

FP-growth finds frequent token itemsets among blocked URLs, and those with enough support and
confidence become rules. Matching uses an inverted index from token to rule, so each URL is checked
only against candidate rules. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    startswith,
    struct,
    substring_index,
    transform,
    when,
)

from landfall.functions.frames import prevent_reevaluation, union_all
from landfall.llm.expressions import ascii_lower, text_or_empty
from landfall.llm.relations import (
    salted_lookup,
    unique_column_name,
    materialize_join_side,
)
from landfall.storage.scratch import (
    materialize,
    materialize_with_metrics,
    stores_result,
)

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"

_TOKENS_PER_GROUP = 3

# Standard normal quantile for the one-sided 95% bound on a rule's confidence.
_WILSON_Z_SCORE = 1.645


def extract_host(url: Column | str) -> Column:
    """Extract the lowercased host, from the first ``://`` to ``/``, ``?`` or ``#``; else empty."""
    return ascii_lower(regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column | str) -> Column:
    """Extract the path, up to ``?`` or ``#``; empty if the URL is null or has no ``://``."""
    return regexp_extract(text_or_empty(url), _HOST_AND_PATH_PATTERN, 2)


def url_tokens(url: Column | str) -> Column:
    """Return a URL's distinct words prefixed by part: ``host:shop``, ``path:en``, ``query:ref``."""

    def tokenize(part: str, text: Column) -> Column:
        words = regexp_extract_all(lower(text), lit(r"[a-z\P{ASCII}]+"), 0)
        return transform(words, lambda word: concat(lit(f"{part}:"), word))

    query = regexp_extract(text_or_empty(url), r"^[^?#]*\?([^#]*)", 1)
    parts = {"host": extract_host(url), "path": extract_path(url), "query": query}
    return array_distinct(
        concat(*(tokenize(part, text) for part, text in parts.items()))
    )


def create_site_rules(
    spark: SparkSession, rules: Sequence[tuple[str, str]]
) -> DataFrame:
    """Create a table of explicit rules from pairs such as ``("block", "example.com/ads/")``."""
    pairs = lit([list(rule) for rule in rules]).cast("array<array<string>>")
    pair = col("pair")
    return (
        spark.range(1)
        .select(explode(pairs).alias("pair"))
        .select(
            regexp_extract(pair[1], "^[^/]*", 0).alias("host"),
            regexp_extract(pair[1], "/.*", 0).alias("path"),
            pair[0].alias("verdict"),
        )
    )


@stores_result
def mine_url_rules(
    labelled: DataFrame,
    min_support: float = 0.001,
    min_confidence: float = 0.7,
    min_count: int = 5,
    max_length: int = 3,
) -> DataFrame:
    """Mine rules that predict "blocked": ``tokens``, ``anchor``, ``support`` and ``confidence``.

    ``labelled`` has ``url`` and a boolean ``blocked``. Null labels are ignored, and duplicate URLs
    count once, as blocked if any of their rows is. A rule's support is the number of blocked URLs
    containing all its tokens; it must reach both ``min_count`` and the fraction ``min_support`` of
    all blocked URLs. Its confidence is the blocked fraction of all URLs containing those tokens.
    The lower bound on confidence must reach ``min_confidence``, which guards against spurious rules
    when testing many candidates.

    Returns every qualifying rule of up to ``max_length`` tokens that contains no shorter rule. A
    rule's ``anchor`` is its rarest token. The result is empty if no URLs are blocked.
    """
    urls = labelled.filter(col("blocked").isNotNull()).groupBy("url")
    urls = urls.agg(bool_or("blocked").alias("blocked"))
    urls, metrics = materialize_with_metrics(
        urls.withColumn("present", url_tokens("url")),
        "labelled-urls",
        n=count_if("blocked"),
    )
    support_threshold = max(1, min_count, min_support * metrics["n"])
    count_aggs = (count_if("blocked").alias("support"), count("*").alias("n_urls"))
    token_rows = urls.select("url", "blocked", explode("present").alias("token"))
    frequent_tokens = (
        token_rows.groupBy("token")
        .agg(*count_aggs)
        .filter(col("support") >= support_threshold)
    )
    frequent_tokens = materialize_join_side(frequent_tokens, "frequent-tokens")

    # A token that is a rule by itself cannot be in a longer minimal rule, so it gets its own basket.
    singleton_token = when(_wilson_lower_bound() >= min_confidence, col("token"))
    baskets = (
        token_rows.filter("blocked")
        .join(frequent_tokens, "token")
        .groupBy("url", singleton_token)
    )
    baskets = baskets.agg(sort_array(collect_list("token")).alias("tokens"))
    itemset_tokens = _mine_frequent_itemsets(
        baskets, support_threshold, max_length
    ).withColumn("token", explode("tokens"))
    rarest_token = F.min(struct("n_urls", "token"))["token"].alias("anchor")
    candidates = (
        itemset_tokens.join(frequent_tokens, "token")
        .groupBy("tokens")
        .agg(rarest_token)
    )

    matches_by_rule = _match_token_rules(
        urls, materialize_join_side(candidates, "candidate-rules")
    ).groupBy("tokens", "anchor")
    is_valid = (col("support") >= support_threshold) & (
        _wilson_lower_bound() >= min_confidence
    )
    valid_rules = materialize(
        matches_by_rule.agg(*count_aggs).filter(is_valid), "sound-rules"
    )
    subset_matches = _match_token_rules(
        valid_rules.select(col("tokens").alias("present")), valid_rules
    )
    redundant_rules = (
        subset_matches.filter(size("present") > size("tokens"))
        .select("present")
        .toDF("tokens")
    )
    confidence = (col("support") / col("n_urls")).alias("confidence")
    minimal_rules = valid_rules.join(redundant_rules, "tokens", "left_anti")
    return minimal_rules.select("tokens", "anchor", "support", confidence)


def classify_urls(
    pages: DataFrame,
    explicit_rules: DataFrame,
    mined_rules: DataFrame,
    id_column: str = "page_id",
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``mined_rule`` for each ``url``.

    An explicit rule (``host``, ``path``, ``verdict``) matches its host and all subdomains by path
    prefix. The longest match sets the verdict and is reported in ``rule``; ties go to the longer
    host and then to "block". Other URLs are blocked if they contain all tokens of a mined rule, and
    allowed otherwise. ``mined_rule`` is the matching mined rule with the highest confidence.

    A null URL, or one without ``://``, has an empty host and path. All rows are preserved,
    including duplicates. An explicit rule with a null host or verdict is ignored, and one without
    a path matches any path. ``id_column`` is used only to salt the join against skewed URLs.
    """
    url_col = unique_column_name(pages, "address")
    match_col = unique_column_name(pages, "found")
    keyed_pages = pages.withColumn(url_col, text_or_empty("url"))
    urls = keyed_pages.select(col(url_col).alias("url")).distinct()
    matches = union_all(
        [
            _match_explicit_rules(urls, explicit_rules),
            _match_mined_rules(urls, mined_rules),
        ]
    )
    best_matches = matches.groupBy(col("url").alias(url_col)).agg(
        struct(F.max("stated").alias("stated"), F.max("mined").alias("mined")).alias(
            match_col
        )
    )
    joined = salted_lookup(keyed_pages, best_matches, url_col, col(id_column))
    explicit_match = col(match_col)["stated"]
    mined_match = col(match_col)["mined"]
    fallback = when(mined_match.isNotNull(), BLOCK).otherwise(ALLOW)
    columns = {
        "host": extract_host(url_col),
        "path": extract_path(url_col),
        "rule": explicit_match["rule"],
        "verdict": coalesce(explicit_match["verdict"], fallback),
        "mined_rule": mined_match["rule"],
    }
    return joined.withColumns(columns).drop(url_col, match_col)


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: float, max_length: int
) -> DataFrame:
    """Return sorted ``tokens`` for a superset of the frequent itemsets up to ``max_length``.

    An itemset is frequent if at least ``min_count`` baskets contain it. FP-growth has no length
    limit and would enumerate every subset of a long, common basket. To avoid this, each basket is
    split into groups and expanded into one sub-basket per combination of ``max_length`` groups.
    Every short itemset appears in at least one sub-basket, so its count is never underestimated.
    """
    n_groups = ceil(size("tokens") / _TOKENS_PER_GROUP).cast("int")
    sub_baskets = baskets.withColumns(
        {"items": array().cast("array<string>"), "group": lit(-1)}
    )
    for n_remaining in reversed(range(max_length)):
        next_group = col("group") + 1
        group_indices = sequence(
            next_group, greatest(next_group, n_groups - 1 - n_remaining)
        )
        group_tokens = F.slice(
            "tokens", col("group") * _TOKENS_PER_GROUP + 1, _TOKENS_PER_GROUP
        )
        sub_baskets = sub_baskets.withColumn("group", explode(group_indices))
        sub_baskets = sub_baskets.withColumn("items", concat("items", group_tokens))
    sub_baskets, metrics = materialize_with_metrics(
        sub_baskets.select("items"), "url-baskets"
    )
    if metrics["n_rows"] < min_count:
        return sub_baskets.toDF("tokens").limit(0)
    model = FPGrowth(minSupport=max(min_count - 0.5, 0) / metrics["n_rows"]).fit(
        sub_baskets
    )
    itemsets = model.freqItemsets.filter(size("items") <= max_length)
    return itemsets.select(sort_array("items").alias("tokens"))


def _wilson_lower_bound() -> Column:
    """Return the Wilson score lower bound of ``support / n_urls``."""
    support = col("support").cast("double")
    n = col("n_urls")
    return (
        support
        + _WILSON_Z_SCORE**2 / 2
        - _WILSON_Z_SCORE * sqrt(support * (n - support) / n + _WILSON_Z_SCORE**2 / 4)
    ) / (n + _WILSON_Z_SCORE**2)


def _match_token_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Join ``present`` tokens to rule anchors, and keep the rules whose tokens are all present."""
    candidates = df.withColumn("anchor", explode("present")).join(rules, "anchor")
    return candidates.filter(size(array_except("tokens", "present")) == 0)


def _match_mined_rules(urls: DataFrame, mined_rules: DataFrame) -> DataFrame:
    index = materialize_join_side(
        mined_rules.select("tokens", "anchor", "confidence"), "mined-rules"
    )
    matches = _match_token_rules(
        urls.withColumn("present", prevent_reevaluation(url_tokens("url"))), index
    )
    rule = array_join("tokens", " ").alias("rule")
    return matches.select("url", struct("confidence", rule).alias("mined"))


def _match_explicit_rules(urls: DataFrame, explicit_rules: DataFrame) -> DataFrame:
    """Match rules by path prefix and host suffix, up to the maximum label count of any rule."""
    rules = explicit_rules.dropna(subset=["host", "verdict"]).select(
        ascii_lower(col("host")).alias("site"),
        text_or_empty("path").alias("prefix"),
        "verdict",
    )
    rules = materialize_join_side(rules, "stated-rules")
    max_labels = rules.agg(F.max(size(split("site", r"\.")))).first()[0] or 1
    suffixes = array(
        *(substring_index("host", ".", -n) for n in range(1, max_labels + 1))
    )
    parsed = urls.select(
        "url", extract_host("url").alias("host"), extract_path("url").alias("path")
    )
    candidates = parsed.withColumn("site", explode(array_distinct(suffixes))).join(
        rules, "site"
    )
    rule = concat("site", "prefix")
    ranked_rule = struct(length(rule), length("site"), "verdict", rule.alias("rule"))
    return candidates.filter(startswith("path", "prefix")).select(
        "url", ranked_rule.alias("stated")
    )
