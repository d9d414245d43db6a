"""Detect credentials and use ownership counts to distinguish live secrets from copied examples.

A key copied from documentation appears under many unrelated owners, while a leaked key appears
only under the owner who leaked it. Each candidate is therefore hashed, and distinct repositories
and owners are counted per hash across the corpus. Only built-in Spark functions are used, and
secrets are never stored or shuffled in plaintext.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)

from landfall.llm.expressions import text_or_empty
from landfall.llm.relations import salted_lookup
from landfall.storage.scratch import materialize


@dataclass(frozen=True)
class Detector:
    """A regex whose capture ``group`` is a secret if it has at least ``min_length`` characters.

    Base detector matches are always reported. Other matches are reported only if they look live.
    """

    kind: str
    pattern: str
    is_base: bool
    group: int = 0
    min_length: int = 8


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        is_base=True,
        group=2,
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}", is_base=True),
    Detector("hex", r"[0-9a-f]{32,}", is_base=True),
    Detector("login", r"://[^\s/:@]++:([^\s/@]++)@", is_base=False, group=1),
    Detector("opaque", r"(?<![\w+/-])[\w+/-]{24,}", is_base=False),
)
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.is_base)

# Keywords and character sequences that mark placeholder values in documentation.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your|x{5}|0{8}|12345678"
)
_MIN_DISTINCT_CHARACTERS = 5

# Random strings switch often between digits, lower case and upper case; words and paths do not.
_CHAR_TRANSITION_PATTERN = r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])"
_MIN_TRANSITION_RATIO = 0.2


def scan_secrets(
    docs: DataFrame,
    owner: Column | str,
    repository: Column | str,
    max_owners: int = 2,
    max_shared_repositories: int = 10,
) -> DataFrame:
    """Return ``doc_id`` and ``secrets`` (sorted by start, then detector) for each input row.

    Each secret has a ``kind``, the ``start`` and ``end`` of the full match in code points, the
    SHA-256 ``digest`` of its value, ``n_repositories``, ``n_owners`` and a ``verdict``:

    - ``copied``: found under more than ``max_owners`` owners, or under multiple owners and in more
      than ``max_shared_repositories`` repositories;
    - ``placeholder``: the value matches a placeholder pattern or has too few distinct characters;
    - ``live``: neither of the above, so it should be revoked.

    Each detector finds leftmost non-overlapping matches. Base matches are reported regardless of
    verdict; other matches are reported only if they are live and not contained in a base match.

    Null or empty text yields no secrets. Null owners count as one owner, and an owner's null
    repositories as one repository. Duplicate rows are preserved but do not increase the owner or
    repository counts. Other columns are ignored, and empty input produces an empty result.
    """
    scanned_df = materialize(_scan(docs, owner, repository), "secret-matches")
    candidates = materialize(_explode_with_offsets(scanned_df), "secret-candidates")
    locations = candidates.select("digest", "owner", "repository").distinct()
    repos_per_owner = locations.groupBy("digest", "owner").count()
    ownership_counts = repos_per_owner.groupBy("digest").agg(
        F.sum("count").alias("n_repositories"), count("*").alias("n_owners")
    )

    n_owners = col("n_owners")
    is_widely_shared = (n_owners > 1) & (
        col("n_repositories") > max_shared_repositories
    )
    verdict = (
        when((n_owners > max_owners) | is_widely_shared, "copied")
        .when(col("is_placeholder"), "placeholder")
        .otherwise("live")
    )
    window = Window.partitionBy("row").orderBy("start")
    max_base_end = F.max(when(col("is_base"), col("end")).otherwise(0)).over(window)
    classified_df = salted_lookup(candidates, ownership_counts, "digest", col("row"))
    classified_df = classified_df.withColumns(
        {"verdict": verdict, "base_reach": max_base_end}
    )
    findings = classified_df.filter(
        "is_base OR (verdict = 'live' AND `end` > base_reach)"
    )

    secret = struct(
        "kind", "start", "end", "digest", "n_repositories", "n_owners", "verdict"
    )
    ordered = sort_array(
        collect_list(struct("start", "detector", secret.alias("secret")))
    )
    secrets_by_row = findings.groupBy("row").agg(ordered["secret"].alias("secrets"))
    result_df = scanned_df.select("row", "doc_id").join(secrets_by_row, "row", "left")
    return result_df.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def _scan(docs: DataFrame, owner: Column | str, repository: Column | str) -> DataFrame:
    """Find each row's matches, recording the gap length since the detector's previous match."""
    df = docs.select("doc_id", owner, repository, text_or_empty("text"))
    df = df.toDF("doc_id", "owner", "repository", "text").withColumns(
        {det.kind: regexp_extract_all("text", lit(det.pattern), 0) for det in DETECTORS}
    )
    matches = concat(*(_extract_candidates(i, det) for i, det in enumerate(DETECTORS)))
    row_id = monotonically_increasing_id().alias("row")
    return df.select(row_id, "doc_id", "owner", "repository", matches.alias("matches"))


def _extract_candidates(detector_idx: int, detector: Detector) -> Column:
    matches = col(detector.kind)
    group = detector.group

    def to_candidate(match: Column, gap_text: Column) -> Column:
        value = regexp_extract(match, detector.pattern, group) if group else match
        is_secret = length(value) >= detector.min_length
        if detector.kind == "opaque":
            n_transitions = regexp_count(value, lit(_CHAR_TRANSITION_PATTERN))
            is_secret &= value.rlike("[0-9]") & (
                n_transitions >= _MIN_TRANSITION_RATIO * length(value)
            )
        is_low_entropy = (
            size(array_distinct(split(value, ""))) < _MIN_DISTINCT_CHARACTERS
        )
        return struct(
            lit(detector_idx).alias("detector"),
            lit(detector.kind).alias("kind"),
            lit(detector.is_base).alias("is_base"),
            length(gap_text).alias("gap"),
            length(match).alias("length"),
            is_secret.alias("is_secret"),
            (value.rlike(_PLACEHOLDER_PATTERN) | is_low_entropy).alias(
                "is_placeholder"
            ),
            sha2(value, 256).alias("digest"),
        )

    gaps = F.slice(split("text", detector.pattern), 1, size(matches))
    return when(size(matches) > 0, zip_with(matches, gaps, to_candidate)).otherwise(
        array()
    )


def _explode_with_offsets(scanned_df: DataFrame) -> DataFrame:
    """Explode to one row per candidate. Offsets are running sums of gap and match lengths."""
    id_cols = ["row", "owner", "repository"]
    matches = scanned_df.select(
        *id_cols, posexplode("matches").alias("number", "match")
    )
    window = Window.partitionBy("row", "detector").orderBy("number")
    return (
        matches.select(*id_cols, "number", "match.*")
        .withColumn("end", F.sum(col("gap") + col("length")).over(window))
        .withColumn("start", col("end") - col("length"))
        .filter("is_secret")
        .drop("number", "gap", "length", "is_secret")
    )
