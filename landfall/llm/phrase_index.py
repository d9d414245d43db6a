"""A positional inverted index of a corpus, with phrase and proximity search.

The index is a Parquet table of postings: ``term``, ``doc`` and ``position``. Each task indexes its
own documents and sorts its file by term, so the build needs no shuffle and frequent words are
spread across all files. A term is the 64-bit hash of a word. Only Spark built-ins are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.llm.expressions import ascii_lower, text_or_empty
from landfall.llm.relations import document_key, materialize_join_side
from landfall.storage.filesystem import escape_glob
from landfall.storage.scratch import materialize

# Matches runs of ASCII letters, digits and any non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Appended to every document and never a real word. Its posting holds the document length and key.
_END_SENTINEL = ""

_POSTING_COLUMNS = ["term", "doc", "position"]


def tokenize_words(text: Column | str) -> Column:
    """Split text into words as the index does, lowercasing A-Z. Null yields an empty array."""
    return transform(_extract_raw_words(text), ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """A stored index. ``doc`` is a unique row id, so duplicate rows are separate documents."""

    stored: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, words: DataFrame | None = None
    ) -> PositionalIndex:
        """Index each ``text`` in full and write the postings to a new directory.

        If ``words`` is given, only words in its ``word`` column are indexed. Positions and lengths
        still count all words, so results for phrases made of the indexed words are unaffected.
        """
        tokenized = docs.select(
            monotonically_increasing_id().alias("doc"),
            document_key().alias("key"),
            concat(_extract_raw_words("text"), array(lit(_END_SENTINEL))).alias(
                "words"
            ),
        )
        exploded_words = posexplode_outer("words").alias("position", "word")
        postings = tokenized.select("doc", "key", exploded_words).select(
            xxhash64(ascii_lower(col("word"))).alias("term"),
            "doc",
            "position",
            when(col("word") == _END_SENTINEL, col("key")).alias("key"),
        )
        if words is not None:
            words = words.select("word").union(
                docs.sparkSession.range(1).select(lit(_END_SENTINEL))
            )
            terms = words.select(xxhash64("word").alias("term")).distinct()
            postings = postings.join(
                materialize_join_side(terms, "terms"), "term", "left_semi"
            )
        postings.sortWithinPartitions("term").write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Open an index that ``build`` wrote to ``path``."""
        return cls(spark.read.parquet(escape_glob(path)))

    @property
    def postings(self) -> DataFrame:
        """The postings: ``term``, ``doc`` and the zero-based word ``position``."""
        return self.stored.select(_POSTING_COLUMNS)

    @property
    def documents(self) -> DataFrame:
        """One row per indexed row: ``doc``, its ``key`` (see ``document_key``) and ``n_words``."""
        sentinels = self.stored.filter(col("term") == xxhash64(lit(_END_SENTINEL)))
        return sentinels.select(
            "doc", "key", col("position").cast("long").alias("n_words")
        )

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return all matches as ``phrase_id``, ``doc`` and the word offsets ``start`` and ``end``.

        ``phrases`` has a unique ``phrase_id`` and a ``words`` array; empty phrases never match.
        A posting's adjusted position is its position minus the word's offset in the phrase. In an
        exact match, all words have the same adjusted position. In a proximity match, they are
        within ``slop`` of the minimum, so words may be inserted or swapped, and one document word
        may match two identical phrase words that are within ``slop`` of each other.

        The rarest word of a phrase generates candidates, the second rarest filters out nearly all
        false positives, and postings of frequent words are read only for the remaining documents.
        """
        if slop < 0:
            raise ValueError("slop cannot be negative")
        plans = materialize_join_side(self._rarest_first(phrases), "phrase-plans")
        candidates = materialize(self._propose(plans, slop), "phrase-places")
        candidate_docs = materialize_join_side(
            candidates.select("doc").distinct(), "phrase-documents"
        )
        candidate_terms = candidates.join(plans, "phrase_id").select(
            *candidates.columns, size("terms").alias("length"), inline("terms")
        )
        postings = self.postings.join(candidate_docs, "doc", "left_semi")
        hits = _expand_candidate_positions(candidate_terms, slop).join(
            postings, _POSTING_COLUMNS
        )
        group_keys = ["phrase_id", "doc", "base", "length"]
        if slop:
            hits = hits.groupBy(*group_keys, "offset").agg(
                F.min("position").alias("position")
            )
        matches = hits.groupBy(*group_keys).agg(
            count("*").alias("n_found"),
            F.min(col("position") - col("offset")).alias("lowest"),
            F.min("position").alias("start"),
            (F.max("position") + 1).alias("end"),
        )
        full_matches = matches.filter("n_found = length AND lowest = base")
        return full_matches.select("phrase_id", "doc", "start", "end")

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's ``terms`` and their offsets, by ascending frequency in the index."""
        terms = phrases.select("phrase_id", posexplode("words").alias("offset", "word"))
        terms = terms.select("phrase_id", "offset", xxhash64("word").alias("term"))
        counts = (
            self.postings.groupBy("term")
            .count()
            .join(terms.select("term").distinct(), "term")
        )
        with_counts = terms.join(
            materialize_join_side(counts, "term-counts"), "term", "left"
        )
        sorted_by_count = sort_array(collect_list(struct("count", "term", "offset")))
        sorted_terms = transform(
            sorted_by_count, lambda entry: entry.dropFields("count")
        )
        return with_counts.groupBy("phrase_id").agg(sorted_terms.alias("terms"))

    def _propose(self, plans: DataFrame, slop: int) -> DataFrame:
        """Find candidate ``base`` positions by intersecting each phrase's two rarest terms."""
        rarest_terms = plans.select(
            "phrase_id",
            col("terms")[0]["term"].alias("term"),
            col("terms")[0]["offset"].alias("offset"),
            coalesce(get("terms", 1), get("terms", 0)).alias("second"),
        )
        adjusted_pos = col("position") - col("offset")
        base = (
            explode(sequence(adjusted_pos - slop, adjusted_pos))
            if slop
            else adjusted_pos
        )
        candidates = self.postings.join(rarest_terms, "term").select(
            "phrase_id", "doc", base.alias("base"), "second.*"
        )
        second_terms = materialize_join_side(
            rarest_terms.select("second.term").distinct(), "terms"
        )
        second_postings = self.postings.join(second_terms, "term", "left_semi")
        hits = _expand_candidate_positions(candidates, slop).join(
            second_postings, _POSTING_COLUMNS
        )
        base_positions = hits.select("phrase_id", "doc", "base")
        return base_positions.distinct() if slop else base_positions


def _extract_raw_words(text: Column | str) -> Column:
    return regexp_extract_all(text_or_empty(text), lit(_WORD_PATTERN), 0)


def _expand_candidate_positions(candidates: DataFrame, slop: int) -> DataFrame:
    exact_pos = col("base") + col("offset")
    position = explode(sequence(exact_pos, exact_pos + slop)) if slop else exact_pos
    return candidates.withColumn("position", position)
