"""Remove every line that is a near-duplicate of an earlier line anywhere in the corpus.

This is an exact set-similarity join (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008)
using only DataFrame functions. Each line's words are sorted by ascending frequency, so two similar lines must share
a word in their prefixes. Lines are joined on prefix words only; length, positional and bitmap filters prune pairs
inside the join, and the remaining candidates are verified against the actual words.

One earlier match is enough to remove a line, so large duplicate clusters never generate all their pairs: exact
duplicates are dropped first, and each near-duplicate is checked against one likely neighbour before the full join.
A line already confirmed as a duplicate by that neighbour pass is flagged as ``settled``.
"""

from __future__ import annotations

from functools import partial, reduce
from math import log2

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from claimstar.llm.bucket_table import (
    bind_once,
    bucket_of,
    build_bucket_lookup,
    build_membership_filter,
)
from claimstar.llm.corpus import (
    has_words,
    read_corpus_table,
    replace_text,
    unique_column_name,
)
from claimstar.operators.lookup import (
    HotKeys,
    find_hot_keys,
    is_small,
    skew_join,
    size_in_bytes,
)
from claimstar.session import configured, get_shuffle_partitions
from claimstar.storage.scratch import materialize, materialize_with_cleanup

MIN_JACCARD_PERCENT = 80
NEIGHBOURS = 6
# Groups up to this size have no more pairs than lines, so the neighbour pass would save nothing.
SMALL_GROUP = 3
# A word that appears in at least this many prefixes is treated as a hot key.
COMMON_FROM = 1024
# Hot words are joined in this many batches to reduce peak shuffle disk usage.
JOIN_TURNS = 2
# For every this many words in a line, its prefix length and required prefix overlap both grow by one.
WORDS_PER_EXTRA = 64

_PARITY_BITS = 64
# On-disk bytes that safely fit in one task's hash table, even at a very high compression ratio.
_HASHED_BYTES = 1 << 21
_DOCUMENT = ("doc_id", "variant")
_PLACE = (*_DOCUMENT, "number")
_PAIR = ("line", "other", "doc_ids")
_SIGNATURE = ("size", "parity", "half_parity")
# In the join, ``left`` is the number of words remaining from this posting onward, negated if the line is settled.
_LEFT = "IF(settled, place - size, size - place)"
# Only doc_id can be null. Making the other columns non-nullable avoids null checks in every comparison.
_JOINED = (
    "doc_id",
    *(f"nvl({name}, 0) AS {name}" for name in ("line", *_SIGNATURE)),
    f"nvl({_LEFT}, 0) AS left",
)
_KEY = "word & 4294967295"
_OTHER_KEY = "~word & 4294967295"
# A ranked word stores its frequency level, 2 * log2(count), above its 32-bit hash. Only frequent words can be hot.
_IS_FREQUENT = f"word >= {(int(2 * log2(COMMON_FROM)) << 32) - (1 << 31)}"
_IS_REPEATED = f"word >= {1 << 31}"

_SETTINGS = {
    # The frequency lookup is an uncorrelated subquery. Outside the lambda, it would be copied into every row.
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions": "true",
    # Fit each task's word counts in the aggregation's fast, first-level hash map.
    "spark.sql.codegen.aggregate.fastHashMap.capacityBit": "20",
    # The JVM does not JIT-compile larger methods, such as the one Spark would generate for the neighbour search.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Hashes are truncated to 32 bits by a cast, and do not benefit from dictionary encoding.
    "spark.sql.ansi.enabled": "false",
    "parquet.enable.dictionary": "false",
    # Use a shuffled hash join to avoid sorting when every partition on one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Line numbers for this many documents fit easily in memory. By default Spark falls back to sorting after 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}
# The default batch of 4,096 texts needs a buffer far larger than the CPU cache.
_READING_TEXTS = {"spark.sql.parquet.columnarReaderBatchSize": "256"}


def remove_repeated_lines(
    docs: DataFrame, percent: int = MIN_JACCARD_PERCENT, removed: str = "removed_lines"
) -> DataFrame:
    """Remove lines that match an earlier line, and list their zero-based numbers in the ``removed`` column.

    Text is split on line feeds. Two lines match if the Jaccard similarity of their lowercased word sets is at least
    ``percent``, whether or not the earlier line is itself removed. Lines are ordered by ``doc_id``, then by line
    number. Blank lines are kept, and so is every row, even if its text ends up empty.

    Null text stays null. Null ids sort last, and different texts with the same id are ordered by hash. Rows with the
    same id and text are treated as one document and all get the same result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    key_col = unique_column_name(docs, "document")
    lines_col = unique_column_name(docs, "numbers")
    # The text hash and hot key detection are only needed when ids are not unique.
    ids_repeat = not docs.groupBy("doc_id").count().filter("count > 1").isEmpty()
    doc_key = F.struct(
        "doc_id", (F.xxhash64("text") if ids_repeat else F.lit(0)).alias("variant")
    )
    texts = docs.select(
        doc_key.alias("document"), F.col("text").cast("string").alias("text")
    )
    texts = texts.select("document.*", "document", "text")
    [hot_docs] = find_hot_keys(texts, [["document"]]) if ids_repeat else [{}]
    spark = docs.sparkSession
    with configured(spark, _SETTINGS):
        kept = materialize_with_cleanup(
            spark,
            "kept-lines",
            partial(_kept_lines, texts, ids_repeat, hot_docs, percent),
        )
    if not is_small(kept) and size_in_bytes(
        kept
    ) <= _HASHED_BYTES * get_shuffle_partitions(spark):
        # Avoid a sort-merge join, which would sort all the texts.
        kept = kept.hint("shuffle_hash")
    joined = skew_join(
        docs.withColumn(key_col, doc_key),
        kept.toDF(key_col, lines_col),
        [key_col],
        hot=hot_docs,
    )
    joined = joined.withColumn(
        lines_col, _remove_lines(F.coalesce(lines_col, F.array()))
    )
    joined = joined.withColumn(
        removed, F.coalesce(F.col(lines_col)["removed"], F.array())
    )
    return replace_text(joined, F.coalesce(F.col(lines_col)["text"], "text")).drop(
        key_col, lines_col
    )


def _remove_lines(kept: Column) -> Column:
    """Return the non-blank line numbers not in ``kept`` as ``removed``, and the new ``text`` (null if unchanged)."""

    def clean(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)

        def build_result(removed: Column) -> Column:
            remaining_lines = F.transform(
                F.array_except(indices, removed), lambda i: lines[i]
            )
            text = F.when(F.size(removed) > 0, F.concat_ws("\n", remaining_lines))
            return F.struct(removed.alias("removed"), text.alias("text"))

        return bind_once(
            F.filter(F.array_except(indices, kept), lambda i: has_words(lines[i])),
            build_result,
        )

    return bind_once(F.split("text", "\n"), clean)


def _normalize_text(text: Column) -> Column:
    """Lowercase the text and replace whitespace other than line feeds with spaces, so splitting needs no regex."""
    whitespace = [F.lit(char) for char in "\t\x0b\x0c\r"]
    replaced = reduce(
        lambda acc, char: F.replace(acc, char, F.lit(" ")), whitespace, text
    )
    # Checking for a character takes a third of the time of a no-op replace.
    return F.lower(
        F.when(F.greatest(*map(text.contains, whitespace)), replaced).otherwise(text)
    )


def _limit_partitions(rows: DataFrame, waves: int = 1) -> DataFrame:
    """Coalesce partitions for stages where per-task overhead would cost as much as processing the rows."""
    spark = rows.sparkSession
    return rows.coalesce(
        waves
        * max(spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark) // 8)
    )


def _kept_lines(
    texts: DataFrame, ids_repeat: bool, repeated: HotKeys, percent: int
) -> DataFrame:
    """Return the numbers of non-blank lines with no earlier match, for each document that may have any."""
    spark = texts.sparkSession

    def confirm_duplicates(pairs: DataFrame) -> DataFrame:
        """Return the duplicate lines among the pairs, filtering out most unrelated documents before the shuffles."""
        pairs = materialize(pairs, "candidate-pairs")
        is_candidate = build_membership_filter(
            pairs.select(F.explode("doc_ids")), "involved-documents"
        )("doc_id")

        def verify() -> DataFrame:
            line_texts = _fetch_line_text(
                pairs, lines.filter(is_candidate), texts.filter(is_candidate), repeated
            )
            with configured(spark, _READING_TEXTS):
                line_texts = materialize(
                    line_texts.distinct() if ids_repeat else line_texts, "spelt-lines"
                )
            return _verify_pairs(pairs, line_texts, percent)

        return materialize_with_cleanup(spark, "matched-lines", verify)

    with configured(spark, _READING_TEXTS):
        hashed = _hash_words(_drop_exact_duplicates(texts)).persist(
            StorageLevel.DISK_ONLY
        )
        try:
            lines = materialize(_build_signatures(hashed, percent), "lines")
        finally:
            hashed.unpersist(blocking=True)
    coalesced = _limit_partitions(lines)

    hot_words = materialize(_find_hot_words(coalesced), "common-keys")
    has_hot_words = not hot_words.isEmpty()
    is_hot = (
        build_membership_filter(hot_words, "common-buckets")
        if has_hot_words
        else lambda column: F.lit(False)
    )
    hot_postings = _build_postings(lines).filter(is_hot("word"))
    hot_postings = (
        materialize(hot_postings, "common-words") if has_hot_words else hot_postings
    )
    endings = (
        coalesced.groupBy("ending")
        .count()
        .filter(f"count > {SMALL_GROUP}")
        .select("ending")
    )
    grouped_lines = coalesced.filter(
        build_membership_filter(endings, "shared-endings")("ending") & ~is_hot("ending")
    )
    settled = confirm_duplicates(_neighbour_pairs(grouped_lines, hot_postings, percent))

    flag = partial(
        _flag_settled,
        settled,
        build_membership_filter(settled.select("line"), "settled-buckets")("line"),
    )
    candidates = _join_on_rare_words(
        _build_postings(flag(lines)).filter(_IS_REPEATED).filter(~is_hot("word")),
        percent,
    )
    if has_hot_words:
        hot_postings = flag(hot_postings)
        batches = (
            hot_postings.filter(f"pmod(word, {JOIN_TURNS}) = {batch}")
            for batch in range(JOIN_TURNS)
        )
        hot_candidates = [
            materialize(_join_on_hot_words(batch, percent), "meetings")
            for batch in batches
        ]
        candidates = reduce(DataFrame.union, hot_candidates, candidates)
    overlaps = candidates.groupBy(*_PAIR, "needed").agg(F.sum("count").alias("shared"))
    join_duplicates = confirm_duplicates(
        overlaps.filter("shared >= needed").select(*_PAIR)
    )

    # Each duplicate adds the bitwise complement of its line number as a tombstone, which cancels the original.
    positions = coalesced.select(*_PLACE).union(
        settled.union(join_duplicates).selectExpr(*_DOCUMENT, "~number")
    )
    # Each task holds few lines per document, so map-side aggregation would not help.
    per_doc = (
        positions.repartition(*_DOCUMENT)
        .groupBy(*_DOCUMENT)
        .agg(F.collect_list("number").alias("numbers"))
    )
    kept = F.array_except("numbers", F.transform("numbers", F.bitwise_not))
    return per_doc.select(F.struct(*_DOCUMENT).alias("document"), kept.alias("numbers"))


def _flag_settled(
    settled: DataFrame, may_be_settled: Column, rows: DataFrame
) -> DataFrame:
    """Add a boolean column indicating whether each row's line is in ``settled``."""
    flags = settled.select("line", F.lit(True).alias("settled"))
    maybe_settled = (
        rows.filter(may_be_settled).join(flags, "line", "left").fillna(False, "settled")
    )
    unsettled = rows.filter(~may_be_settled).withColumn("settled", F.lit(False))
    return materialize(maybe_settled, "marked-lines").unionByName(unsettled)


def _drop_exact_duplicates(texts: DataFrame) -> DataFrame:
    """Keep the first occurrence of each distinct line. Each task deduplicates locally before the shuffle."""
    lines = texts.select(
        *_DOCUMENT, F.posexplode(F.split("text", "\n")).alias("number", "text")
    )
    row_number = F.row_number().over(
        Window.partitionBy("hash", "text").orderBy(*map(F.asc_nulls_last, _PLACE))
    )
    return (
        lines.withColumn("hash", F.xxhash64("text"))
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )


def _hash_words(lines: DataFrame) -> DataFrame:
    """Return each line's position and the ``hashes`` of its distinct words.

    Words are deduplicated before their hashes are truncated to 32 bits, so later collisions only weaken the filters.
    """
    hashes64 = F.transform(
        F.split(_normalize_text(F.col("text")), " "), lambda word: F.xxhash64(word)
    )
    hashes = F.array_except(hashes64, F.array(F.xxhash64(F.lit("")))).cast(
        ArrayType(IntegerType(), containsNull=False)
    )
    return lines.select(*_PLACE, hashes.alias("hashes"))


def _build_signatures(lines: DataFrame, percent: int) -> DataFrame:
    """Build each non-blank line's signature: an id, position, ``size``, two bitmaps and a ``prefix`` of ranked words.

    Word frequencies are counted across all lines by hash bucket. Any fixed ordering keeps the join exact, so bucket
    collisions only affect performance. Each word flips one of the 64 bits of ``parity``; in long lines, half the
    words also flip one in ``half_parity``. ``ending`` is the last prefix word if frequent, else a hash of the last two.
    """
    # Each task emits nearly every bucket regardless of its input size, so use few tasks.
    words = _limit_partitions(lines).selectExpr("explode(hashes) AS word")
    counts = words.groupBy(bucket_of(F.col("word")).alias("bucket")).count()
    lookup_level = build_bucket_lookup(
        counts.selectExpr("bucket", "2 * log2(count) AS value"), "word-levels"
    )

    def rank_word(word: Column) -> Column:
        # Never actually null, but a non-nullable type lets Spark sort the array without boxing its elements.
        return F.coalesce(
            F.shiftleft(lookup_level(word).cast("bigint"), 32) + word, F.lit(0)
        )

    prefix_length = F.expr(
        f"int(size(hashes) * {100 - percent}L div 100 + 1 + size(hashes) div {WORDS_PER_EXTRA})"
    )
    flip_bit_sql = "bits ^ shiftleft(1L, word)"
    half_parity = F.expr(
        f"aggregate(hashes, 0L, (bits, word) -> IF(word < 0, {flip_bit_sql}, bits))"
    )
    # Avoid small files: each task writes one, and every later pass has to open it.
    signatures = _limit_partitions(lines.filter("size(hashes) > 0"), waves=3).select(
        F.monotonically_increasing_id().alias("line"),
        *_PLACE,
        F.size("hashes").alias("size"),
        F.expr(f"aggregate(hashes, 0L, (bits, word) -> {flip_bit_sql}) AS parity"),
        F.when(F.size("hashes") > _PARITY_BITS, half_parity)
        .otherwise(0)
        .alias("half_parity"),
        F.slice(F.sort_array(F.transform("hashes", rank_word)), 1, prefix_length).alias(
            "prefix"
        ),
    )
    ending = f"IF({_IS_FREQUENT}, word, xxhash64(word, try_element_at(prefix, -2))) AS ending"
    return signatures.withColumn("word", F.element_at("prefix", -1)).selectExpr(
        "* EXCEPT (word)", ending
    )


def _build_postings(lines: DataFrame) -> DataFrame:
    """Explode each line's prefix into one row per ``word``, with its position in the prefix as ``place``."""
    return lines.selectExpr(
        "* EXCEPT (variant, number, prefix, ending)",
        "posexplode(prefix) AS (place, word)",
    )


def _find_hot_words(lines: DataFrame) -> DataFrame:
    """Find words that are hot join keys. In a large corpus, many more are frequent but appear in few prefixes."""
    frequent_words = lines.selectExpr("explode(prefix) AS word").filter(_IS_FREQUENT)
    return (
        frequent_words.groupBy("word")
        .count()
        .filter(f"count >= {COMMON_FROM}")
        .select("word")
    )


def _difference_lower_bound(a: str, b: str) -> str:
    """Return SQL for a lower bound on the size of the symmetric difference of two lines' word sets."""
    # Bitmask: all ones if both lines are long, otherwise 0. A branch here would be mispredicted half the time.
    both_long_mask = (
        f"shiftright(({_PARITY_BITS} - {a}.size) & ({_PARITY_BITS} - {b}.size), 31)"
    )
    half_diff = f"(({a}.half_parity ^ {b}.half_parity) & {both_long_mask})"
    return (
        f"(bit_count({half_diff}) + bit_count({half_diff} ^ {a}.parity ^ {b}.parity))"
    )


def _may_match(a: str, b: str, percent: int) -> str:
    """Return a SQL predicate that applies the bitmap and length filters."""
    return f"""{_difference_lower_bound(a, b)} * {100 + percent}L <= ({a}.size + {b}.size) * {100 - percent}L
        AND least({a}.size, {b}.size) * 100L >= greatest({a}.size, {b}.size) * {percent}L"""


def _neighbour_pairs(
    lines: DataFrame, hot_postings: DataFrame, percent: int
) -> DataFrame:
    """Pair each line with the closest of the few preceding lines that share one of its blocking keys.

    ``lines`` are keyed by their ending, which few lines can share. ``hot_postings`` are keyed by word and
    range-partitioned evenly, so that no single task has to sort all the lines for a hot word.
    """
    columns = ["doc_id", "line", *_SIGNATURE]
    by_ending = lines.selectExpr("ending AS key", *columns, "0 AS range")
    by_word = hot_postings.selectExpr("word AS key", *columns)
    by_word = by_word.repartitionByRange("key", "doc_id", "line").withColumn(
        "range", F.spark_partition_id()
    )
    key_window = Window.partitionBy("key", "range")
    keyed = (
        by_ending.union(by_word)
        .withColumn("alike", F.count("*").over(key_window))
        .filter(f"alike > {SMALL_GROUP}")
    )
    keyed = keyed.withColumn("own", F.struct(*columns))
    ordered_window = key_window.orderBy("doc_id", "line")
    lag_columns = {
        f"before_{lag}": F.lag("own", lag).over(ordered_window)
        for lag in range(1, NEIGHBOURS + 1)
    }
    score_exprs = (
        f"IF({_may_match('own', name, percent)}, struct({_difference_lower_bound('own', name)}, {name} AS other), NULL)"
        for name in lag_columns
    )
    scored = keyed.withColumns(lag_columns).selectExpr(
        "line", "doc_id", f"least({', '.join(score_exprs)}) AS offer"
    )
    closest = (
        scored.filter("offer IS NOT NULL")
        .groupBy("line", "doc_id")
        .agg(F.min("offer")["other"].alias("best"))
    )
    return closest.selectExpr(
        "line", "best.line AS other", "array(doc_id, best.doc_id) AS doc_ids"
    )


def _min_overlap(size: str, other_size: str, percent: int) -> str:
    """Return SQL for the minimum number of words that two lines of these sizes must share to match."""
    return (
        f"((({size} + {other_size}) * {percent}L + {99 + percent}) div {100 + percent})"
    )


def _is_indexed(left: str, percent: int) -> str:
    """Return a SQL predicate for the shorter indexing prefix, which suffices against lines at least as long."""
    return f"{left} >= {_min_overlap('size', 'size', percent)} - size div {WORDS_PER_EXTRA}"


def _join_on_rare_words(postings: DataFrame, percent: int) -> DataFrame:
    """Self-join postings on rare words. These cannot be hot keys, so both sides can reuse one shuffle."""
    partitioned = postings.selectExpr(f"{_KEY} AS key", *_JOINED).repartition("key")
    # Referencing the partition id blocks predicate pushdown, which would give each side its own shuffle.
    probes, indexed = (
        partitioned.filter(f"IF(spark_partition_id() >= 0, {predicate}, FALSE)")
        for predicate in ("TRUE", _is_indexed("abs(left)", percent))
    )
    return _candidate_pairs(probes, indexed, percent)


def _join_on_hot_words(postings: DataFrame, percent: int) -> DataFrame:
    """Self-join postings on hot words, shuffling each side separately so Spark can split skewed partitions.

    Two settled lines are never compared, because they probe a key under which only unsettled lines are indexed.
    """
    probes = postings.selectExpr(f"IF(settled, {_OTHER_KEY}, {_KEY}) AS key", *_JOINED)
    keys = f"IF(settled, array({_KEY}), array({_KEY}, {_OTHER_KEY}))"
    indexed = postings.filter(_is_indexed("size - place", percent)).selectExpr(
        f"explode({keys}) AS key", *_JOINED
    )
    return _candidate_pairs(probes, indexed, percent)


def _candidate_pairs(probes: DataFrame, indexed: DataFrame, percent: int) -> DataFrame:
    """Pair each line with ``other`` lines of equal or smaller size, and ``count`` shared words passing all filters.

    A true match has a total count of at least ``needed``. Pairs whose later line is already settled can be skipped.
    """
    overlap = _min_overlap("a.size", "b.size", percent)
    needed = f"least(1 + b.size div {WORDS_PER_EXTRA}, {overlap})"
    condition = f"""a.key = b.key AND {_may_match("a", "b", percent)}
        AND (a.size > b.size OR a.size = b.size AND a.line > b.line)
        AND least(abs(a.left), abs(b.left)) > {overlap} - {needed}
        AND (a.left < 0 AND (b.left < 0 OR a.doc_id > b.doc_id) OR b.left < 0 AND b.doc_id > a.doc_id) IS NOT TRUE"""
    # A sort-merge join scans a word's lines in contiguous memory, twice as fast here as following a hash chain.
    joined = probes.alias("a").join(indexed.alias("b").hint("merge"), F.expr(condition))
    pairs = joined.selectExpr(
        "a.line",
        "b.line AS other",
        "array(a.doc_id, b.doc_id) AS doc_ids",
        f"{needed} AS needed",
    )
    return pairs.groupBy(*_PAIR, "needed").count()


def _fetch_line_text(
    pairs: DataFrame, lines: DataFrame, texts: DataFrame, repeated: HotKeys
) -> DataFrame:
    """Return each ``line`` in the pairs with its ``place``, ``size`` and ``text``, once per row of its document."""
    line_ids = pairs.selectExpr("explode(array(line, other)) AS line").distinct()
    lookup = lines.join(line_ids, "line", "left_semi").groupBy(
        F.struct(*_DOCUMENT).alias("document")
    )
    lookup = materialize(
        lookup.agg(F.collect_list(F.struct("number", "line", "size")).alias("wanted")),
        "wanted-lines",
    )

    def attach_text(all_lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda line: line.withField(
                "text", _normalize_text(all_lines[line["number"]])
            ),
        )

    candidate_docs = skew_join(texts, lookup, ["document"], "inner", hot=repeated)
    line_texts = candidate_docs.select(
        *_DOCUMENT, F.inline(bind_once(F.split("text", "\n"), attach_text))
    )
    position = F.struct(F.col("doc_id").isNull().alias("is_last"), *_PLACE).alias(
        "place"
    )
    return line_texts.select("line", position, "size", "text")


def _is_match(percent: int) -> Column:
    """Check that a line comes after the other line and that their words meet the Jaccard threshold."""
    # The appended space adds an empty token to the other line, so empty tokens never count toward the difference.
    diff_size = "size(array_except(split(text, ' '), split(other_text || ' ', ' ')))"
    return F.expr(
        f"place > other_place AND {diff_size} * {100 + percent}L <= size * 100L - other_size * {percent}L"
    )


def _verify_pairs(pairs: DataFrame, line_texts: DataFrame, percent: int) -> DataFrame:
    """Verify candidate pairs and return the later ``line`` of each match, with its position."""
    # If the document ids do not determine which line is later, check the pair in both directions.
    forward = pairs.filter("(doc_ids[0] < doc_ids[1]) IS NOT TRUE").select(
        "line", "other"
    )
    pairs = forward.union(
        pairs.filter("(doc_ids[0] > doc_ids[1]) IS NOT TRUE").select("other", "line")
    )
    hot_lines, hot_others = find_hot_keys(pairs, [["line"], ["other"]])
    other_texts = line_texts.toDF("other", "other_place", "other_size", "other_text")
    candidates = skew_join(
        pairs, other_texts, ["other"], "inner", spread_by=["line"], hot=hot_others
    )
    if hot_lines:
        joined = skew_join(
            candidates,
            line_texts,
            ["line"],
            "inner",
            spread_by=["other"],
            hot=hot_lines,
        )
        matched = joined.filter(_is_match(percent)).select("line", "place").distinct()
    else:
        # A semi join stops at a line's first match, but needs all of that line's candidates in one task.
        candidates = candidates.withColumnRenamed("line", "later")
        matched = line_texts.join(
            candidates, F.expr("line = later") & _is_match(percent), "left_semi"
        )
    return matched.select("line", *(f"place.{name}" for name in _PLACE))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with near-duplicate lines removed, along with the removed line numbers."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir))
