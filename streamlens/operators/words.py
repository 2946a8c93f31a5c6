"""Word operators over a stream or table of text lines.

Input frames carry ``line_id``, ``stamped_at`` and ``value``.  Tokens come
from :func:`streamlens.functions.text.split_words` (single-space split).
All operators work unchanged on streaming DataFrames unless noted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import is_blank, longer_than, split_words, token_count
from streamlens.operators.ranking import top_n
from streamlens.operators.windows import hour_of


def distinct_lines(lines: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per line id; redelivered copies are identical, any one serves.

    A stream remembers the ids only.  A table is aggregated by hash over whole
    rows, which needs no sorting of texts.
    """
    return lines.dropDuplicates([key]) if lines.isStreaming else lines.distinct()


def words(lines: DataFrame, *keep: str | Column) -> DataFrame:
    """One row per token occurrence in column ``word`` (plus ``keep`` columns)."""
    return lines.select(*keep, F.explode(split_words("value")).alias("word"))


def line_tokens(lines: DataFrame) -> DataFrame:
    """``line_id, position, word``: every token with its 0-based position."""
    return lines.select(
        "line_id", F.posexplode(split_words("value")).alias("position", "word"))


def word_counts(lines: DataFrame) -> DataFrame:
    """``word, count``: occurrences of every distinct token."""
    return words(lines).groupBy("word").count()


def frequent_prefixed_words(lines: DataFrame, prefix: str = "A",
                            more_than: int = 5) -> DataFrame:
    """``word, count`` for tokens starting with ``prefix`` (case-sensitive,
    literal) seen strictly more than ``more_than`` times.

    The prefix test is applied before counting, so only matching tokens are
    shuffled and kept in streaming state; the count threshold, which needs
    the total, is applied after.
    """
    matching = words(lines).where(F.col("word").startswith(prefix))
    return matching.groupBy("word").count().where(F.col("count") > more_than)


def word_counts_by_stamp(lines: DataFrame) -> DataFrame:
    """``word, ingested_at, count`` per token and line stamp."""
    return (words(lines, "stamped_at")
            .groupBy("word", F.col("stamped_at").alias("ingested_at")).count())


def hourly_word_counts(lines: DataFrame) -> DataFrame:
    """``hour, word, count`` per UTC hour of the stamp and token."""
    return words(lines, hour_of("stamped_at").alias("hour")).groupBy("hour", "word").count()


def trending_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` words of each hour whose count rose most against the hour before.

    Takes ``hour, word, count``; each count also goes to the next hour as its
    ``previous``, so both meet in one aggregation.
    """
    zero = F.lit(0).cast("bigint")
    now = F.struct("hour", F.col("count"), zero.alias("previous"))
    later = F.struct((F.col("hour") + F.expr("interval 1 hour")).alias("hour"), zero.alias("count"), F.col("count").alias("previous"))
    both = (counts.select("word", F.explode(F.array(now, later)).alias("x")).groupBy("x.hour", "word")
            .agg(F.sum("x.count").alias("count"), F.sum("x.previous").alias("previous")).where("count > previous"))
    rank = F.expr("row_number() over (partition by hour order by count - previous desc, word)").cast("int")
    return both.withColumn("rank", rank).where(F.col("rank") <= n).select("hour", "rank", "word", "count", "previous")


def stamped_long_words(lines: DataFrame, longer: int = 3) -> DataFrame:
    """Distinct ``word, ingested_at`` pairs for tokens longer than ``longer``
    code points.  Written as an aggregate so a stream can emit it in
    complete mode."""
    toks = words(lines, "stamped_at").where(longer_than("word", longer))
    return (toks.groupBy("word", F.col("stamped_at").alias("ingested_at"))
            .agg(F.count(F.lit(1)).alias("_n")).drop("_n"))


def watermarked_lines(lines: DataFrame, delay: str) -> DataFrame:
    """Distinct lines under a watermark on the stamp, which also lets the
    stream forget the lines it has passed."""
    return lines.withWatermark("stamped_at", delay).dropDuplicates(["line_id", "stamped_at"])


def watermarked_long_words(lines: DataFrame, longer: int = 3,
                           delay: str = "1 second") -> DataFrame:
    """``word, ingested_at`` pairs like :func:`stamped_long_words`, but each
    pair is emitted once final: a one-second watermark on the stamp closes
    a pair and drops late lines (append output mode)."""
    toks = (watermarked_lines(lines, delay)
            .select(F.col("stamped_at").alias("ingested_at"),
                    F.explode(split_words("value")).alias("word"))
            .where(longer_than("word", longer)))
    return (toks.groupBy("word", "ingested_at")
            .agg(F.count(F.lit(1)).alias("_n")).select("word", "ingested_at"))


LONG_WORD_OCCURRENCES_SQL = """
SELECT line_id, position, word, stamped_at AS ingested_at
FROM {view} LATERAL VIEW posexplode(split(value, ' ', -1)) t AS position, word
WHERE char_length(word) > {longer}
"""


def long_word_occurrences(lines: DataFrame, view: str, longer: int = 3) -> DataFrame:
    """Every occurrence of a token longer than ``longer`` code points, with
    its line, position and stamp, written as SQL over ``lines`` registered
    as temporary view ``view`` (works on a stream as well as a table)."""
    lines.createOrReplaceTempView(view)
    return lines.sparkSession.sql(LONG_WORD_OCCURRENCES_SQL.format(view=view, longer=longer))


def first_seen_words(lines: DataFrame) -> DataFrame:
    """``word, first_line_id, first_stamped_at``: the first line (smallest
    line id) holding each token, with that line's stamp."""
    toks = words(lines, "line_id", "stamped_at")
    return toks.groupBy("word").agg(F.min("line_id").alias("first_line_id"),
                                    F.min_by("stamped_at", "line_id").alias("first_stamped_at"))


def top_words(counts: DataFrame, n: int = 20) -> DataFrame:
    """``rank, word, count``: the ``n`` most frequent words, ties by word."""
    return top_n(counts, "word", n)


def ingest_lines(lines: DataFrame) -> DataFrame:
    """``line_id, stamped_at, value, tokens, blank`` for landing a line table."""
    return lines.select(
        "line_id", "stamped_at", "value",
        token_count("value").cast("int").alias("tokens"),
        is_blank("value").alias("blank"),
    )


def word_window_counts(lines: DataFrame, size: str = "10 seconds",
                       slide: str = "5 seconds") -> DataFrame:
    """``window_start, window_end, word, count`` over sliding stamp windows."""
    toks = words(lines, "stamped_at")
    return (toks.groupBy(F.window("stamped_at", size, slide).alias("w"), "word").count()
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "word", "count"))


def finalised_window_counts(lines: DataFrame, size: str = "10 seconds",
                            slide: str = "5 seconds",
                            delay: str = "1 second") -> DataFrame:
    """Per-window word counts for append mode: a window's counts are emitted
    once the watermark (max stamp minus ``delay``) passes its end; later
    rows for it are dropped."""
    toks = words(watermarked_lines(lines, delay), "stamped_at")
    return (toks.groupBy(F.window("stamped_at", size, slide).alias("w"), "word").count()
            .select(F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "word", "count"))


def running_word_counts(lines: DataFrame) -> DataFrame:
    """Running counts for update mode: each trigger emits the words whose
    count changed in it, with their new totals."""
    return word_counts(lines)


def clock_stamped_words(lines: DataFrame) -> DataFrame:
    """Distinct ``word, ingested_at`` pairs, stamped with the wall-clock time
    of the micro-batch (``current_timestamp`` is fixed within a batch)."""
    toks = lines.select(F.explode(split_words("value")).alias("word"),
                        F.current_timestamp().alias("ingested_at"))
    return (toks.groupBy("word", "ingested_at").agg(F.count(F.lit(1)).alias("_n"))
            .select("word", "ingested_at"))
