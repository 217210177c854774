"""Free-text lines: tokens, windowed word counts and most frequent words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.functions.text import space_tokens
from tidewatch.operators.ordering import top_k
from tidewatch.sources import tables

LINES = "text_lines"


def words(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per space-separated token, with its 1-based position as ``pos``."""
    return (lines.select("*", F.posexplode(space_tokens(F.col(col))).alias("_pos", "word"))
            .withColumn("pos", (F.col("_pos") + 1).cast("int")).drop("_pos"))


def windowed_word_count(lines: DataFrame, ts: str = "ts", size: str = "5 seconds") -> DataFrame:
    """Occurrences of each word per tumbling window (word, window_start, window_end, n)."""
    tokens = lines.select(F.col(ts), F.explode(space_tokens(F.col("value"))).alias("word"))
    return (tokens.groupBy("word", F.window(ts, size).alias("w")).agg(F.count(F.lit(1)).alias("n"))
            .select("word", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n"))


def split_words_query(spark: SparkSession, base: str) -> DataFrame:
    """Every text line split into its tokens, one row per token."""
    return words(tables.read_table(spark, base, LINES, spread_out=True)).select("line_id", "pos", "word")


def windowed_word_count_query(spark: SparkSession, base: str) -> DataFrame:
    """Word occurrences per five-second window of event time."""
    return windowed_word_count(tables.read_table(spark, base, LINES, spread_out=True))


def top_words_per_window_query(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """The three most frequent words of each five-second window (ties by word)."""
    counts = windowed_word_count(tables.read_table(spark, base, LINES, spread_out=True))
    ranked = top_k(counts, ["window_start"], [F.col("n").desc(), F.col("word")], k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "word", "n")


def approx_top_words_query(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The twenty most frequent words over all lines.

    Counts are exact (a partially aggregated group-by), which is within any
    approximation tolerance; the top 20 is taken per partition and merged, so
    no single task sees the whole vocabulary.
    """
    tokens = tables.read_table(spark, base, LINES, spread_out=True).select(F.explode(space_tokens(F.col("value"))).alias("word"))
    return (tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.col("n").desc(), F.col("word")).limit(k))


# Expected results in DuckDB SQL.  DuckDB's string_split keeps trailing empty
# tokens, so the SQL strips trailing spaces first, as the tokenizer does.
_TOKENS_SQL = """
SELECT line_id, ts, t.pos AS pos, t.word AS word
FROM (SELECT line_id, ts, value, rtrim(value, ' ') AS s FROM text_lines) l,
     LATERAL (SELECT generate_subscripts(arr, 1) AS pos, unnest(arr) AS word
              FROM (SELECT CASE WHEN l.value = '' THEN [''] WHEN l.s = '' THEN []::VARCHAR[]
                                ELSE string_split(l.s, ' ') END AS arr)) t
"""

SPLIT_WORDS_SQL = f"SELECT line_id, CAST(pos AS INTEGER) AS pos, word FROM ({_TOKENS_SQL})"

WINDOWED_WORD_COUNT_SQL = f"""
SELECT word, make_timestamp((epoch_us(ts) // 5000000) * 5000000) AS window_start,
       make_timestamp((epoch_us(ts) // 5000000 + 1) * 5000000) AS window_end, count(*) AS n
FROM ({_TOKENS_SQL}) GROUP BY word, epoch_us(ts) // 5000000
"""

TOP_WORDS_PER_WINDOW_SQL = f"""
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, n FROM (
  SELECT window_start, word, n,
         row_number() OVER (PARTITION BY window_start ORDER BY n DESC, word COLLATE "C") AS rank
  FROM ({WINDOWED_WORD_COUNT_SQL})) WHERE rank <= 3
"""

APPROX_TOP_WORDS_SQL = f"""
SELECT word, count(*) AS n FROM ({_TOKENS_SQL}) GROUP BY word ORDER BY n DESC, word COLLATE "C" LIMIT 20
"""
