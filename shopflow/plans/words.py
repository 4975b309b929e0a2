"""Word frequencies over text lines.

Tokens are exploded from each line and counted with a partially aggregated group-by, so a very
frequent word costs one partial count per task. Long lines are tokenized whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.functions.text import normalized_tokens, raw_tokens
from shopflow.operators.joins import attach_scalar
from shopflow.operators.ranking import top_k, top_n_per_key


def word_count(lines: DataFrame) -> DataFrame:
    """Occurrences of each token between ASCII white space, compared exactly."""
    return (lines.select(F.explode(raw_tokens("value")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count_normalized(lines: DataFrame) -> DataFrame:
    return (lines.select(F.explode(normalized_tokens("value")).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")))


def word_count_per_file(lines: DataFrame) -> DataFrame:
    return (lines.select("file_name", F.explode(normalized_tokens("value")).alias("word"))
            .groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("n")))


def top_words(lines: DataFrame, k: int = 20) -> DataFrame:
    return top_k(word_count_normalized(lines), [F.col("n").desc(), F.col("word").asc()], k) \
        .select("position", "word", "n")


def keywords_per_file(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words of each file that tell it best from the others, from its word counts.

    A word weighs its occurrences in the file times the logarithm of how rare it is among files.
    Weights that are equal to nine decimals tie; the word that sorts first goes first.
    """
    files = counts.agg(F.countDistinct("file_name").alias("files"))
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("found_in"))
    rare = attach_scalar(spread, files).where(F.col("found_in") < F.col("files"))
    scored = counts.join(rare, "word").withColumn(
        "score", F.col("n") * F.log(F.col("files") / F.col("found_in")))
    best = top_n_per_key(scored, ["file_name"], [F.round("score", 9).desc(), F.col("word")], k,
                         "rank")
    return best.select("file_name", "word", "n", "score", F.col("rank").cast("int").alias("rank"))


WORD_COUNT_SQL = r"""
SELECT word, COUNT(*) AS n
FROM (SELECT UNNEST(regexp_split_to_array(value, '[ \t\n\r\f\v]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY 1
"""

_NORMALIZED_WORDS_SQL = r"""
SELECT file_name, regexp_replace(tok, '^\pP+|\pP+$', '', 'g') AS word
FROM (SELECT file_name,
             UNNEST(regexp_split_to_array(lower(nfc_normalize(value)),
               '[\t\n\v\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'))
               AS tok
      FROM text_lines)
"""

WORD_COUNT_NORMALIZED_SQL = (
    "SELECT word, COUNT(*) AS n FROM (" + _NORMALIZED_WORDS_SQL + ") WHERE word <> '' GROUP BY 1")

WORD_COUNT_PER_FILE_SQL = (
    "SELECT file_name, word, COUNT(*) AS n FROM (" + _NORMALIZED_WORDS_SQL
    + ") WHERE word <> '' GROUP BY 1, 2")

TOP_WORDS_SQL = (
    "SELECT ROW_NUMBER() OVER (ORDER BY n DESC, word) AS position, word, n FROM ("
    + WORD_COUNT_NORMALIZED_SQL + ") ORDER BY position LIMIT 20")

KEYWORDS_PER_FILE_SQL = (
    "WITH c AS (" + WORD_COUNT_PER_FILE_SQL + "),\n"
    "f AS (SELECT word, COUNT(*) AS found_in FROM c GROUP BY 1),\n"
    "s AS (SELECT file_name, word, n, n * ln(\n"
    "        (SELECT COUNT(DISTINCT file_name) FROM c) / found_in) AS score FROM c JOIN f USING (word))\n"
    "SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY file_name ORDER BY ROUND(score, 9) DESC, word)\n"
    "               AS INTEGER) AS rank\n"
    "FROM s WHERE score > 0 QUALIFY rank <= 10\n")
