"""Word frequencies over text lines.

A raw token is a maximal run of characters other than space, tab, LF, VT, FF and CR;
other Unicode spaces are ordinary characters.  Normalising deletes everything outside
ASCII letters and digits and lower-cases the rest ('e-mail' gives 'email', 'été'
gives 't').  Tokenising is ``split`` + ``explode`` inside the JVM, and counting is a
hash aggregate whose map-side step collapses frequent words before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate raw tokens.
WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"
LEADING_WHITESPACE = "^" + WHITESPACE_RUN
NOT_ASCII_ALNUM = "[^a-zA-Z0-9]"


def _token_array(line: str = "line"):
    # Leading white space would give an empty first element; strip it so that
    # positions count real tokens only.  A trailing run leaves an empty last element.
    return F.split(F.regexp_replace(F.col(line), LEADING_WHITESPACE, ""), WHITESPACE_RUN)


def tokenize_text(text_lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One row per raw token occurrence: ``keep`` columns, ``pos`` among the line's tokens, ``word``."""
    return (text_lines.select(*keep, F.posexplode(_token_array()).alias("pos", "word"))
            .where(F.col("word") != ""))


def raw_words(text_lines: DataFrame) -> DataFrame:
    """One row per raw token occurrence, column ``word``.

    Positions are not needed here, so the line is split as it is and the empty
    strings that leading or trailing separators leave are dropped.
    """
    return (text_lines.select(F.explode(F.split(F.col("line"), WHITESPACE_RUN)).alias("word"))
            .where(F.col("word") != ""))


def normalize_word(word: str = "word"):
    return F.lower(F.regexp_replace(F.col(word), NOT_ASCII_ALNUM, ""))


def normalize_tokens(tokens: DataFrame) -> DataFrame:
    """Normalised form of each token; tokens that become empty are dropped, other columns kept."""
    return tokens.withColumn("word", normalize_word()).where(F.col("word") != "")


# Characters that are neither ASCII letters or digits nor token separators.
NOT_ALNUM_OR_SEPARATOR = "[^a-zA-Z0-9 \\t\\n\\x0B\\f\\r]"


def clean_words(text_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per normalised word occurrence: ``keep`` columns and ``word``.

    Deleting every character that is neither a letter, a digit nor a separator from
    the whole line, then lower-casing and splitting, yields exactly the normalised
    tokens: separators stay where they were, and a token that normalises to nothing
    leaves only adjacent separators behind.  That is one regular expression per line
    instead of one per token.
    """
    kept = F.lower(F.regexp_replace(F.col("line"), NOT_ALNUM_OR_SEPARATOR, ""))
    return (text_lines.select(*keep, F.explode(F.split(kept, WHITESPACE_RUN)).alias("word"))
            .where(F.col("word") != ""))


def word_postings(text_lines: DataFrame) -> DataFrame:
    """Files that hold each normalised word: ``n`` occurrences there, the first on ``first_line_no``."""
    return clean_words(text_lines, ("file_name", "line_no")).groupBy("word", "file_name").agg(
        F.count("*").alias("n"), F.min("line_no").alias("first_line_no"))


def text_search_index(postings: DataFrame, text_lines: DataFrame) -> DataFrame:
    """The postings with ``score``, n * ln(all files / files with the word).

    ``postings`` are those of ``text_lines``; they are read twice, so store them first.  The
    number of files joins back by word, so a word that every file holds is split like any
    skewed join key.
    """
    files = postings.groupBy("word").agg(F.count("*").alias("files"))
    everywhere = text_lines.select(F.count_distinct("file_name")).scalar()
    score = F.col("n") * F.log(everywhere / F.col("files"))
    return postings.join(files, "word").select("word", "file_name", "n", "first_line_no", score.alias("score"))


def word_pairs(text_lines: DataFrame) -> DataFrame:
    """(first_word, second_word, n) for all normalised words that are neighbours in a line."""
    kept = F.lower(F.regexp_replace(F.col("line"), NOT_ALNUM_OR_SEPARATOR, ""))
    words = text_lines.select(F.filter(F.split(kept, WHITESPACE_RUN), lambda w: w != "").alias("words")).where(F.size("words") > 1)
    pairs = F.arrays_zip(F.slice("words", 1, F.size("words") - 1).alias("first_word"), F.slice("words", 2, F.size("words") - 1).alias("second_word"))
    return words.select(F.inline(pairs)).toDF("first_word", "second_word").groupBy("first_word", "second_word").agg(F.count("*").alias("n"))


def text_phrases(pairs: DataFrame, min_count: int = 2, min_score: float = 10.83) -> DataFrame:
    """Word pairs that follow each other more often than chance explains.

    ``pairs`` are those of ``word_pairs``; they are read several times, so store them first.
    ``score`` is the log-likelihood ratio of the pair against independent words; 10.83 is
    passed by chance once in a thousand pairs.
    """
    firsts = pairs.groupBy("first_word").agg(F.sum("n").cast("double").alias("row"))
    seconds = pairs.groupBy("second_word").agg(F.sum("n").cast("double").alias("column"))
    total = pairs.select(F.sum("n").cast("double")).scalar()
    found = pairs.where(F.col("n") >= min_count).join(firsts, "first_word").join(seconds, "second_word").withColumn("total", total)
    n, row, column, every = (F.col(c) for c in ("n", "row", "column", "total"))

    def part(seen: Column, of_row: Column, of_column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * every / (of_row * of_column))).otherwise(0.0)

    score = 2 * (part(n, row, column) + part(row - n, row, every - column) + part(column - n, every - row, column)
                 + part(every - row - column + n, every - row, every - column))
    return found.where(n * every > row * column).select("first_word", "second_word", "n", score.alias("score")).where(F.col("score") >= min_score)


def word_count(text_lines: DataFrame, normalize: bool = True, min_count: int = 1) -> DataFrame:
    """(word, n) over all lines, normalised or raw, keeping words seen at least ``min_count`` times."""
    words = clean_words(text_lines) if normalize else raw_words(text_lines)
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count) if min_count > 1 else counts
