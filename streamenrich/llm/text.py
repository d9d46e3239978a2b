"""Column expressions on whole texts, shared by the operators.

A word is a run of characters other than the six ASCII white-space characters. All expressions run
in the JVM, and a null text counts as an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamenrich.session import new_run_dir

SPACES = r"[ \t-\r]+"

#: The most frequent function words of the languages of the corpus, in lower case.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on are as with be at this have from or by not "
          "but he they you his which",
    "fr": "le la les de des du et en un une est que qui dans pour pas au sur par avec il ne se ce",
    "de": "der die das und in den von zu mit sich des auf für ist im dem nicht ein eine als auch "
          "an er es",
    "es": "el la los las de que y en un una del se por con no para al es lo como su más",
}


def read_documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df``, written once as Parquet under the session's checkpoint folder and read from there.

    For wide results with many rows: the columns are compressed, unlike those of a checkpoint.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole(text: Column | str) -> Column:
    """The text, or an empty one for a null."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def words(text: Column | str) -> Column:
    """All words of a text, in order."""
    return F.array_remove(F.split(whole(text), SPACES), "")


def ratio(part: Column, total: Column) -> Column:
    """``part / total`` as a double, 0 when the total is 0."""
    return F.when(total > 0, part.cast("double") / total).otherwise(F.lit(0.0))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def stop_word_count(word_list: Column) -> Column:
    """How many words are stop words of any language, in lower case."""
    known = sorted({w for line in STOP_WORDS.values() for w in line.split()})
    return F.size(F.filter(word_list, lambda w: w.isin(known)))


def lines(text: Column | str) -> Column:
    """The lines of a text that hold a word."""
    return F.filter(F.split(whole(text), "\n"), lambda x: x.rlike(r"[^ \t-\r]"))


def plain_counts(text: str, word_list: str, line_list: str) -> dict[str, Column]:
    """Counts over a whole text, given columns that hold it, its words and its lines."""
    counts = {
        "n_words": F.size(word_list),
        "word_chars": F.length(F.array_join(word_list, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(line_list),
        "n_dup_lines": F.size(line_list) - F.size(F.array_distinct(line_list)),
        "n_stop_words": stop_word_count(F.col(word_list)),
        "n_shouts": F.regexp_count(text, F.lit("!")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
