"""Text-quality rules whose limits come from the corpus itself.

Every measure of a document is compared with what is usual for its language
and source. Only DataFrame expressions run, so the texts never leave the JVM.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackhop.llm.common import read_table
from trackhop.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# The measures with adaptive limits: each with the least distance from the
# median that counts as unusual, however alike a source's documents are.
MEASURES = {"symbol_share": 0.05, "duplicate_line_share": 0.34, "word_length": 3.0}
SPREADS = 6.0
MIN_GROUP = 100
SKETCH_SIZE = 1024


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    Words end at ASCII white space. ``n_dup_lines`` counts lines with a word
    that equal an earlier line, ``n_repeat_words`` the words inside 5-word
    windows that occur twice or more in the text. A null text has no words.

    Each step is a projection of its own whose columns the next one uses more
    than once; the optimizer then keeps them apart and computes each array once.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    word_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    df = docs.select(
        "*",
        F.expr(f"regexp_extract_all(coalesce(`{text_col}`, ''), r'{WORD}', 0)").alias("_words"),
        word_lines.alias("_lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
    )
    word = lambda i, k: F.get("_words", i + k)
    windows = F.transform(
        F.slice("_words", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *(word(i, k) for k in range(1, WINDOW))),
    )
    df = df.select(
        *docs.columns,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("_windows"),
    )
    # Sorted by hash, equal windows are neighbours; texts without any skip the sort.
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_placed", F.when(repeats, placed)).drop("_windows")
    same = lambda x, i: F.coalesce(x["h"] == F.get("_placed", i)["h"], F.lit(False))
    again = F.filter("_placed", lambda x, i: same(x, i - 1) | same(x, i + 1))
    df = df.withColumn("_starts", F.sort_array(F.transform(again, lambda x: x["at"]))).drop("_placed")
    covered = F.transform(
        "_starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW)))
    )
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda s, x: s + x)
    return df.withColumn("n_repeat_words", F.coalesce(total, F.lit(0))).drop("_starts")


def _with_measures(df: DataFrame) -> DataFrame:
    share = lambda part, whole: F.round(F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0)), 4)
    return df.withColumns(
        {
            "base_failed": (F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
            "symbol_share": share("n_symbols", "word_chars"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"),
            "word_length": share("word_chars", "n_words"),
        }
    )


def adaptive_limits(measured: DataFrame, keys: tuple[str, str] = ("lang", "source")) -> DataFrame:
    """Upper limits of each measure per language and source, from quantile sketches.

    One KLL sketch per group and measure is built where the rows are and merged
    over tasks, so a source with a third of all rows costs one sketch per task.
    The groups' sketches merge once more into one per language, which stands in
    for groups of fewer than ``MIN_GROUP`` documents. The limit is the median
    plus ``SPREADS`` times the distance from the median to the upper quartile.
    """
    lang, source = keys
    sketches = measured.groupBy(lang, source).agg(
        F.count("*").alias("n"),
        *(F.kll_sketch_agg_double(F.col(m), F.lit(SKETCH_SIZE)).alias(m) for m in MEASURES),
    )
    by_lang = sketches.groupBy(lang).agg(*(F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES))
    by_lang = by_lang.withColumnRenamed(lang, "_lang")
    both = sketches.join(by_lang, F.col(lang).eqNullSafe(F.col("_lang")))

    def limit(m: str, least: float) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(m)).otherwise(F.col(f"all_{m}"))
        at = lambda q: F.kll_sketch_get_quantile_double(sketch, F.lit(q))
        return (at(0.5) + F.greatest(F.lit(least), SPREADS * (at(0.75) - at(0.5)))).alias(f"max_{m}")

    return both.select(lang, source, *(limit(m, least) for m, least in MEASURES.items()))


def judge_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keys: tuple[str, str] = ("lang", "source")
) -> DataFrame:
    """One row per document: id, counts, ``base_failed`` and ``kept``.

    Fixed rules reject texts of fewer than ten words and texts with over a
    fifth of their words in repeated windows. The others are kept if no measure
    exceeds the limit of their language and source. Null languages and sources
    form groups of their own; repeated rows are judged as often as given.
    """
    rows = docs.select(
        F.col(id_col).alias("_id"), *(F.col(k).alias(f"_{i}") for i, k in enumerate(keys)), F.col(text_col).alias("_text")
    ).withColumn("n_lines", F.size(F.split("_text", "\n")))
    measured = checkpointed(_with_measures(with_counts(rows, "_text")).drop("_text"))
    limits = adaptive_limits(measured.where("NOT base_failed"), ("_0", "_1"))
    # Groups are told apart without nulls, so that the join has plain keys.
    group = lambda a, b: F.to_json(F.struct(F.col(a), F.col(b)))
    limits = limits.select(group("_0", "_1").alias("_group"), *(f"max_{m}" for m in MEASURES))
    within = reduce(Column.__and__, (F.col(m) <= F.col(f"max_{m}") for m in MEASURES))
    judged = measured.withColumn("_group", group("_0", "_1")).join(limits, "_group", "left")
    return judged.select(
        F.col("_id").alias(id_col),
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"),
        *MEASURES,
    )


def keep_good_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keys: tuple[str, str] = ("lang", "source")
) -> DataFrame:
    """The documents that pass, with their columns as they are.

    Rows without an id can't be told apart and stay.
    """
    rejected = judge_documents(docs, id_col, text_col, keys).where("NOT kept").select(id_col).distinct()
    return docs.join(rejected, id_col, "left_anti").select(docs.columns)


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its quality counts and whether it is kept."""
    return judge_documents(read_table(spark, folder, "documents"))
