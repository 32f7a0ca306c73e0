"""Quality rules for documents, in DataFrame operations only.

Counts within each text (words, signs, repeated lines and phrases) reject the worst
texts. The others are judged by lines that recur across a host: a line found in more
than a share of the different texts of one source is boilerplate and does not count as
content, and a document left with too little of its own is rejected. As the limit is a
share, small and large hosts are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# A line is boilerplate in more than this share of a source's different texts, and in more than so many of them.
MAX_SHARE = 0.05
MAX_TEXTS = 3
# Share of a document's words that must lie outside boilerplate.
MIN_OWN_SHARE = 0.2

_PLACE_BITS = 20
# Parts that the lines of a large source are dealt to when they meet its limit.
_SALTS = 32


def word_array(text: Column) -> Column:
    """Words of ``text``: everything between ASCII white space, unchanged."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def _repeated_words(windows: Column) -> Column:
    """Words in windows of three whose hash occurs twice or more in the array ``windows``.

    Sorting hashes with their places brings equal ones together. Hash and place share
    one number while that keeps all hashes apart; otherwise pairs are sorted.
    """
    mask = (1 << _PLACE_BITS) - 1
    short = F.transform(windows, lambda h: F.shiftright(h, _PLACE_BITS))
    packs = (F.size(windows) <= mask) & (F.size(F.array_distinct(short)) == F.size(F.array_distinct(windows)))
    packed = F.transform(windows, lambda h, i: F.shiftleft(F.shiftright(h, _PLACE_BITS), _PLACE_BITS).bitwiseOR(i.cast("long")))
    by_number = F.transform(
        F.sort_array(packed), lambda x: F.struct(F.shiftright(x, _PLACE_BITS).alias("h"), x.bitwiseAND(F.lit(mask)).alias("i"))
    )
    by_pair = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.cast("long").alias("i"))))
    ordered = F.when(packs, by_number).otherwise(by_pair)
    twins = F.zip_with(ordered, F.slice(ordered, F.lit(2), F.size(windows)), lambda a, b: F.when(a.h == b.h, F.array(a.i, b.i)))
    places = F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda x: x.isNotNull()))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
    return F.aggregate(
        places,
        start,
        lambda s, i: F.struct((s.n + F.least(F.lit(3).cast("long"), i - s.last)).alias("n"), i.alias("last")),
        lambda s: s.n,
    )


def text_counts(docs: DataFrame, *keep: str) -> DataFrame:
    """Per document: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``; NULL has no words."""
    texts = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    step = texts.withColumns({"_words": word_array(F.col("_text")), "_lines": lines})

    def window(i: Column) -> Column:
        return F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2))

    step = step.withColumn(
        "_windows",
        F.when(F.size("_words") > 3, F.transform(F.sequence(F.lit(0), F.size("_words") - 3), window)).otherwise(F.array().cast("array<bigint>")),
    )
    differ = F.size(F.array_distinct("_windows")) == F.size("_windows")
    length = F.length("_text")
    return step.select(
        *keep,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", SPACE, "")).cast("long").alias("word_chars"),
        (length - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.when(differ, F.lit(0).cast("long")).otherwise(_repeated_words(F.col("_windows"))).alias("n_repeat_words"),
    )


def _with_copy(docs: DataFrame) -> DataFrame:
    """Documents with their ``host`` and ``copy``, a hash of the text."""
    return docs.select("doc_id", "text", F.coalesce("source", F.lit("")).alias("host"), F.xxhash64("text").alias("copy"))


def common_words(docs: DataFrame, max_texts: int = MAX_TEXTS, max_share: float = MAX_SHARE) -> DataFrame:
    """``n_common`` per ``doc_id``, ``host`` and ``copy``: words in lines that many different texts of its source have.

    Many are more than ``max_texts`` and more than the share ``max_share`` of all its texts.
    Lines are compared in lower case with single spaces. Copies of a text count once, so
    a document is not boilerplate for having been copied. Documents without such a
    line are left out; rows without a source form one host. ``copy`` is a hash of the
    text, which keeps texts apart that share an id; a row that is there twice counts once.
    """
    clean = F.lower(F.regexp_replace(F.btrim(F.col("line"), F.lit(SPACE)), SPACES, " "))
    lines = (
        _with_copy(docs.where("text is not null"))
        .select("doc_id", "host", "copy", F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .select("doc_id", "host", "copy", "place", clean.alias("line"))
        .where("line <> ''")
        .select("doc_id", "host", "copy", "place", F.xxhash64("line").alias("line"), F.size(F.split("line", " ")).alias("words"))
    )
    shared = lines.groupBy("host", "line", "copy").agg(F.lit(1).alias("one")).groupBy("host", "line").count().where(F.col("count") > max_texts)
    # Only sources whose share is above the least count have a limit of their own.
    limits = (
        _with_copy(docs.where("text is not null"))
        .groupBy("host", "copy")
        .agg(F.lit(1).alias("one"))
        .groupBy("host")
        .agg((F.count("one") * max_share).alias("limit"))
        .where(F.col("limit") > max_texts)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    )
    frequent = (
        shared.withColumn("salt", F.pmod("line", F.lit(_SALTS)).cast("int"))
        .join(limits, ["host", "salt"], "left")
        .where(F.col("limit").isNull() | (F.col("count") > F.col("limit")))
        .select("host", "line")
    )
    found = lines.join(frequent, ["host", "line"]).select("doc_id", "host", "copy", "place", "words").distinct()
    return found.groupBy("doc_id", "host", "copy").agg(F.sum("words").alias("n_common"))


def judge(docs: DataFrame, max_texts: int = MAX_TEXTS, min_own_share: float = MIN_OWN_SHARE, max_share: float = MAX_SHARE) -> DataFrame:
    """The counts of :func:`text_counts` with ``base_failed``, ``n_common`` and ``kept`` for every document."""
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    own = F.col("n_words") - F.col("n_common")
    return (
        text_counts(_with_copy(docs), "doc_id", "host", "copy")
        .withColumn("base_failed", failed)
        .join(common_words(docs, max_texts, max_share), ["doc_id", "host", "copy"], "left")
        .drop("host", "copy")
        .withColumn("n_common", F.coalesce("n_common", F.lit(0)))
        .withColumn("kept", ~F.col("base_failed") & (own >= min_own_share * F.col("n_words")))
    )
