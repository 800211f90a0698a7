"""Line-first cleaning: drop lines that fail a rule, then reject documents that lose too much."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.columns import WORD, bind, free_name, words_of

SYMBOLS = r"[#*$%&|<>]"
# Phrases of page furniture and legal notices that carry no text of their own, in lower case.
BOILERPLATE = (
    "accept cookies", "accept all cookies", "cookie policy", "privacy policy", "terms of use",
    "terms of service", "sign up for", "subscribe to our", "click here", "enable javascript",
    "share on facebook", "share on twitter", "skip to content")
# Marks that end sentences or parts of them in any script: other punctuation without commas, quotes and signs.
STOPS = r"""[\p{Po}&&[^,'"@#&%*/\\¡¿§¶·•†‡‰‱′-‸※‧、，＂＃％＆＇＊／＠＼・･،٫٬٪؉؊]]"""
UNMARKED = r"[\p{IsThai}\p{IsLao}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Tham}\p{IsTai_Viet}]"  # scripts that may have no stops
WINDOW = 3  # words in a window that counts as repeated
PLACE_BITS = 28  # of a packed window: its place; the rest is taken from its hash


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words which occurs twice or more in ``words``.

    A sort of packed hashes finds the windows that may be repeated, a second one compares the words
    of those. So the work stays near the length of the text, also for texts of millions of words.
    """
    def window(i: Column) -> list[Column]:
        return [F.get(words, i + k).alias(f"w{k}") for k in range(WINDOW)]

    def twins(packed: Column) -> Column:
        """Packed windows whose hash another one has; neighbours differ in their low bits only."""
        pairs = F.filter(F.transform(packed, lambda x, i: F.when(F.shiftrightunsigned(
            x.bitwiseXOR(F.get(packed, i + 1)), PLACE_BITS) == 0, i)), F.isnotnull)
        return F.array_distinct(F.flatten(F.transform(pairs, lambda i: F.slice(packed, i + 1, 2))))

    places = F.when(F.size(words) >= WINDOW, F.sequence(F.lit(0), F.size(words) - WINDOW)).otherwise(
        F.array().cast("array<int>"))
    packed = F.sort_array(F.transform(places, lambda i: F.shiftleft(
        F.xxhash64(*window(i)), PLACE_BITS).bitwiseOR(i.cast("long"))))
    maybe = bind(packed, twins)
    spelled = F.sort_array(F.transform(maybe, lambda x: bind(
        x.bitwiseAND((1 << PLACE_BITS) - 1).cast("int"),
        lambda i: F.struct(F.struct(*window(i)).alias("words"), i.alias("at")))))
    found = bind(spelled, lambda s: F.filter(s, lambda x, i: x.words.eqNullSafe(F.get(s, i + 1).words)
                                             | x.words.eqNullSafe(F.get(s, i - 1).words)))
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.sort_array(F.transform(found, lambda x: x.at)), start, lambda a, at: F.struct(
        (a.n + at + WINDOW - F.greatest(a.end, at)).alias("n"), (at + WINDOW).alias("end")), lambda a: a.n)


def failed_rule(line: Column) -> Column:
    """The first rule that a line fails, or null.

    Boilerplate phrases must make up a quarter of a line, so that an article in one line may mention them.
    """
    size = F.length(line)
    furniture = bind(F.lower(line), lambda low: reduce(or_, [low.contains(x) for x in BOILERPLATE]) & (
        (F.length(low) - F.length(F.regexp_replace(low, "|".join(BOILERPLATE), ""))) * 4 >= F.length(low)))
    barred = reduce(or_, [line.contains(x) for x in "|•›»"])
    return (F.when(barred & (F.regexp_count(line, F.lit(r"[|•›»]")) * 24 > size), "navigation")
            .when(F.regexp_count(line, F.lit(SYMBOLS)) * 12 > size, "symbols")
            .when((size > 20) & ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}"), "shouting")
            .when(furniture, "boilerplate")
            .when((size > 240) & ~line.rlike(STOPS) & (F.regexp_count(line, F.lit(UNMARKED)) * 2 < size), "punctuation"))


def clean_lines(docs: DataFrame, min_words: int = 50, max_repeated: float = 0.5,
                min_left: float = 0.5) -> DataFrame:
    """Clean the ``text`` of documents line by line and say which documents to keep.

    Lines that fail a rule for punctuation, navigation or boilerplate are removed. A document is kept
    if it has ``min_words`` words, if repeated windows cover at most ``max_repeated`` of them, and if
    the lines that remain hold at least ``min_left`` of its characters.

    Returns the columns of ``docs`` with ``clean_text``, ``rules`` (of the lines removed), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` and ``kept``. A
    null text counts as one without words and is not kept. Equal texts get equal results. Input
    columns of these names are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    judged, measured = free_name(docs, "judged"), free_name(docs, "measured")
    lines = F.transform(F.split(text, "\n"), lambda x: F.struct(x.alias("line"), failed_rule(x).alias("rule")))
    full = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    left = F.array_join(F.transform(F.filter(judged, lambda x: x.rule.isNull()), lambda x: x.line), "\n")
    in_words = bind(words_of(F.col("text")), lambda words: F.struct(
        F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("chars"),
        repeated_words(words).alias("repeated")))
    checked = docs.withColumns({judged: lines, measured: in_words}).withColumns({
        "n_words": F.col(measured).n.cast("long"),
        "word_chars": F.col(measured).chars.cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": bind(full, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col(measured).repeated.cast("long"),
        "rules": F.array_compact(F.transform(judged, lambda x: x.rule)),
        "clean_text": F.when(F.exists(judged, lambda x: x.rule.isNotNull()), left).otherwise(F.col("text")),
    })
    base_failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return checked.withColumn("base_failed", base_failed).withColumn(
        "kept", ~F.col("base_failed") & (F.length("clean_text") >= min_left * F.length("text"))) \
        .drop(judged, measured)
