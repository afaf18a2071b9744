"""Quality filter: a table of thresholds compiled into one Spark projection.

Every rule bounds one measure of a text.  The measures and the comparisons are
built-in SQL expressions, so the filter is a narrow scan of the text with no
shuffle and no user function.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.text import split_words, with_computed

#: Frequent function words of the languages that the stop-word rule knows.
STOP_WORDS = {
    "English": "the of and to in is that for with was are on at by be as this it from or an a",
    "German": "der die das und in zu den von mit ist auf für im nicht ein eine als auch dem des sich",
    "French": "de la le les des et en un une du est que qui dans pour par sur pas au avec ce il",
    "Spanish": "el los las que y en un una por con para del se no su al es lo como",
    "Italian": "di che è per non sono della il nel più gli",
    "Portuguese": "o os da do não uma com são mais das dos",
    "Dutch": "het een van op te dat niet zijn voor met er",
    "Polish": "w na nie się jest do że od jak po oraz",
    "Czech": "se je že ve pro jako ale byl by tak podle",
    "Swedish": "och att det som på är av inte för till ett",
    "Danish and Norwegian": "og er det til på ikke av af med har en",
    "Romanian": "și este din nu cu sau care mai la pe",
    "Turkish": "ve bir bu için ile da ne çok olarak daha",
    "Finnish": "ja on ei se että oli ovat kun mutta myös",
    "Hungarian": "az és hogy nem egy is meg van csak volt",
    "Indonesian": "yang dan di dengan untuk ini itu dari pada tidak",
}


@dataclass(frozen=True)
class Rule:
    """A text passes when ``low <= measure <= high``; an open end is None."""

    name: str
    measure: str
    low: float | None = None
    high: float | None = None


#: Measures are columns of ``measured``; ratios are per word, character or line.
RULES = (
    Rule("too_few_words", "n_words", low=50),
    Rule("repetitive", "repeat_word_ratio", high=0.5),
    Rule("odd_word_length", "mean_word_chars", low=2, high=20),
    Rule("symbols", "symbol_word_ratio", high=0.25),
    Rule("shouting", "exclamation_word_ratio", high=0.25),
    Rule("few_stop_words", "stop_word_ratio", low=0.02),  # null, and so passed, for texts in other scripts than Latin
    Rule("repeated_lines", "repeat_line_ratio", high=0.5),
)

_SYMBOLS = "#*$%&|<>"


def _count_of(text: Column, characters: str) -> Column:
    """How many of ``characters`` (all ASCII) ``text`` holds."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _neighbours(items: str, same: Callable[[Column, Column], Column], place: Callable[[Column], Column]) -> Column:
    """Places, rising, of the sorted ``items`` that are the ``same`` as the one before or after."""
    n = F.size(items)
    met = F.zip_with(
        F.slice(items, F.lit(1), F.greatest(n - 1, F.lit(0))),
        F.slice(items, F.lit(2), F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.when(same(a, b), F.array(place(a), place(b))),
    )
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(met))))


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the counts and ratios that rules can bound; ``docs`` may have no column of their names or with a leading ``_``, but ``_doc`` and ``_text``.

    Counts: ``n_words`` (runs of anything but ASCII white space), ``word_chars``,
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words inside a
    three-word window that the text holds at least twice).

    Windows meet by a hash that gives up the bits needed to number the text's words, and the words of those that meet
    are compared, so the count is exact for a text of any length.  A null text counts as empty; all counts of an empty text are 0
    and its ratios are 0.  ``stop_word_ratio`` is null where characters take one and a half bytes or more on average: such a text is in another script than
    Latin, and the words of ``STOP_WORDS`` say nothing about Russian or Chinese.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = with_computed(docs, _words=split_words(F.col(text))).withColumn("n_words", F.size("_words").cast("long"))
    bits = F.length(F.bin("n_words"))
    windows = F.transform(
        F.col("_words"),
        lambda word, i: F.when(
            i < F.col("n_words") - 2,
            F.call_function("shiftleft", F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)), F.col("_bits")).bitwiseOR(i.cast("long")),
        ),
    )
    rows = rows.withColumn("_bits", bits)
    rows = with_computed(rows, _windows=F.sort_array(F.array_compact(windows)))
    number = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_bits")) - 1
    meeting = _neighbours(
        "_windows", lambda a, b: F.call_function("shiftrightunsigned", a.bitwiseXOR(b), F.col("_bits")) == 0, lambda key: key.bitwiseAND(number).cast("int")
    )
    rows = with_computed(rows, _meeting=meeting)
    told = F.transform("_meeting", lambda i: F.struct(F.array_join(F.slice("_words", i + 1, F.lit(3)), " ").alias("words"), i.alias("at")))
    rows = with_computed(rows, _told=F.sort_array(told))
    rows = with_computed(rows, _at=_neighbours("_told", lambda a, b: a["words"] == b["words"], lambda window: window["at"]))
    n_at = F.size("_at")
    gaps = F.zip_with(
        F.slice("_at", F.lit(1), F.greatest(n_at - 1, F.lit(0))), F.slice("_at", F.lit(2), F.greatest(n_at - 1, F.lit(0))), lambda a, b: F.least(b - a, F.lit(3))
    )
    covered = F.when(n_at == 0, F.lit(0)).otherwise(F.aggregate(gaps, F.lit(3).cast("long"), lambda total, gap: total + gap))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    stop_words = sorted({word for words in STOP_WORDS.values() for word in words.split()})
    stops = F.filter(F.col("_words"), lambda word: F.lower(word).isin(*stop_words))
    rows = (
        rows.withColumn("n_repeat_words", covered.cast("long"))
        .withColumn("_lines", lines)
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", F.col("n_lines") - F.size(F.array_distinct("_lines")))
        .withColumn("word_chars", F.length(F.array_join("_words", "")).cast("long"))
        .withColumn("n_symbols", _count_of(body, _SYMBOLS))
        .withColumn("_stops", F.size(stops))
    )

    def per(count: Column, total: str) -> Column:
        return F.coalesce(F.try_divide(count, F.col(total)), F.lit(0.0))

    return rows.withColumns(
        {
            "mean_word_chars": per(F.col("word_chars"), "n_words"),
            "symbol_word_ratio": per(F.col("n_symbols"), "n_words"),
            "exclamation_word_ratio": per(_count_of(body, "!"), "n_words"),
            "stop_word_ratio": F.when(2 * F.octet_length(body) <= 3 * F.length(body), per(F.col("_stops"), "n_words")),
            "repeat_word_ratio": per(F.col("n_repeat_words"), "n_words"),
            "repeat_line_ratio": per(F.col("n_dup_lines"), "n_lines"),
        }
    ).drop("_words", "_bits", "_windows", "_meeting", "_told", "_at", "_lines", "_stops")


def failed(rule: Rule) -> Column:
    """Whether a measured row breaks ``rule``; a measure that is null breaks none."""
    ends = []
    if rule.low is not None:
        ends.append(F.col(rule.measure) < rule.low)
    if rule.high is not None:
        ends.append(F.col(rule.measure) > rule.high)
    return F.coalesce(reduce(or_, ends, F.lit(False)), F.lit(False))


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id``, the measures, ``failed_rules`` (names, in table order) and ``kept``."""
    names = F.array_compact(F.array(*[F.when(failed(rule), F.lit(rule.name)) for rule in rules]))
    return measured(docs.select("doc_id", "text")).withColumn("failed_rules", names).withColumn("kept", F.size("failed_rules") == 0).drop("text")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes every rule, columns unchanged."""
    wide = measured(docs.select(F.struct(*docs.columns).alias("_doc"), F.col("text").alias("_text")), "_text")
    return wide.where(~reduce(or_, map(failed, rules))).select("_doc.*")
