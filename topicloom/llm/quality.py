"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

There is no shuffle and no user function. The kinds of rule follow Rae et al., "Scaling Language Models", 2021.
"""

from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    ltrim,
    octet_length,
    replace,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from topicloom.llm.frames import rename_by_position, with_struct_fields, column_index


class Rule(NamedTuple):
    """A text passes if the count ``signal``, divided by the count ``per`` if given, lies within the bounds."""

    name: str
    signal: str
    per: str | None = None
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("too_short", "n_words", least=50),
    Rule("repeated_phrases", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=3, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.04),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", "n_lines", most=0.3),
)

# The commonest function words of English, French, German and Spanish, one language per line.
STOP_WORDS = tuple("""
    the of and to a in is it that for was on with as be by this are at from have not
    de la le et les des en un du une que est pour qui dans au par pas sur avec
    der die und in den von zu das sich mit auf des für im ist dem nicht ein eine als
    de la que el en y los se las del por un con no una es para al su lo
    """.split())

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_stop_words",
    "n_lines",
    "n_bullet_lines",
    "n_ellipsis_lines",
)

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` uses it. The optimizer may copy a column into a loop."""
    return transform(array(value), body)[0]


def _count_characters(text: Column, characters: str) -> Column:
    """How many characters of ``text`` are among these ASCII ``characters``."""
    rest = text
    for character in characters:
        rest = replace(rest, lit(character))
    return octet_length(text) - octet_length(rest)


def _filter_duplicates_by_key(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """The ``values`` that share their ``key`` with another. Sorting them must put equal keys side by side."""

    def beside_a_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda own, n: key(own).isin(
                key(get(ordered, n - 1)), key(get(ordered, n + 1))
            ),
        )

    return _let(sort_array(values), beside_a_twin)


def _count_repeated_trigram_words(words: Column) -> Column:
    """How many words lie in three consecutive words that occur twice.

    Triples are first sorted as numbers: 32 bits of their hash, then their place. Only the few whose hash recurs are
    spelt out and compared.
    """

    def triple(at: Column) -> list[Column]:
        return [words[at], words[at + 1], words[at + 2]]

    places = sequence(lit(0), size(words) - 3)
    numbers = transform(
        places, lambda at: shiftleft(xxhash64(*triple(at)), 32).bitwiseOR(at)
    )
    recurring = _filter_duplicates_by_key(
        numbers, lambda number: shiftright(number, 32)
    )
    suspects = transform(
        recurring, lambda number: number.bitwiseAND(2**32 - 1).cast("int")
    )
    spelt = transform(
        suspects,
        lambda at: struct(concat_ws(" ", *triple(at)).alias("words"), at.alias("at")),
    )
    starts = _filter_duplicates_by_key(spelt, lambda suspect: suspect["words"])["at"]
    covered = array_distinct(
        flatten(transform(starts, lambda at: array(at, at + 1, at + 2)))
    )
    return when(size(words) > 3, size(covered)).otherwise(0)


def _compute_signals(text: Column, stop_words: Sequence[str]) -> Column:
    """A struct of all ``SIGNALS``."""
    spellings = sorted(
        {spelling for word in stop_words for spelling in (word, word.capitalize())}
    )

    def measure(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_characters(text, _SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(words),
            "n_stop_words": size(F.filter(words, lambda word: word.isin(spellings))),
            "n_lines": size(lines),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: ltrim(line).substr(1, 1).isin(*"-*•"))
            ),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(*(counts[name].cast("long").alias(name) for name in SIGNALS))

    all_words = array_remove(split(text, f"[{_SPACE}]"), "")
    worded_lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return _let(
        all_words, lambda words: _let(worded_lines, lambda lines: measure(words, lines))
    )


def _ends_with_ellipsis(line: Column) -> Column:
    return _let(
        rtrim(line, lit(" \t\r")),
        lambda bare: bare.endswith("...") | bare.endswith("…"),
    )


def _violates_rule(rule: Rule, signals: Column) -> Column:
    """Whether ``signals`` break the rule. A ratio over zero breaks none."""
    unknown = {rule.signal, rule.per or rule.signal} - set(SIGNALS)
    if unknown:
        raise ValueError(
            f"rule {rule.name} names no signal: {', '.join(sorted(unknown))}"
        )
    value = try_divide(signals[rule.signal], signals[rule.per] if rule.per else lit(1))
    return coalesce((value < lit(rule.least)) | (value > lit(rule.most)), lit(False))


def assess_quality(
    docs: DataFrame,
    rules: Iterable[Rule] = RULES,
    stop_words: Sequence[str] = STOP_WORDS,
    text: str = "text",
) -> DataFrame:
    """Add the ``SIGNALS``, the names of the ``failed_rules``, and ``kept`` (none failed) to every row.

    Words are separated by ASCII white space, and lines are the pieces between line feeds that hold a word.

    * ``word_chars``: the code points in words. ``n_symbols``: the characters among ``#*$%&|<>``.
    * ``n_dup_lines``: the lines equal to an earlier one.
    * ``n_repeat_words``: the words in any three consecutive words that the text holds twice, the first included.
    * ``n_stop_words``: the words that are one of ``stop_words``, as given or capitalised. The default list covers four
      languages; for others, pass their words or leave the rule out.

    A null text counts as empty: all signals are 0. A value on a bound passes. Each row is judged alone and in full,
    so repeated rows get equal results and an empty table stays empty. New columns replace any of the same names;
    other columns are left as they are.
    """
    table = [Rule(*rule) for rule in rules]

    def judge(signals: Column) -> Column:
        names = array(
            *(when(_violates_rule(rule, signals), rule.name) for rule in table)
        ).cast("array<string>")
        failed = array_compact(names)
        measured = (signals[name].alias(name) for name in SIGNALS)
        return struct(
            *measured, failed.alias("failed_rules"), (size(failed) == 0).alias("kept")
        )

    return with_struct_fields(
        docs,
        text,
        lambda given: _let(
            _compute_signals(coalesce(given, lit("")), stop_words), judge
        ),
    )


def drop_low_quality(
    docs: DataFrame, rules: Iterable[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """The rows that :func:`assess_quality` keeps, unchanged and with all their columns."""
    placed = rename_by_position(docs)
    assessed = assess_quality(
        placed, rules, text=placed.columns[column_index(docs, text)]
    )
    return assessed.filter("kept").select(*placed.columns).toDF(*docs.columns)
