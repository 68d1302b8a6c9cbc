"""Column expressions for the text fields of a vacancy.

All of them are built from Spark's native string, regex and array functions, so
they run inside whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Education levels a report can slice on; "Todos" (all) holds every row.
EDUCATION_LEVELS = [
    "Primaria",
    "Secundaria",
    "Bachillerato",
    "Tecnica",
    "Practicas",
    "Licenciatura",
    "Ingenieria",
    "Maestria",
]
ALL_LEVELS = "Todos"

# A plain decimal number: optional minus, digits, optional dot and digits.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]+)?\z"

# A title word: a run of letters, marks, digits and underscores; one '.' or
# apostrophe between two letters, or one '.' or ',' between two digits, stays
# inside the word ("node.js", "8,500.00").
WORD_PATTERN = (
    r"[\p{L}\p{M}\p{N}_]+"
    r"(?:(?:(?<=\p{L})[.'](?=\p{L})|(?<=\p{N})[.,](?=\p{N}))[\p{L}\p{M}\p{N}_]+)*"
)


def _latin_fold_table() -> tuple[str, str]:
    """Latin letters with diacritics and the ASCII letter they fold to.

    Built by rule from Unicode decompositions of the Latin-1 Supplement, the
    Latin Extended-A/B and the Latin Extended Additional blocks: a letter folds when it decomposes into an ASCII
    letter followed only by combining marks (á -> a, Ñ -> N, ü -> u).
    """
    src, dst = [], []
    for code in (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)):
        ch = chr(code)
        parts = unicodedata.normalize("NFD", ch)
        base, marks = parts[0], parts[1:]
        if (
            len(parts) > 1
            and base.isascii()
            and base.isalpha()
            and all(unicodedata.category(m) == "Mn" for m in marks)
        ):
            src.append(ch)
            dst.append(base)
    return "".join(src), "".join(dst)


_FOLD_FROM, _FOLD_TO = _latin_fold_table()


def fold_latin(c: Column) -> Column:
    """Fold accented Latin letters to their base ASCII letter; other characters stay.

    Precomposed letters go through a translation table; decomposed ones lose the
    combining marks that follow an ASCII letter.
    """
    folded = F.translate(c, _FOLD_FROM, _FOLD_TO)
    return F.regexp_replace(folded, r"(?<=[A-Za-z])\p{Mn}+", "")


def plain_number(c: Column, data_type: str) -> Column:
    """Parse text as a number only when, trimmed of edge spaces, it is a plain decimal.

    '12,000', '$ 12000', 'a convenir', 'NA', '3 años', empty text and null all
    give null. Decimal targets round half up, as Spark's decimal cast does.
    """
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(PLAIN_DECIMAL), trimmed.try_cast(data_type))


def replace_in_order(c: Column, pairs: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, case-sensitive replacements one after another."""
    for pattern, replacement in pairs:
        c = F.replace(c, F.lit(pattern), F.lit(replacement))
    return c


def normalize_education(a: Column, b: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Comma-joined education tokens of a vacancy from its two raw fields.

    Steps, in order: join both fields with a space (null reads as 'NA'); fold
    accented Latin letters; turn every non letter/digit into a space; delete
    each 'C ' (capital C and a space); trim and collapse spaces; apply the
    synonym rules in order; keep the distinct tokens in first-seen order.
    """
    text = F.concat_ws(" ", F.coalesce(a, F.lit("NA")), F.coalesce(b, F.lit("NA")))
    text = fold_latin(text)
    text = F.regexp_replace(text, r"[^\p{L}\p{Nd}]", " ")
    text = F.replace(text, F.lit("C "), F.lit(""))
    text = F.regexp_replace(F.trim(text), " +", " ")
    text = replace_in_order(text, rules)
    return F.array_join(F.array_distinct(F.split(text, " ")), ",")


def education_levels(education: Column) -> Column:
    """Levels a normalised education text falls in, always ending with 'Todos'.

    A level applies when its name occurs in the text (case-sensitive), so a row
    can be in several levels, or only in 'Todos'.
    """
    matched = F.array_compact(
        F.array(*[F.when(education.contains(level), F.lit(level)) for level in EDUCATION_LEVELS])
    )
    return F.concat(matched, F.array(F.lit(ALL_LEVELS)))


def skill_mentions(field: Column) -> Column:
    """Skill mentions of a space-separated field, or null when the field is null or 'NA'.

    The field is split at every single space, so repeats and empty pieces (from
    double or edge spaces) are mentions too; text is kept as is.
    """
    return F.when(field.isNotNull() & (field != F.lit("NA")), F.split(field, " "))


def basket_items(field: Column) -> Column:
    """Distinct items of a skill field, sorted by code point, for rule mining.

    Null gives an empty basket; text that is blank after trimming gives null
    (no basket). Items are separated by spaces or commas; one empty piece at the
    very end is dropped, other empty pieces are the item ''.
    """
    trimmed = F.trim(field)
    pieces = F.split(trimmed, "[ ,]")
    pieces = F.when(
        F.element_at(pieces, -1) == F.lit(""), F.slice(pieces, 1, F.size(pieces) - 1)
    ).otherwise(pieces)
    return (
        F.when(field.isNull(), F.array().cast("array<string>"))
        .when(trimmed == F.lit(""), F.lit(None).cast("array<string>"))
        .otherwise(F.array_sort(F.array_distinct(pieces)))
    )


def stop_word_pattern(words: Iterable[str]) -> str:
    """Java regex matching any of ``words`` as a whole word, case-sensitively."""
    ordered = sorted({w for w in words if w}, key=lambda w: (-len(w), w))
    if not ordered:
        return r"(?!)"
    alternation = "|".join(r"\Q" + w + r"\E" for w in ordered)
    return r"(?U)\b(?:" + alternation + r")\b"


def title_words(title: Column, stop_words: Iterable[str]) -> Column:
    """Lower-case words of a title, stop words removed first (so 'De' stays).

    Null titles give null, empty titles an empty list.
    """
    cleaned = F.regexp_replace(title, stop_word_pattern(stop_words), "")
    return F.regexp_extract_all(F.lower(cleaned), F.lit(WORD_PATTERN), 0)


def word_ngrams(words: Column, n: int = 3) -> Column:
    """Consecutive ``n``-word phrases of a word list, joined by single spaces."""
    return F.when(
        F.size(words) >= n,
        F.transform(
            F.sequence(F.lit(0), F.size(words) - n),
            lambda i: F.array_join(F.slice(words, i + 1, n), " "),
        ),
    ).otherwise(F.array().cast("array<string>"))


def month_of(ts: Column) -> Column:
    """First day of the calendar month of a timestamp or date; null stays null."""
    return F.trunc(ts.cast("date"), "month")


def loose_name(c: Column) -> Column:
    """Name folded for fuzzy matching: edge spaces trimmed, lower case, no diacritics."""
    return F.lower(fold_latin(F.trim(c)))


def trim_edges(c: Column) -> Column:
    """Text without white space of any kind at its edges."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def matching_name(c: Column) -> Column:
    """Key under which spellings of a name match: edge white space, case and diacritics do not count."""
    return F.lower(fold_latin(trim_edges(c)))
