"""Replace personal data with surrogates that read like the real thing.

E-mail addresses, IP addresses, phone, card, account and social-security
numbers, names after a title, and full names that begin with a common given name
are replaced by values of the same kind. A
surrogate depends only on a secret key and the value, so a value has the same
surrogate wherever it stands, in capitals and after any title too. It keeps the
format: length, punctuation, letter case, the check digit of a valid card. Given
names keep their gender and all names their script, and a name that stands alone
in a text follows its full mention. A text is read a fixed number of times,
however many names it holds.

Two values must not share a surrogate, and no surrogate may be a value that the
corpus really holds. Spark checks that over all distinct values; a value that
loses a collision tries again with another attempt number. Only those
attempt numbers are joined back to the documents, everything else is computed
where the text is.

Defined results for odd rows: null text stays null; text without personal data
is unchanged; rows with a null or repeated id are treated like others; an empty
table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazas.session import cut_lineage

# An address is looked for only where a run of its characters begins, and a number only where one can.
EMAIL = re.compile(r"(?<![^\s@<>()\[\],;:\"'|])[^\s@<>()\[\],;:\"'|]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
NUMBER = re.compile(
    r"(?=[\d+(A-Z])(?:(?<![\w.])(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?![\w]|\.\d)"
    r"|(?<![\w.])(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)"
    r"|(?<![\w.+-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\w-])"
    r"|(?<![\w.+-])(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?![\w-])"
    r"|(?<![\w.+-])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{1,4}(?:[ .-]?\d{2,4}){1,4}"
    r"|\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}|1[ .-]?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}"
    # National numbers with a leading zero, in pairs or in two or three longer groups.
    r"|0\d(?:[ .-]\d{2}){4}|0\d[ .-]\d{4}[ .-]\d{4}|0\d{2,4}[ .-]\d{3,4}[ .-]\d{3,4}|0\d{2,4}[ /-]\d{5,8}|\d{10,12})(?![\w-]))"
)
# Any text with personal data has one of these.
CUE = r"[0-9@]|\p{Lu}\p{L}+ |\b(Mr|Mrs|Ms|Miss|Herr|Frau|Monsieur|Madame|Mme|Señor|Señora|Sr|Sra|Господин|Госпожа)\b"

TITLES = {
    "m": ("Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин"),
    "f": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа"),
}
_NAME = r"[^\W\d_a-z][^\W\d_]+"
PERSON = re.compile(rf"\b({'|'.join(t for ts in TITLES.values() for t in ts)})\b\.? ({_NAME})(?: ({_NAME}))?")
GENDER = {title: gender for gender, titles in TITLES.items() for title in titles}

# A capitalised word with the name after it; between them may stand initials, a patronymic and particles.
_LONG_NAME = rf"(?:[^\W\d_a-z]['’])?{_NAME}(?:-{_NAME})*"
FULL_NAME = re.compile(
    rf"\b({_NAME}(?:-{_NAME})*)(?=(?: [^\W\d_a-z]\.)*(?: ({_NAME}(?:вич|вна)))?(?: (?:van|von|der|den|de|del|la|di|da|dos|bin))* ({_LONG_NAME}))"
)

# A capitalised word that may be a name, whose parts may be names of their own, and the parts of any word.
CAPITALISED = re.compile(r"(?<!\w)[^\W\d_a-z][^\W\d_]*(?:[-'’][^\W\d_]+)*")
PART = re.compile(r"[^\W\d_]+")

# Syllables of surrogate names by script, and their endings by gender. Surnames in Latin script have no gender.
STARTS = {
    "LATIN": "Al Bar Bel Cal Cor Dal Dor El Fen Gal Har Hol Jan Kal Lan Lor Mar Mel Nor Or Pal Ren Ros Sal Tal Tor Val Ver Wen Zel".split(),
    "CYRILLIC": "Бар Вел Вор Гал Дар Дол Жар Зим Кор Лад Лес Мал Мир Нор Ост Пол Рад Сав Тар Яр".split(),
}
MIDDLES = {
    "LATIN": "ba be bi da de di do ga ge go la le li lo ma me mi na ne no ra re ri ta te ti va ve vi".split(),
    "CYRILLIC": "а аб ад ак ал ам ан ар ас ат ен ер ил им ин ис от".split(),
}
ENDS = {
    ("given", "m", "LATIN"): "rd n s k x mir bert win".split(),
    ("given", "f", "LATIN"): "na lle tta ra nne lia sa ya".split(),
    ("given", "m", "CYRILLIC"): "ий мир слав ян".split(),
    ("given", "f", "CYRILLIC"): "ина ия ела ана".split(),
    ("surname", "", "LATIN"): "nner ller mont ssen well ford rini ndez rski lström".split(),
    ("surname", "m", "CYRILLIC"): "ов ев ин".split(),
    ("surname", "f", "CYRILLIC"): "ова ева ина".split(),
}
# Given names that mark a full name without a title, by gender.
COMMON_GIVEN = {
    "m": """Aaron Abdul Ahmed Alan Albert Alejandro Alessandro Alex Alexander Alfred Ali Andrea Andreas Andrew Antoine Anthony Antonio
        Arthur Benjamin Bernard Bill Bob Brian Carlos Charles Chris Christian Christopher Claude Daniel Dennis Diego Dieter Donald Douglas
        Edward Enrique Eric Erik Ernst Fernando Francesco Francisco François Frank Franz Fred Frederick Friedrich Gary George Georg Giovanni
        Giuseppe Gregory Guillaume Hans Harold Harry Heinrich Henri Henry Ibrahim Jack Jacob Jacques James Jan Jason Javier Jean Jeff Jeffrey
        Jerry Jesús Jim Joe Johann Johannes John Jonathan Jorge José Joseph Joshua Juan Jürgen Justin Karl Keith Kenneth Kevin Klaus Lars
        Larry Lorenzo Louis Luca Lucas Ludwig Luigi Luis Lukas Manuel Marco Mario Mark Markus Matthew Maximilian Michael Michel Miguel Mike
        Mohamed Mohammed Nicholas Nicolas Olivier Omar Otto Patrick Paul Pedro Peter Philip Philippe Pierre Rafael Ralph Ramón Raymond
        Ricardo Richard Robert Roberto Roger Ronald Ryan Samuel Scott Sebastian Sergio Stefan Stephen Steve Steven Sven Terry Tim Timothy Tom
        Adam Bruno Carl David Emil Felix Gabriel Hugo Ivan Jonas Karim Leon Martin Nico Oscar Pablo Robin Simon Thomas Victor
        Алексей Борис Виктор Глеб Денис Егор Иван Кирилл Максим Олег
        Tobias Uwe Walter Werner William Wolfgang Yusuf Александр Андрей Антон Артём Василий Владимир Дмитрий Евгений Игорь Константин
        Михаил Николай Павел Пётр Роман Сергей Фёдор Юрий""".split(),
    "f": """Aisha Alice Alicia Amanda Amelia Amy Ana Andrée Angela Anita Ann Anne Annie Antonia Ashley Barbara Beatriz Betty Birgit Brenda Brigitte
        Camille Carla Carmen Carol Caroline Catherine Chantal Charlotte Chiara Christina Christine Claire Claudia Cristina Cynthia Deborah Debra
        Denise Donna Dorothy Elisabeth Elizabeth Ellen Emily Emma Erika Eva Evelyn Fatima Florence Françoise Frances Francesca Gabriela Giulia
        Gloria Hannah Heather Heidi Ingrid Inès Isabel Isabelle Jacqueline Jane Janet Jennifer Jessica Joan Joanna Judith Julie Karin Kate
        Katharina Katherine Kathleen Kelly Kimberly Lena Leah Linda Lisa Louise Lucía Lucy Margaret Marie Marta Martha Martine Mary Megan
        Melissa Michelle Mónica Monika Monique Nancy Natalie Nathalie Nicole Pamela Patricia Petra Pilar Rachel Rebecca Renate Ruth Sabine
        Samantha Sandra Sara Sarah Sharon Shirley Silvia Sophie Stephanie Susan Susanne Sylvie Ursula Valentina Valérie Victoria Virginia
        Anna Bella Clara Diana Elena Fiona Greta Helen Irene Julia Karen Laura Maria Nina Olivia Paula Rosa Sofia Teresa Vera
        Алина Вера Галина Дарья Елена Инна Ксения Лидия Марина Ольга
        Yvonne Анастасия Анна Валентина Екатерина Ирина Любовь Людмила Мария Надежда Наталья Светлана София Татьяна Юлия""".split(),
}
GENDER_OF_GIVEN = {n: g for g, names in COMMON_GIVEN.items() for n in names}
VOWELS = "aeiou"
CONSONANTS = "bcdfghjklmnprstvwz"


def numbers(key: str, kind: str, value: str, attempt: int) -> Iterator[int]:
    """Endless bytes that only the key's holder can repeat."""
    block = 0
    while True:
        text = f"{kind}\0{value}\0{attempt}\0{block}".encode()
        yield from hashlib.blake2b(text, key=key.encode()[:64]).digest()
        block += 1


def script_of(word: str) -> str:
    return "CYRILLIC" if unicodedata.name(word[0], "").startswith("CYRILLIC") else "LATIN"


def _letters(text: str, draw: Iterator[int]) -> str:
    """Other letters and digits in the same places; vowels stay vowels, scripts and case stay."""
    out = []
    for c in text:
        low = c.lower()
        if c.isdigit():
            new = str(next(draw) % 10)
        elif not c.isalpha():
            new = c
        elif low in VOWELS:
            new = VOWELS[next(draw) % len(VOWELS)]
        elif low.isascii():
            new = CONSONANTS[next(draw) % len(CONSONANTS)]
        else:
            # A neighbour in the same run of 16 code points, if it is a letter too, has the same script.
            near = chr(ord(low) & ~15 | next(draw) & 15)
            new = near if near.isalpha() and near == near.lower() else low
        out.append(new.upper() if c.isupper() and len(new.upper()) == 1 else new)
    return "".join(out)


def _luhn(digits: str) -> int:
    """Zero for a card number whose check digit is right."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10


def surrogate(key: str, kind: str, value: str, attempt: int = 0) -> str:
    """The replacement for a value in its plain form: lower-case addresses, bare digits, single names."""
    draw = numbers(key, kind, value, attempt)
    if kind == "email":
        local, _, domain = value.partition("@")
        # Mail to a surrogate must reach nobody, so its domain is one reserved for examples.
        host = _letters(domain.split(".")[0], numbers(key, "domain", domain, 0))
        return f"{_letters(local, draw)}@{host}.example.{('com', 'org', 'net')[next(draw) % 3]}"
    if kind == "ip":
        ranges = {1: (1, 9), 2: (10, 99), 3: (100, 254)}
        spans = [ranges[len(part)] for part in value.split(".")]
        return ".".join(str(a + next(draw) % (b - a + 1)) for a, b in spans)
    if kind == "iban":
        return value[:2] + _letters(value[2:], draw).upper()
    if kind in ("card", "phone", "ssn"):
        digits = value[0] + "".join(str(next(draw) % 10) for _ in value[1:])
        if kind == "card" and _luhn(value) == 0:
            digits = next(d for d in (digits[:-1] + str(i) for i in range(10)) if _luhn(d) == 0)
        return digits
    script, (part, _, gender) = script_of(value), kind.partition("-")
    # Later attempts are longer, so there are always free names.
    syllables = (STARTS[script], *[MIDDLES[script]] * (1 + attempt // 3), ENDS[part, gender, script])
    return "".join(s[(next(draw) << 8 | next(draw)) % len(s)] for s in syllables)


def plain(kind: str, text: str) -> str:
    """The form under which spellings of one value are the same."""
    if kind in ("card", "phone", "ssn"):
        return re.sub(r"\D", "", text)
    return text.replace(" ", "") if kind in ("iban", "ip") else text.lower()


def dressed(kind: str, text: str, new: str) -> str:
    """``new`` with the punctuation of ``text``, and in capitals if that is."""
    if kind.startswith(("given", "surname")) and len(text) > 1 and text.isupper():
        return new.upper()
    if kind not in ("card", "phone", "ssn", "iban"):
        return new
    fresh = iter(new)
    return "".join(next(fresh) if c.isalnum() else c for c in text)


def _name_kind(part: str, gender: str, name: str) -> str:
    """Kind of a name; only given names and surnames in Cyrillic script have a gender."""
    return f"{part}-{gender}" if part == "given" or script_of(name) == "CYRILLIC" else part


def detect(text: str | None) -> list[tuple[int, int, str, str]]:
    """Personal data in order: start, end, kind and plain value; stretches do not overlap."""
    if not text:
        return []
    found = [(*m.span(), m.lastgroup, plain(m.lastgroup, m.group())) for m in NUMBER.finditer(text)]
    if "@" in text:
        found += [(*m.span(), "email", plain("email", m.group())) for m in EMAIL.finditer(text)]
    # Kind of each name by its lower-case form, and all words of the text once they are needed.
    names: dict[str, str] = {}
    words: set[str] = set()
    for m in PERSON.finditer(text):
        if m[3]:
            names.setdefault(m[2].lower(), _name_kind("given", GENDER[m[1]], m[2]))
        own = m[3] or m[2]
        names.setdefault(own.lower(), _name_kind("surname", GENDER[m[1]], own))
    for m in reversed(list(FULL_NAME.finditer(text))):
        gender = GENDER_OF_GIVEN.get(m[1].split("-")[0].capitalize())
        if not gender or not m[1][0].isupper() or not m[3][0].isupper():
            continue
        words = words or set(PART.findall(text))
        for group, part in ((1, "given"), (2, "surname"), (3, "surname")):
            name = m[group]
            if not name:
                continue
            kind = _name_kind(part, gender, name)
            # A name that is also a word of this text is replaced here, but not wherever it stands alone.
            if name.lower() in names or not words.issuperset(PART.findall(name.lower())):
                kind = names.setdefault(name.lower(), kind)
            found.append((*m.span(group), kind, name.lower()))
    for w in CAPITALISED.finditer(text) if names else ():
        at = w.start()
        for part in (w[0],) if w[0].lower() in names else re.split("([-'’])", w[0]):
            if part[:1].isupper() and part.lower() in names:
                found.append((at, at + len(part), names[part.lower()], part.lower()))
            at += len(part)
    found.sort(key=lambda f: (f[0], -f[1], f[2:]))
    kept, end = [], 0
    for item in found:
        if item[0] >= end:
            kept.append(item)
            end = item[1]
    return kept


def _values(text: Column) -> Column:
    """Distinct values in a text as ``kind`` and ``value``."""

    @F.pandas_udf("array<struct<kind:string,value:string>>")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "value": v} for k, v in sorted({d[2:] for d in detect(t)})] for t in texts], dtype=object)

    return found(text)


def collisions(values: DataFrame, key: str, make: Callable[[str, str, str, int], str] = surrogate) -> DataFrame:
    """Attempt numbers over zero that keep all surrogates distinct: ``kind``, ``value``, ``attempt``.

    ``values`` are the distinct values of the corpus. The smallest value keeps a
    disputed surrogate, unless a value of an earlier attempt or the corpus
    itself holds it.
    """

    @F.pandas_udf("string")
    def made(kinds: pd.Series, of: pd.Series, attempts: pd.Series) -> pd.Series:
        return pd.Series([plain(k, make(key, k, v, a)) for k, v, a in zip(kinds, of, attempts, strict=True)], dtype=object)

    family = F.split("kind", "-")[0].alias("family")
    taken = values.select(family, F.col("value").alias("surrogate"))
    waiting, settled, attempt = values, None, 0
    while True:
        tried = cut_lineage(waiting.select(family, "kind", "value", made("kind", "value", F.lit(attempt)).alias("surrogate")))
        free = tried.join(taken, ["family", "surrogate"], "left_anti")
        won = free.groupBy("family", "surrogate").agg(F.min(F.struct("value", "kind")).alias("w"))
        won = cut_lineage(won.select("family", "surrogate", "w.kind", "w.value", F.lit(attempt).alias("attempt")))
        settled = won if settled is None else settled.unionByName(won)
        waiting = cut_lineage(tried.join(won, ["kind", "value"], "left_anti").select("kind", "value"))
        if waiting.isEmpty():
            return settled.where("attempt > 0").select("kind", "value", "attempt")
        taken, attempt = taken.unionByName(won.select("family", "surrogate")), attempt + 1


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and the column ``replaced``: how many values of each kind.

    A column of that name in ``docs`` gives way to it.
    """
    cue = F.coalesce(F.col(text_col).rlike(CUE), F.lit(False))
    held = cut_lineage(
        docs.where(cue).select(F.col(id_col).alias("of_id"), F.explode(_values(F.col(text_col))).alias("v")).select("of_id", "v.*")
    )
    again = collisions(held.select("kind", "value").distinct(), key)
    attempts = held.join(again, ["kind", "value"]).groupBy("of_id").agg(
        F.collect_set(F.struct(F.concat_ws("\n", "kind", "value").alias("name"), "attempt")).alias("_retries")
    )

    @F.pandas_udf("text string, replaced map<string,int>")
    def rewritten(texts: pd.Series, retries: pd.Series) -> pd.DataFrame:
        rows = []
        for text, tries in zip(texts, retries, strict=True):
            number = {t["name"]: t["attempt"] for t in tries} if tries is not None else {}
            out, end, counts = [], 0, {}
            for start, stop, kind, value in detect(text):
                new = surrogate(key, kind, value, number.get(f"{kind}\n{value}", 0))
                out += [text[end:start], dressed(kind, text[start:stop], new)]
                end, name = stop, kind.split("-")[0]
                counts[name] = counts.get(name, 0) + 1
            rows.append((text if not out else "".join(out) + text[end:], counts))
        return pd.DataFrame(rows, columns=["text", "replaced"])

    # Without a collision there is nothing to join, and the texts stay where they are.
    if again.isEmpty():
        joined = docs.withColumn("_retries", F.lit(None).cast("array<struct<name:string,attempt:int>>"))
    else:
        joined = docs.join(attempts, docs[id_col].eqNullSafe(attempts["of_id"]), "left")
    # Texts without a cue skip Python: the function sees null for them.
    new = rewritten(F.when(cue, F.col(text_col)), F.col("_retries"))
    changed = joined.select(*docs.columns, new.alias("_new"))
    text = F.coalesce("_new.text", F.col(text_col)).alias(text_col)
    kept = (text if c == text_col else F.col(c) for c in docs.columns if c != "replaced")
    return changed.select(*kept, F.col("_new.replaced").alias("replaced"))
