"""Personal data in texts, replaced by keyed surrogates of the same type and form, with SQL functions only.

An entity is found by its form, and its canonical spelling (letters in lower
case, digits without their punctuation) decides its surrogate.  So all
spellings of one entity agree in every document, and a table of the canonical
spellings makes sure that two entities never share a surrogate.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from deliverylake.session import materialize

#: Given names that stand in for others, by gender and script.
NAMES = {
    ("f", "latin"): ["Alice", "Clara", "Diana", "Elena", "Helena", "Irene", "Julia", "Laura", "Maria", "Nina", "Olivia", "Paula", "Rosa", "Sofia", "Teresa", "Vera"],
    ("m", "latin"): ["Adrian", "Bruno", "Daniel", "Emil", "Felix", "Hugo", "Ivan", "Jonas", "Leo", "Martin", "Oscar", "Pablo", "Robert", "Simon", "Thomas", "Victor"],
    ("f", "cyrillic"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
    ("m", "cyrillic"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Юрий"],
}
#: What further names are made of, by script: consonants, vowels, and the endings of women's, men's and family names.
SOUNDS = {"latin": ("bdfgklmnprst", "aeio", "na", "n", "ler"), "cyrillic": ("бвгдклмнпрст", "аеио", "на", "н", "енко")}
#: Draws after which surrogates of a free length get longer, so that short forms cannot run out.
SAME_LENGTH = 2
FEMALE_TITLES = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Г-жа", "Госпожа"]
MALE_TITLES = ["Mr", "Mister", "Herr", "Monsieur", "Señor", "Sr", "Г-н", "Господин"]
FEMALE, MALE = (f"(?:{'|'.join(titles)})" for titles in (FEMALE_TITLES, MALE_TITLES))

ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)"
#: What may follow a phone number after a space without being a part of it: an address, a card or another number of a known form.
NEXT = rf" (?:{ADDRESS}|\d{{4}}(?:[ -]\d{{4}}){{3}}(?![ -]?\d)|\d{{4}}[ -]\d{{6}}[ -]\d{{5}}(?!\d)|\d{{13}}|\d{{3}}-\d{{2}}-\d{{4}})"
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"

#: Forms of personal data; none matches a part of a longer word or number.
FORMS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){1,8}",
    "address": ADDRESS,
    "phone": r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}(?!\w)|(?<![\w.+-])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)",
    "international": rf"\+\d(?:(?!{NEXT})(?:[ ./-]|[ ./-]?\(|\)[ ./-]?)?\d){{7,14}}(?!\w)",
    "card": r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "number": r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "access": r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)",
    "secret": r"(?<!\w)(?i:password|passwd|token|secret|api[_-]?key)\s{0,4}[=:]\s{0,4}[\"']?[\w/+.-]{6,}+",
    "name": rf"(?<!\w)(?:{FEMALE}|{MALE})\.? \p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++)?",
}
PATTERN = "|".join(f"(?:{form})" for form in FORMS.values())
LABEL = r"^(?:(?i:password|passwd|token|secret|api[_-]?key)\s*[=:]\s*[\"']?|AKIA|[\p{L}-]+\.? )"


def with_surrogates(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``documents`` with every entity in ``column`` replaced; all other columns stay, and ``n_replaced`` counts entities.

    ``key`` decides the surrogates: the same key gives the same ones for the
    same documents.  A surrogate has the length, case, punctuation and type of
    what it replaces (a card number keeps a valid check digit, an address valid
    parts, an international phone number its country code), differs from those of all other entities and is itself no entity of
    the texts.  Names keep their title, gender and script instead of their
    length.  Given and family names have surrogates of their own, so a person
    is the same with and without the given name, and people of different names
    stay different.  Secrets and mail addresses get longer where all of their
    length are taken.  A null text stays null, and texts without entities stay as they are.  A
    column ``n_replaced`` that exists already is replaced.
    """
    text = F.col(column)
    none = F.array().cast("array<string>")
    entities = F.coalesce(F.when(_promising(text), F.regexp_extract_all(text, F.lit(PATTERN), F.lit(0))), none)
    found = documents.select(entities.alias("found")).where(F.size("found") > 0).select(_digest("found").alias("digest"), "found")
    found = materialize(found.dropDuplicates(["digest"]).select("digest", F.posexplode("found").alias("place", "raw"))
                        .withColumn("kind", _kind("raw")).withColumn("plain", _canonical("raw", "kind")))
    people = found.where("kind = 'name'").select("digest", "place", *_person())
    entities_of = [found.where("kind <> 'name'").select("kind", "plain"), people.where("given is not null").select("kind", F.col("given").alias("plain")),
                   people.select(F.lit("family").alias("kind"), F.col("family").alias("plain"))]
    given = resolve(reduce(DataFrame.unionByName, entities_of).distinct(), key)
    families = given.where("kind = 'family'").select(F.col("plain").alias("family"), F.col("surrogate").alias("new_family"))
    named = (people.join(families, "family").join(given.withColumnRenamed("plain", "given"), ["kind", "given"], "left")
             .select("digest", "place", F.concat("title", F.concat_ws(" ", "surrogate", "new_family")).alias("new")))
    spelled = found.where("kind <> 'name'").join(given, ["kind", "plain"]).select("digest", "place", _spelled().alias("new"))
    replacements = (spelled.unionByName(named).groupBy("digest")
                    .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "new"))), lambda x: x["new"]).alias("_new")))

    # the given columns travel as one, so none can clash with those that are needed here
    marked = documents.select(F.struct(*documents.columns).alias("row"), text.alias("text"), entities.alias("found"))
    pieces = F.split("text", F.lit(PATTERN), -1)
    rebuilt = F.array_join(F.transform(pieces, lambda piece, k: F.concat(piece, F.coalesce(F.get("_new", k), F.lit("")))), "")

    def unpacked(rows: DataFrame, new_text: Column) -> DataFrame:
        kept = [new_text.alias(c) if c == column else F.col("row")[c].alias(c) for c in documents.columns if c != "n_replaced"]
        return rows.select(*kept, F.size("found").alias("n_replaced"))

    clean = unpacked(marked.where(F.size("found") == 0), F.col("text"))
    changed = unpacked(marked.where(F.size("found") > 0).withColumn("digest", _digest("found")).join(replacements, "digest"), rebuilt)
    return clean.unionByName(changed)


def resolve(entities: DataFrame, key: str) -> DataFrame:
    """``(kind, plain, surrogate)`` for distinct ``entities(kind, plain)``, without two alike.

    Where entities would share a surrogate, the first keeps it and the others
    draw again, as does an entity whose surrogate is an entity itself.
    """
    entities = materialize(entities)
    real = entities.select("kind", F.col("plain").alias("surrogate"))
    waiting, given, attempt = entities, None, 0
    while not waiting.isEmpty():
        draw = F.sha2(F.concat_ws("\n", F.lit(key), "kind", "plain", F.lit(str(attempt))), 512)
        drawn = materialize(waiting.withColumn("draw", draw).withColumn("surrogate", _surrogate(attempt)).drop("draw"))
        free = drawn.join(real, ["kind", "surrogate"], "left_anti")
        if given is not None:
            free = free.join(given.select("kind", "surrogate"), ["kind", "surrogate"], "left_anti")
        first = free.groupBy("kind", "surrogate").agg(F.min("plain").alias("plain")).select("kind", "plain", "surrogate")
        new = materialize(first)
        given = new if given is None else given.unionByName(new)
        waiting = materialize(waiting.join(new.select("kind", "plain"), ["kind", "plain"], "left_anti"))
        attempt += 1
    return given if given is not None else entities.withColumn("surrogate", F.col("plain"))


def _promising(text: Column) -> Column:
    """A cheap test that every text with an entity passes, so that most others need no search for all forms."""
    test = text.rlike("[0-9@=:]") | text.contains("AKIA")
    for title in FEMALE_TITLES + MALE_TITLES:
        test = test | text.contains(f"{title} ") | text.contains(f"{title}. ")
    return test


def _digest(found: str) -> Column:
    return F.sha2(F.array_join(found, "\n"), 256)


def _kind(raw: str) -> Column:
    kind = F.lit("name")
    for name, form in reversed(FORMS.items()):
        if name != "name":
            kind = F.when(F.col(raw).rlike(f"^(?:{form})$"), name).otherwise(kind)
    return kind


def _canonical(raw: str, kind: str) -> Column:
    digits = F.regexp_replace(raw, r"\D", "")
    return (F.when(F.col(kind) == "email", F.lower(raw)).when(F.col(kind) == "phone", F.right(digits, F.lit(10)))
            .when(F.col(kind).isin("international", "card", "number"), digits).when(F.col(kind).isin("secret", "access", "name"), F.regexp_replace(raw, LABEL, "")).otherwise(F.col(raw)))


def _surrogate(attempt: int) -> Column:
    """A canonical spelling of the same type as ``kind`` and ``plain``, drawn by the hash in ``draw``."""
    def number(k: Column) -> Column:
        return F.conv(F.substring("draw", F.lit(1) + (k * 3) % 124, F.lit(4)), 16, 10).cast("int")

    def letter(c: Column, k: Column) -> Column:
        n = number(k)
        return (F.when(c.between("0", "9"), (n % 10).cast("string")).when(hexadecimal & c.between("a", "f"), F.char(F.lit(97) + n % 6))
                .when(c.between("a", "z"), F.char(F.lit(97) + n % 26)).when(c.between("A", "Z"), F.char(F.lit(65) + n % 26)).otherwise(c))

    hexadecimal = F.col("plain").rlike("^[0-9a-f]+$")
    ending = F.when(F.col("kind") == "email", F.regexp_extract("plain", r"\.[^.]+$", 0)).otherwise("")
    more = F.when(F.col("kind").isin("email", "secret"), "a" * max(0, attempt - SAME_LENGTH)).otherwise("")
    body = F.concat(more, F.substring("plain", F.lit(1), F.length("plain") - F.length(ending)))
    same_form = F.concat(F.array_join(F.transform(F.split(body, ""), letter), ""), ending)
    address = F.array_join(F.transform(F.split("plain", r"\."), lambda _, k: (number(k) % 254 + 1).cast("string")), ".")
    phone = F.concat((number(F.lit(20)) % 8 + 2).cast("string"), F.substring(same_form, 2, 9))
    country = F.regexp_extract("plain", COUNTRY, 0)
    international = F.concat(country, F.substring(same_form, F.length(country) + 1, F.length("plain")))
    card = F.concat(F.substring("plain", 1, 1), F.substring(same_form, F.lit(2), F.length("plain") - 2))
    return (F.when(F.col("kind") == "address", address).when(F.col("kind") == "phone", phone).when(F.col("kind") == "international", international)
            .when(F.col("kind") == "card", F.concat(card, _check_digit(card)))
            .when(F.col("kind").isin("female", "male", "family"), _name(number, attempt)).otherwise(same_form))


def _name(number: Callable[[Column], Column], attempt: int) -> Column:
    """A name of the gender and script of ``kind`` and ``plain``: at first a known given name, later longer and longer made-up ones."""
    cyrillic, female, family = F.col("plain").rlike(r"\p{IsCyrillic}"), F.col("kind") == "female", F.col("kind") == "family"
    consonants, vowels, *endings = (F.when(cyrillic, c).otherwise(latin) for latin, c in zip(SOUNDS["latin"], SOUNDS["cyrillic"]))
    sounds = F.transform(F.sequence(F.lit(0), F.lit(1 + attempt)), lambda k: F.concat(
        F.substring(consonants, number(2 * k) % 12 + 1, F.lit(1)), F.substring(vowels, number(2 * k + 1) % 4 + 1, F.lit(1))))
    made = F.concat(F.initcap(F.array_join(sounds, "")), F.when(female, endings[0]).when(family, endings[2]).otherwise(endings[1]))
    if attempt:
        return made
    f_latin, m_latin, f_cyrillic, m_cyrillic = (F.array(*map(F.lit, names)) for names in NAMES.values())
    known = F.when(cyrillic, F.when(female, f_cyrillic).otherwise(m_cyrillic)).otherwise(F.when(female, f_latin).otherwise(m_latin))
    return F.when(family, made).otherwise(F.get(known, number(F.lit(0)) % F.size(known)))


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid: every second digit from the right counts double."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, k: F.when(k % 2 == 0, c.cast("int") * 2).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda a, n: a + n % 10 + F.floor(n / 10).cast("int"))
    return ((10 - total % 10) % 10).cast("string")


def _spelled() -> Column:
    """The surrogate in the spelling of ``raw``: its label, punctuation and upper case."""
    def digit(c: Column, k: Column) -> Column:
        behind = F.length(F.regexp_replace(F.substring("raw", k + 2, F.length("raw")), r"\D", ""))
        own = F.substring("surrogate", F.length("surrogate") - behind, F.lit(1))
        return F.when(c.between("0", "9") & (behind < F.length("surrogate")), own).otherwise(c)

    numbers = F.array_join(F.transform(F.split("raw", ""), digit), "")
    label = F.regexp_extract("raw", LABEL, 0)
    return (F.when(F.col("kind").isin("phone", "international", "card", "number"), numbers).when(F.col("kind").isin("secret", "access"), F.concat(label, "surrogate"))
            .when((F.col("kind") == "email") & (F.col("raw") == F.upper("raw")), F.upper("surrogate")).otherwise(F.col("surrogate")))


def _person() -> list[Column]:
    """Title, kind of given name, given name (null if there is none) and family name of an entity that is a name."""
    parts = F.split("plain", " ")
    return [F.regexp_extract("raw", LABEL, 0).alias("title"), F.when(F.col("raw").rlike(f"^{FEMALE}"), "female").otherwise("male").alias("kind"),
            F.when(F.size(parts) > 1, parts[0]).alias("given"), F.element_at(parts, -1).alias("family")]
