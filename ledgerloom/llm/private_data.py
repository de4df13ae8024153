"""Replace personal data in texts by surrogates of the same kind and format, inside Spark's own functions.

A surrogate comes from a keyed permutation of all texts of the same shape: two halves
take turns in shifting each other's characters within their alphabet, every character then moves on by one, and
the turns are taken back. So equal entities get equal surrogates in the whole corpus, different
ones get different ones and none stays as it was, without a table of entities. Digits stay
digits, vowels vowels, and letters keep their case and script. Common first names change places among themselves,
by gender and script.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Titles before a name; they stay as they are, and with them the gender.
TITLES = (
    "Mr", "Mrs", "Ms", "Miss", "Mister", "Herr", "Herrn", "Frau", "Monsieur", "Madame", "Mme", "Mlle",
    "Señor", "Señora", "Sr", "Sra", "Господин", "Госпожа", "Dr", "Doctor", "Doktor", "Docteur", "Prof", "Professor",
)
#: Common first names. They tell a name without a title, and stand in for each other.
FIRST_NAMES = {
    "women": (
        "Alice", "Amanda", "Anna", "Barbara", "Camille", "Carmen", "Catherine", "Charlotte", "Christine", "Claudia", "Elena",
        "Elizabeth", "Emily", "Emma", "Eva", "Françoise", "Isabel", "Jennifer", "Jessica", "Julia", "Karen", "Katharina", "Laura",
        "Linda", "Lisa", "Lucia", "Maria", "María", "Marie", "Martina", "Mary", "Monika", "Nancy", "Olivia", "Patricia", "Petra", "Sabine",
        "Sandra", "Sarah", "Sofia", "Sophie", "Susan", "Ursula",
    ),
    "men": (
        "Alexander", "Andreas", "Antonio", "Carlos", "Charles", "Christopher", "Daniel", "David", "Diego", "François", "Frank",
        "George", "Hans", "Henry", "Jacques", "James", "Javier", "John", "José", "Joseph", "Juan", "Jürgen", "Klaus", "Luis", "Manuel",
        "Markus", "Martin", "Michael", "Miguel", "Nicolas", "Oliver", "Pablo", "Paul", "Pedro", "Peter", "Philippe", "Pierre", "Richard",
        "Robert", "Stefan", "Thomas", "William", "Wolfgang",
    ),
    "women, Cyrillic": ("Анна", "Елена", "Ирина", "Мария", "Наталья", "Ольга", "Светлана", "Татьяна"),
    "men, Cyrillic": ("Александр", "Алексей", "Андрей", "Дмитрий", "Иван", "Михаил", "Николай", "Сергей"),
}
NAME = r"\p{Lu}\p{Ll}+(?:[-’']\p{Lu}\p{Ll}+)?"
#: What comes before a secret, up to its opening quote.
LABEL = (
    r"(?<![\p{L}\d])(?i:token|secret|password|passwd|api_key|apikey)[\"']?\s{0,3}"
    # After a colon, a plain word that others follow is prose.
    r"(?:=\s{0,3}|:\s{0,3}(?!\p{Ll}++[.,;:!?)]*+[ \t]++\S))"
)
#: What is detected, most specific first. No pattern has a capturing group, and each starts with
#: a cheap test that most places of a text fail.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w%+-][\w.%+-]*+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "secret": rf"(?=[tspaTSPA]){LABEL}"
    r"(?:\"[^\"\n]{4,200}\"|'[^'\n]{4,200}'|[\"']?[^\s\"']\S{2,}[^\s\"'.,;:!?)])",
    "iban": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)"
    r"|\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\.?\d)|(?<![\w.+-])\d{3}[ .-]\d{3}[ .-]\d{4}(?![\d.-])",
    "name": rf"(?=\p{{Lu}})(?<=\b(?:{'|'.join(TITLES)})\.?[ ]){NAME}(?: {NAME})?"
    rf"|(?=\p{{Lu}})(?<![\p{{L}}\d])(?:{'|'.join(n for names in FIRST_NAMES.values() for n in names)}) {NAME}",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
#: A quick look that tells most texts without personal data.
HINT = rf"[0-9@=:]|(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{'|'.join(TITLES)})\.?|{'|'.join(n for names in FIRST_NAMES.values() for n in names)}) \p{{Lu}}"
#: International dialling codes, whose length their first digits tell.
COUNTRY_CODE = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: A character is shifted within the first alphabet that has it.
ALPHABETS = (
    "0123456789",
    "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áéíóúàèìòùâêîôûäëïöü", "ÁÉÍÓÚÀÈÌÒÙÂÊÎÔÛÄËÏÖÜ",
    "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)
HEX_ALPHABETS = ("0123456789", "abcdef", "ABCDEF")
#: In a secret, signs are as telling as letters.
SECRET_ALPHABETS = (*ALPHABETS, "!#$%&*+-/=?@^_~.,;:()[]{}<>|`\\")
ROUNDS = 6


def _shifted(part: Column, by: Column, key: Column, alphabets: tuple[str, ...], back: bool = False) -> Column:
    """The characters ``part``, each shifted within its alphabet by a number drawn from ``key`` and ``by``."""
    stream = F.sha2(F.concat(key, F.array_join(by, "")), 256)

    def shift(digest: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            step = F.conv(F.substr(digest, F.pmod(i, F.lit(15)) * 4 + 1, F.lit(6)), 16, 10).cast("long") + i
            return _moved(c, -step if back else step, alphabets)

        return F.transform(part, one)

    return F.transform(F.array(stream), shift)[0]


def _moved(c: Column, step: Column, alphabets: tuple[str, ...]) -> Column:
    """The character that lies ``step`` further in the alphabet that has ``c``, or ``c`` if none has."""
    def further(letters: Column) -> Column:
        return F.substr(letters, F.pmod(F.instr(letters, c) - 1 + step, F.length(letters)).cast("int") + 1, F.lit(1))

    own = F.filter(F.split(F.lit("\n".join(alphabets)), "\n"), lambda letters: letters.contains(c))
    return F.coalesce(F.get(F.transform(own, further), F.lit(0)), c)


def _permuted(entity: Column, key: Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """A keyed permutation of all texts with the same shape that leaves none in place.

    Turns that mix the text, a step that changes every character, and the same turns back: whatever the
    turns do, only a text that the step leaves alone could come out as it went in.
    """
    def secret(n: Column) -> Column:
        return F.concat(key, F.lit("|"), n.cast("string"), F.lit("|"))

    def turn(halves: Column, n: Column) -> Column:
        return F.struct(halves["b"].alias("a"), _shifted(halves["a"], halves["b"], secret(n), alphabets).alias("b"))

    def turn_back(halves: Column, n: Column) -> Column:
        return F.struct(_shifted(halves["b"], halves["a"], secret(n), alphabets, back=True).alias("a"), halves["a"].alias("b"))

    def step(halves: Column) -> Column:
        return F.struct(*[F.transform(halves[h], lambda c: _moved(c, F.lit(1), alphabets)).alias(h) for h in ("a", "b")])

    chars = F.split(entity, "")
    half = F.floor(F.size(chars) / 2).cast("int")
    start = F.struct(F.slice(chars, F.lit(1), half).alias("a"), F.slice(chars, half + 1, F.size(chars)).alias("b"))
    middle = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, step)
    return F.aggregate(
        F.sequence(F.lit(ROUNDS), F.lit(1)), middle, turn_back, lambda h: F.concat(F.array_join(h["a"], ""), F.array_join(h["b"], ""))
    )


def _permuted_address(entity: Column, key: Column) -> Column:
    """The same for an IPv4 address, whose four numbers stay between 0 and 255."""
    numbers = F.transform(F.split(entity, r"\."), lambda x: x.cast("int"))

    def drawn(n: Column, *three: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, n.cast("string"), *[x.cast("string") for x in three]), 256)
        return F.conv(F.substr(digest, F.lit(1), F.lit(6)), 16, 10).cast("int")

    def turn(four: Column, n: Column) -> Column:
        return F.array(four[1], four[2], four[3], F.pmod(four[0] + drawn(n, four[1], four[2], four[3]), F.lit(256)))

    def turn_back(four: Column, n: Column) -> Column:
        return F.array(F.pmod(four[3] - drawn(n, four[0], four[1], four[2]), F.lit(256)), four[0], four[1], four[2])

    turns = 2 * ROUNDS
    middle = F.aggregate(F.sequence(F.lit(1), F.lit(turns)), numbers, turn, lambda f: F.transform(f, lambda x: F.pmod(x + 1, F.lit(256))))
    return F.aggregate(F.sequence(F.lit(turns), F.lit(1)), middle, turn_back, lambda f: F.array_join(f.cast("array<string>"), "."))


def _refilled(entity: Column, key: Column) -> Column:
    """The letters and digits of ``entity`` permuted as if nothing stood between them, in its own format."""
    other = "[^0-9A-Za-z]"

    def fill(new: Column) -> Column:
        def one(c: Column, i: Column) -> Column:
            at = F.length(F.regexp_replace(F.substr(entity, F.lit(1), i + 1), other, ""))
            return F.when(c.rlike(other), c).otherwise(F.substr(new, at, F.lit(1)))

        return F.array_join(F.transform(F.split(entity, ""), one), "")

    return F.transform(F.array(_permuted(F.regexp_replace(entity, other, ""), key)), fill)[0]


def _in_any_case(entity: Column, key: Column) -> Column:
    """``entity`` permuted in lower case, with its capitals put back."""
    def fill(new: Column) -> Column:
        own = F.zip_with(F.split(entity, ""), F.split(new, ""), lambda c, x: F.when(c.rlike("[A-Z]"), F.upper(x)).otherwise(x))
        return F.array_join(own, "")

    return F.transform(F.array(_permuted(F.lower(entity), key)), fill)[0]


def _listed(names: Iterable[str]) -> Column:
    return F.split(F.lit("|".join(names)), r"\|")


def _name_part(part: Column, key: Column) -> Column:
    """A surrogate for one part of a name.

    A common first name becomes another one of its list. Of other parts, the last two letters stay if three or more
    others are replaced; they are permuted on until they are no common first name, so that the two never meet.
    """
    common = _listed(n for names in FIRST_NAMES.values() for n in names)
    kept = F.when(F.length(part) >= 5, 2).otherwise(0)

    def again(now: Column, n: Column) -> Column:
        new = F.concat(_permuted(F.substr(now, F.lit(1), F.length(now) - kept), key), F.substr(now, F.length(now) - kept + 1, kept))
        return F.when((n == 1) | F.array_contains(common, now), new).otherwise(now)

    out = F.aggregate(F.sequence(F.lit(1), F.lit(8)), part, again)
    for names in FIRST_NAMES.values():
        listed = _listed(names)
        at = F.array_position(listed, part)
        step = F.pmod(F.conv(F.substr(F.sha2(key, 256), F.lit(1), F.lit(6)), 16, 10).cast("long"), F.lit(len(names) - 1)) + 1
        out = F.when(at > 0, F.element_at(listed, (F.pmod(at - 1 + step, F.lit(len(names))) + 1).cast("int"))).otherwise(out)
    return out


def _surrogate(entity: Column, key: Column) -> Column:
    """The surrogate by kind. A mail's last label, a phone's country code and the end of each part of a name stay.

    How an entity is written makes no difference: separators in numbers, capitals in mail addresses and
    other parts of a name are left out of account.
    """
    def around(before: str, kept_end: str, alphabets: tuple[str, ...] = ALPHABETS, permuted=None) -> Column:
        head, tail = F.regexp_extract(entity, before, 0), F.regexp_extract(entity, kept_end, 0)
        middle = F.substr(entity, F.length(head) + 1, F.length(entity) - F.length(head) - F.length(tail))
        return F.concat(head, permuted(middle, key) if permuted else _permuted(middle, key, alphabets), tail)

    return (
        F.when(entity.rlike(rf"^{LABEL}[\"']?[0-9a-fA-F]{{16,}}[\"']?$"), around(rf"^{LABEL}[\"']?", r"[\"']?$", HEX_ALPHABETS))
        .when(entity.rlike(f"^{LABEL}"), around(rf"^{LABEL}[\"']?", r"[\"']?$", SECRET_ALPHABETS))
        .when(entity.contains("@"), around("^$", r"\.[A-Za-z]+$", permuted=_in_any_case))
        .when(entity.rlike(f"^(?:{PATTERNS['ip']})$"), _permuted_address(entity, key))
        .when(
            entity.rlike(r"^\p{L}[\p{L} ’'-]+$"),
            F.array_join(F.transform(F.split(entity, " "), lambda part: _name_part(part, key)), " "),
        )
        .otherwise(around(rf"^(?:{COUNTRY_CODE}|[A-Z]{{2}}(?=\d{{2}}))?", "^$", permuted=_refilled))
    )


def replace_private_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all other columns and all other text stay.

    Mail addresses, secrets behind their label, IBANs, IPv4 addresses, card and phone numbers are replaced, and names
    behind a title or with a common first name. The same entity gets the same surrogate in all texts, different
    ones of a kind get different ones, and without ``key`` none can be traced back. A surrogate may by chance be the
    name of someone else, whose own name is then replaced as well. Null and empty texts stay as they are.
    """
    found = _replaced(F.col("text"), key)["text"]
    return docs.select(*[found.alias(c) if c == "text" else docs[c] for c in docs.columns])


def _replaced(text: Column, key: str) -> Column:
    """A struct of the new text and the number of replaced places."""
    def rebuild(entities: Column) -> Column:
        new = F.transform(entities, lambda e: _surrogate(e, F.lit(key)))
        joined = F.zip_with(F.split(text, ANY, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
        return F.struct(F.array_join(joined, "").alias("text"), F.size(entities).cast("long").alias("n_replaced"))

    unchanged = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced"))
    entities = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    return F.when(text.rlike(HINT), F.transform(F.array(entities), rebuild)[0]).otherwise(unchanged)


def documents_without_private_data(spark, root: str, key: str = "documents") -> DataFrame:
    """Every document's text with surrogates for personal data, and the number of places replaced."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return docs.select("doc_id", _replaced(F.col("text"), key).alias("r")).select("doc_id", "r.*")
