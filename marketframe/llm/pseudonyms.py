"""Format-preserving pseudonyms for personal data, in built-in Spark functions only.

Payment cards, dates, phone numbers, network addresses, e-mail addresses and
labelled credentials are replaced by values of the same format. Each value runs
through a keyed Feistel network over its own format, so the replacement is a
permutation: equal values get equal pseudonyms in every document, different
values different ones, and nothing needs a lookup table.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 10
KEY_SETTING = "spark.marketframe.pseudonymKey"

# Java patterns; a match must not be part of a longer word or number.
# Cards begin with an issuer's number and are printed unbroken or in groups of 4-4-4-4 or 4-6-5 digits.
ISSUER = r"(?:[456]\d{3}|3[04-9]\d\d|2(?:22[1-9]|2[3-9]\d|[3-6]\d\d|7[01]\d|720))"
CARD = rf"{ISSUER}(?:\d{{9,15}}|(?: \d{{4}}){{3}}|(?:-\d{{4}}){{3}}| \d{{6}} \d{{5}}|-\d{{6}}-\d{{5}})"
# Groups amid others of four digits are a row of numbers and no card.
CARD_STARTS = (rf"(?=[2-6]\d{{3}})(?<![\w./+-])(?<!\d{{4}}[ -]\d{{4}}[ -])"
               rf"(?=({CARD})(?!\w|-(?!\d)|[ -]\d{{4}}[ -]\d{{4}}(?!\d)))")
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-])"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w-]|\.\d)"
DATE = r"(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/-])"
EMAIL = r"(?<![^\s<>\"'(),;:|])[^\s@<>\"'(),;:|]++@(?:[\w-]+\.)+[A-Za-z]{2,}"
LABEL = r"(?i:password|passwd|token|secret|api_key) ?[=:] ?\"?"
CREDENTIAL = rf"AKIA[0-9A-Z]{{16}}(?!\w)|{LABEL}[\w+/.-]{{8,}}"
# What is looked for before and after a text's own card numbers. All of it begins with a digit, a sign or the first
# letter of a label or key, so a look at one character settles most places of a text.
BEFORE_CARDS = rf"(?=[\d(+AaPpSsTt])(?:(?=[\d(+])(?<![\w./+-])(?:{DATE}"
AFTER_CARDS = rf"|{PHONE}|{ADDRESS})|{CREDENTIAL})"

DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"/": "MM/dd/yyyy", r"^\d\d\.": "dd.MM.yyyy"}
# Between 1901 and 2096 the calendar repeats every 28 years, which have 21 * 487 days.
CYCLE_YEARS, CYCLE_DAYS = 28, (21, 487)


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; ``n_replaced`` counts the changed places.

    Card numbers must have a card's layout and pass the Luhn check, and still
    do afterwards, with spaces and dashes where they were; numbers beside
    them, such as an expiry date or a count, are not taken for a part of them,
    and rows of years or other short numbers are no cards. Dates must exist and lie in
    1901-2096; they move within their 28-year calendar cycle. Numbers that
    fail their check stay as they are. Only network addresses may change
    their number of digits. Null and empty texts are returned unchanged, with
    0 replacements. Other columns
    and repeated rows pass through.
    """
    source = F.col("row.text").cast("string")
    pattern = F.concat(F.lit(BEFORE_CARDS), F.coalesce(_card_choices(source), F.lit("")), F.lit(AFTER_CARDS),
                       F.when(source.contains("@"), f"|{EMAIL}").otherwise(""))
    values = F.transform("found", lambda value: F.struct(value.alias("old"), _pseudonym(value, key).alias("new")))
    parts = F.when(F.size("found") > 0, F.zip_with(F.split(source, F.col("pattern"), -1), values, lambda text, value: F.struct(
        F.concat(text, F.coalesce(value["new"], F.lit(""))).alias("text"),
        F.coalesce(value["new"] != value["old"], F.lit(False)).alias("changed"))))
    row = (docs.select(F.struct("*").alias("row")).select("row", pattern.alias("pattern"))
           .select("row", "pattern", F.regexp_extract_all(source, F.col("pattern"), F.lit(0)).alias("found"))
           .select("row", parts.alias("parts")))
    text = F.when(F.col("parts").isNull(), F.col("row.text")).otherwise(F.array_join("parts.text", ""))
    changed = F.coalesce(F.size(F.filter("parts.changed", lambda x: x)), F.lit(0))
    return (row.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c)
                         for c in docs.columns if c != "n_replaced"],
                       F.when(F.col("parts").isNull(), F.lit(0)).otherwise(changed).alias("n_replaced")))


def _card_choices(text: Column) -> Column:
    """Alternatives of a pattern for the card numbers in ``text`` that pass the Luhn check.

    A number that fails is left out, so it can't hide a card or phone number inside it.
    """
    cards = F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(CARD_STARTS), F.lit(1))), lambda card: _luhn(_digits(card)))
    return F.array_join(F.transform(cards, lambda card: F.concat(F.lit("|"), card, F.lit(r"(?!\w|-(?!\d))"))), "")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _pseudonym(value: Column, key: str) -> Column:
    digits = _digits(value)
    label = F.regexp_extract(value, f"^{LABEL}", 0)
    return (F.when(label != "", F.concat(label, permuted(
                F.substring(value, F.length(label) + 1, F.length(value)), key, "credential")))
            .when(value.rlike(f"^(?:{DATE})$"), F.coalesce(_moved_date(value, key), value))
            .when(value.contains("@"), _email(value, key))
            .when(value.rlike(f"^(?:{PHONE})$"), _with_digits(value, F.concat(
                _head(digits, 10), permuted(_tail(digits, 10), key, "phone"))))
            .when(value.rlike(f"^(?:{ADDRESS})$"), _address(value, key))
            .when(value.rlike(f"^(?:{CARD})$"), _with_digits(value, _card(digits, key)))
            .otherwise(permuted(value, key, "credential")))


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _head(value: Column, but: int) -> Column:
    return F.substring(value, F.lit(1), F.length(value) - but)


def _tail(value: Column, size: int) -> Column:
    return F.right(value, F.lit(size))


def _keyed(key: str, kind: str, turn: Column, other: Column) -> Column:
    """64 hexadecimal digits that depend on the key, the kind of value, the round and the other half."""
    return F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn.cast("string"), F.lower(other.cast("string"))), 256)


def _number(stream: Column, start) -> Column:
    return F.conv(F.substring(stream, start, F.lit(10)), 16, 10).cast("long")


def permuted(value: Column, key: str, kind: str) -> Column:
    """A keyed permutation of strings that keeps every character's class (digit, small or capital letter)."""
    def shifted(half: Column, stream: Column) -> Column:
        def one(place: Column) -> Column:
            letter = F.substring(half, place, F.lit(1))
            by = _number(stream, place % 50 + 1)
            classes = [("^[0-9]$", 48, 10), ("^[a-z]$", 97, 26), ("^[A-Z]$", 65, 26)]
            result = F.when(F.lit(False), letter)
            for pattern, first, size in classes:
                result = result.when(letter.rlike(pattern), F.char((F.ascii(letter) - first + by) % size + first))
            return result.otherwise(letter)
        places = F.filter(F.sequence(F.lit(0), F.length(half)), lambda place: place > 0)
        return F.array_join(F.transform(places, one), "")

    middle = F.floor(F.length(value) / 2).cast("int")
    halves = F.struct(F.substring(value, F.lit(1), middle).alias("a"),
                      F.substring(value, middle + 1, F.length(value)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), halves,
        lambda half, turn: F.struct(half["b"].alias("a"),
                                    shifted(half["a"], _keyed(key, kind, turn, half["b"])).alias("b")),
        lambda half: F.concat(half["a"], half["b"]))


def permuted_number(value: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """A keyed permutation of 0 ... sizes[0] * sizes[1] - 1."""
    high, low = (F.lit(size).cast("long") for size in sizes)
    halves = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))

    def turn_both(half: Column, turn: Column) -> Column:
        a = (half["a"] + _number(_keyed(key, kind, turn, half["b"]), F.lit(1))) % high
        return F.struct(a.alias("a"), ((half["b"] + _number(_keyed(key, kind, -turn, a), F.lit(1))) % low).alias("b"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS // 2)), halves, turn_both,
                       lambda half: half["a"] * low + half["b"])


def _with_digits(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order; everything between them stays."""
    # The digits start the fold, so they are worked out once; each moves from the front to the end when its place comes.
    def add(line: Column, place: Column) -> Column:
        letter = F.substring(value, place, F.lit(1))
        return (F.when(letter.rlike("^[0-9]$"), F.concat(F.substring(line, F.lit(2), F.length(line)), F.left(line, F.lit(1))))
                .otherwise(F.concat(line, letter)))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), digits, add)


def _card(digits: Column, key: str) -> Column:
    """The permuted number with the one last digit that passes the Luhn check."""
    body = permuted(_head(digits, 1), key, "card")
    return F.aggregate(F.sequence(F.lit(1), F.lit(9)), F.concat(body, F.lit("0")), lambda number, last: (
        F.when(_luhn(number), number).otherwise(F.concat(_head(number, 1), last.cast("string")))))


def _address(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda sum_, part: sum_ * 256 + part.cast("long"))
    return F.array_join(F.transform(
        F.array(permuted_number(number, (65536, 65536), key, "address")),
        lambda new: F.concat_ws(".", *[(F.floor(new / 256 ** place) % 256).cast("string") for place in (3, 2, 1, 0)])), "")


def _moved_date(value: Column, key: str) -> Column:
    """Another day of the same 28-year cycle; null for days that don't exist or lie outside the cycles."""
    result = F.lit(None).cast("string")
    for pattern, form in DATE_FORMATS.items():
        day = F.try_to_timestamp(value, F.lit(form)).cast("date")
        start = F.make_date(F.floor((F.year(day) - 1901) / CYCLE_YEARS).cast("int") * CYCLE_YEARS + 1901,
                            F.lit(1), F.lit(1))
        moved = F.date_add(start, permuted_number(F.datediff(day, start), CYCLE_DAYS, key, "date").cast("int"))
        result = F.when(value.rlike(pattern) & F.year(day).between(1901, 2096),
                        F.date_format(moved, form)).otherwise(result)
    return result


def _email(value: Column, key: str) -> Column:
    """All but the last part of the domain is permuted."""
    ending = F.substring_index(value, ".", -1)
    body = F.substring(value, F.lit(1), F.length(value) - F.length(ending))
    return F.concat(permuted(body, key, "email"), ending)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret set for this session. Without one anybody can undo the pseudonyms, which is worth a warning."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        warnings.warn(f"{KEY_SETTING} is not set: the pseudonyms are made with a key that is no secret", stacklevel=2)
    return key or "set your own key"


def pseudonymise_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table without its personal data; the key comes from the session's settings."""
    return pseudonymised(spark.read.parquet(f"{root}/documents.parquet"), pseudonym_key(spark))
