"""Replace personal numbers and dates in texts by pseudonyms of the same format.

A keyed permutation maps each value to another valid value of its kind, so equal
values stay equal across documents, different ones stay different, and whoever
holds the key can undo it.  The permutation is a Feistel network: in each round,
the characters at every other place are shifted by amounts that depend on the
key and on the characters between them.

Values are checked before they are replaced:

* payment cards: 12 to 19 digits, single blanks or hyphens allowed, with a right
  check digit; the first digit is kept and the check digit computed anew.  Other
  numbers may stand a blank away, so cards are looked for in each run of numbers:
  first those grouped as on cards, then longer before shorter ones.  After
  the replacement another part of the run can pass the check, so to undo it one
  may have to know which numbers were cards
* telephone numbers of the North American plan, +1 optional; the first digits of
  the area code and the exchange are kept
* IPv4 addresses, each part up to 255
* dates that exist, as 2024-01-31, 31.01.2024 or 01/31/2024; the century is kept
* the name before the @ of an e-mail address, whose numbers can identify as well
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
EMAIL = r"(?<![\w.+-])[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\w/-]|\.\d)"
PHONE = r"(?<![\w-])(?:\+?1[ .-]?)?(?:\([2-9]\d{2}\) ?|[2-9]\d{2}[ .-])[2-9]\d{2}[ .-]\d{4}(?![\w-])"
OTHERS = "|".join((EMAIL, ADDRESS, DATE, PHONE))
NUMBER = r"\d++(?:-\d++)*+(?![\w-])"
NUMBERS = rf"(?<![\w-])(?=\d(?:[ -]?\d){{11}}){NUMBER}(?: (?!{OTHERS}){NUMBER})*+"  # may hold cards
VALUE = f"{OTHERS}|{NUMBERS}"
USUAL_CARD = r"^(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5})[ -]?$"
# Days of a century as a product of two numbers: of 36,524 days, and of 36,525 where its first year is a leap year.
CENTURY = {36524: (92, 397), 36525: (75, 487)}


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` (text, ...) with every personal value in ``text`` replaced.

    Adds n_replaced (bigint), the number of valid values found; a column of that
    name is replaced.  Other columns, and the rest of each text, stay.  Null and
    empty texts stay as they are.  ``key`` is a secret; texts treated with the
    same key keep their links.
    """
    has = F.coalesce(F.col("text").rlike(VALUE), F.lit(False))
    found = F.regexp_extract_all("text", F.lit(VALUE), F.lit(0))
    new = F.transform(found, lambda value: pseudonym(value, key))
    pieces = F.zip_with(F.split("text", VALUE, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    old = F.aggregate(F.transform(found, count_valid), F.lit(0), lambda total, n: total + n)
    return docs.withColumns(
        {"text": F.when(has, F.array_join(pieces, "")).otherwise(F.col("text")), "n_replaced": F.when(has, old).otherwise(0).cast("long")}
    )


def count_valid(value: Column) -> Column:
    """How many values exist in one that matches ``VALUE``: only a run of numbers can hold several, its cards."""
    return F.when(value.rlike(f"^(?:{OTHERS})$"), _is_valid(value).cast("int")).otherwise(_with_groups(value, lambda _, cards: F.size(cards)))


def _is_valid(value: Column) -> Column:
    """Whether the parts of an address or a date are right; other values always are."""
    numbers = F.transform(F.split(value, r"\."), lambda part: F.try_to_number(part, F.lit("999")))
    return (
        F.when(value.contains("@") | value.rlike(f"^(?:{PHONE})$"), True)
        .when(value.rlike(f"^(?:{ADDRESS})$"), F.forall(numbers, lambda n: n < 256))
        .otherwise(_date(value).isNotNull())
    )


def pseudonym(value: Column, key: str) -> Column:
    """What replaces a value that matches ``VALUE``; the value itself if it is not valid."""
    digits = _digits(value)
    phone = F.concat(F.substring(digits, 1, F.length(digits) - 10), _shifted(F.right(digits, F.lit(10)), key, "phone", (0, 3)))
    name, host = F.substring_index(value, "@", 1), F.regexp_extract(value, "@.*$", 0)
    return (
        F.when(~value.rlike(f"^(?:{OTHERS})$"), _new_cards(value, key))
        .when(~_is_valid(value), value)
        .when(value.contains("@"), F.concat(_shifted(name, key, "email", ()), host))
        .when(value.rlike(f"^(?:{ADDRESS})$"), _new_address(value, key))
        .when(value.rlike(f"^(?:{DATE})$"), _new_date(value, key))
        .otherwise(_refilled(value, phone))
    )


def _let(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _with_groups(run: Column, use) -> Column:
    """``use(groups, cards)``: the groups of digits of a run of numbers, each with the blank or hyphen
    after it, and the cards among them (first, from 1, and count of groups), none of which overlap.
    """

    def parts(groups: Column) -> Column:
        def part(first: Column, count: Column) -> Column:
            text = F.array_join(F.slice(groups, first, count), "")
            digits = _digits(text)
            size = F.length(digits)
            rank = F.when(text.rlike(USUAL_CARD), 0).otherwise(1)
            found = F.struct(rank.alias("rank"), (-size).alias("size"), first.alias("first"), count.alias("count"))
            return F.when(size.between(12, 19), F.when(_check_sum(digits) % 10 == 0, found))

        def starting(first: Column) -> Column:
            return F.transform(F.sequence(F.lit(1), F.least(F.lit(19), F.size(groups) - first + 1)), lambda count: part(first, count))

        return F.array_sort(F.filter(F.flatten(F.transform(F.sequence(F.lit(1), F.size(groups)), starting)), lambda p: p.isNotNull()))

    def add(cards: Column, new: Column) -> Column:
        def meets(card: Column) -> Column:
            return (card["first"] < new["first"] + new["count"]) & (new["first"] < card["first"] + card["count"])

        return F.when(F.exists(cards, meets), cards).otherwise(F.concat(cards, F.array(new)))

    def chosen(groups: Column) -> Column:
        return _let(parts(groups), lambda found: F.aggregate(found, F.slice(found, 1, 0), add))

    return _let(F.regexp_extract_all(run, F.lit(r"\d+[ -]?"), F.lit(0)), lambda groups: _let(chosen(groups), lambda cards: use(groups, cards)))


def _new_cards(run: Column, key: str) -> Column:
    """A run of numbers with its cards replaced."""

    def new_card(value: Column) -> Column:
        digits = _digits(value)
        card = _shifted(F.substring(digits, 1, F.length(digits) - 1), key, "card", (0,))
        return _refilled(value, F.concat(card, F.pmod(-_check_sum(F.concat(card, F.lit("0"))), F.lit(10)).cast("string")))

    def refill(groups: Column, cards: Column) -> Column:
        def group(text: Column, i: Column) -> Column:
            own = F.get(F.filter(cards, lambda c: (c["first"] <= i + 1) & (i + 1 < c["first"] + c["count"])), F.lit(0))
            whole = _let(F.array_join(F.slice(groups, own["first"], own["count"]), ""), new_card)
            return F.when(own.isNull(), text).when(own["first"] == i + 1, whole).otherwise("")

        return F.array_join(F.transform(groups, group), "")

    return _with_groups(run, refill)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _noise(key: str, kind: str, turn: Column, other: Column, place: Column | None = None) -> Column:
    """A number from 0 to 2**28 that depends on the key, the round and the part that stays."""
    parts = [F.lit(key), F.lit(kind), turn.cast("string"), other]
    if place is not None:
        parts.append(place.cast("string"))
    return F.conv(F.substring(F.sha2(F.concat_ws("|", *parts), 256), 1, 7), 16, 10).cast("long")


def _shifted(text: Column, key: str, kind: str, kept: tuple) -> Column:
    """Permute the digits and the letters a-z and A-Z of ``text`` but those at the places ``kept``."""

    def one_round(state: Column, turn: Column) -> Column:
        letters = F.split(state, "")
        other = F.array_join(F.filter(letters, lambda _, i: i % 2 != turn % 2), "")

        def shift(c: Column, i: Column) -> Column:
            moved = c
            for symbols in ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"):
                place = F.ascii(c) - ord(symbols[0]) + _noise(key, kind, turn, other, i)
                moved = F.when(c.between(symbols[0], symbols[-1]), F.char(place % len(symbols) + ord(symbols[0]))).otherwise(moved)
            return F.when((i % 2 == turn % 2) & ~i.isin(*kept, -1), moved).otherwise(c)

        return F.array_join(F.transform(letters, shift), "")

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), text, one_round)


def _check_sum(digits: Column) -> Column:
    """Luhn's sum: from the right, every second digit is doubled and its digits are added."""

    def add(total: Column, item: Column) -> Column:
        doubled = item["digit"] * 2
        return total + F.when(item["place"] % 2 == 0, item["digit"]).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    items = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.struct((F.ascii(c) - 48).alias("digit"), i.alias("place")))
    return F.aggregate(items, F.lit(0), add)


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced by ``digits``, and the characters between them kept."""

    def fill(c: Column, i: Column) -> Column:
        place = F.length(_digits(F.substring(value, F.lit(1), i + 1)))
        return F.when(c.between("0", "9"), F.substring(digits, place, F.lit(1))).otherwise(c)

    return F.array_join(F.transform(F.split(value, ""), fill), "")


def _new_address(value: Column, key: str) -> Column:
    def one_round(state: Column, turn: Column) -> Column:
        other = F.array_join(F.filter(state, lambda _, i: i % 2 != turn % 2), ".")
        return F.transform(
            state, lambda n, i: F.when(i % 2 == turn % 2, ((n.cast("long") + _noise(key, "address", turn, other, i)) % 256).cast("string")).otherwise(n)
        )

    parts = F.transform(F.split(value, r"\."), lambda n: n.cast("long").cast("string"))
    return F.array_join(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), parts, one_round), ".")


FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}


def _date(value: Column) -> Column:
    parsed = F.lit(None).cast("date")
    for mark, form in FORMATS.items():
        parsed = F.when(value.contains(mark), F.try_to_timestamp(value, F.lit(form)).cast("date")).otherwise(parsed)
    return F.when(F.year(parsed) > 99, parsed)


def _new_date(value: Column, key: str) -> Column:
    """Permute the days of the date's century."""
    date = _date(value)
    century = F.floor(F.year(date) / 100).cast("int")
    start = F.make_date(century * 100, F.lit(1), F.lit(1))
    days = F.date_diff(F.make_date(century * 100 + 100, F.lit(1), F.lit(1)), start)
    (even, (a, b)), (_, (c, d)) = CENTURY.items()
    rows, columns = F.when(days == even, a).otherwise(c), F.when(days == even, b).otherwise(d)
    day = F.date_diff(date, start)

    def one_round(state: Column, turn: Column) -> Column:
        row, column = state["row"], state["column"]
        kind = F.concat_ws(" ", century.cast("string"), F.when(turn % 2 == 0, column).otherwise(row).cast("string"))
        noise = _noise(key, "date", turn, kind)
        return F.struct(
            F.when(turn % 2 == 0, (row + noise) % rows).otherwise(row).alias("row"),
            F.when(turn % 2 == 1, (column + noise) % columns).otherwise(column).alias("column"),
        )

    first = F.struct(F.floor(day / columns).cast("long").alias("row"), (day % columns).cast("long").alias("column"))
    new = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), first, one_round, lambda s: s["row"] * columns + s["column"])
    moved, text = F.date_add(start, new.cast("int")), F.lit(None).cast("string")
    for mark, form in FORMATS.items():
        text = F.when(value.contains(mark), F.date_format(moved, form)).otherwise(text)
    return text
