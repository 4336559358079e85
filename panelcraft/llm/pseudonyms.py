"""Format-preserving pseudonyms for personal data in texts.

Card numbers, international bank account numbers, telephone numbers, social security numbers, IPv4 addresses,
dates and e-mail addresses are found by pattern and validated (check digit, ranges, calendar).  Each is replaced by another
valid value of the same format.  The replacement is a keyed permutation, a Feistel network over the valid
values, so equal values get equal pseudonyms in all documents and different values different ones.
All else in a text stays as it is, and so do numbers that fail validation.

A card number may stand in a row of numbers, such as before its expiry date or security code.  There, every
stretch of whole groups that is laid out as on cards is tested: a first group of four digits or more that
begins as card numbers do, then groups of at least three.

Bank account numbers keep their country, their letters and all digits before the last 18.  Dates between slashes
start with the month, or with the day if there is no such month; the pseudonym keeps that order.

Everything is built from Spark's own functions.  A null text stays null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcraft.llm.columns import beside_others

ROUNDS = 8
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![A-Za-z0-9])"
IP = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
DATE = r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}/[0-9]{2}/[0-9]{4}|[0-9]{2}\.[0-9]{2}\.[0-9]{4})(?![./-]?[0-9])"
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
#: Matches nothing.  For a text with bank account numbers, or card numbers in rows of numbers, these take its place.
KNOWN = r"[^\s\S]"
FREE = rf"(?!(?:{KNOWN})(?![0-9]))"
#: With a plus sign: ten digits after the country codes 1 and 7, or 8 to 15 digits in all.
_NEXT = rf"(?:[ .()/-]{{1,2}}{FREE})?[0-9]"
ABROAD = rf"(?<![0-9+])\+(?:[17](?:{_NEXT}){{10}}|[1-9](?:{_NEXT}){{7,14}})(?![0-9]|[./-][0-9])"
PHONE = rf"{ABROAD}|(?<![0-9+])(?:\+[0-9]{{1,3}}[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-]){FREE}[0-9]{{3}}[ .-]{FREE}[0-9]{{4}}(?![0-9-])"
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
CARD = rf"(?<![0-9A-Za-z-])(?<![0-9]\.)[0-9](?:(?:[ -]{FREE})?[0-9]){{12,18}}(?![0-9A-Za-z-])"
#: At each place where a card number may start in a row of numbers: up to 19 digits, to the end of a group.
CARD_ROW = (
    r"(?<![0-9])(?=((?:[3-6]|2[2-7])[0-9]{2}(?:(?:[ -](?=[0-9]{3}))?[0-9]){9,16}(?![0-9]|[0-9-]{0,40}[A-Za-z]|-(?![0-9]))))"
    r"(?=[0-9]{4})(?<![0-9]\.)(?<![A-Za-z][0-9-]{0,40})(?<!(?<![0-9])-)"
)
#: A country, check digits and groups of digits and capitals, maybe with the words that follow.
ACCOUNT_ROW = r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"
KINDS = {"email": EMAIL, "ip": IP, "date": DATE, "ssn": SSN, "phone": PHONE, "card": CARD}
#: Days from 1900-01-01 to 2099-12-31: 17 * 4297.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _digest(key: str, kind: str, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), step, value), 256)


def _whole(value: Column) -> Column:
    return value.cast("decimal(20,0)").cast("long")


def permute(number: Column, sizes: tuple[Column | int, Column | int], key: str, kind: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``sizes[0] * sizes[1] - 1``."""
    high, low = (F.lit(size).cast("long") if isinstance(size, int) else size for size in sizes)

    def moved(half: Column, other: Column, size: Column, step: Column) -> Column:
        drawn = _whole(F.conv(F.substring(_digest(key, kind, step, other.cast("string")), 1, 15), 16, 10))
        return F.pmod(half + F.pmod(drawn, size), size)

    def one_round(state: Column, step: Column) -> Column:
        odd = F.struct(moved(state["a"], state["b"], high, step).alias("a"), state["b"].alias("b"))
        even = F.struct(state["a"].alias("a"), moved(state["b"], state["a"], low, step).alias("b"))
        return F.when(step % 2 == 1, odd).otherwise(even)

    start = F.struct(F.expr("0L").alias("a"), F.expr("0L").alias("b"))
    start = start.withField("a", _div(number, low)).withField("b", F.pmod(number, low))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda state: state["a"] * low + state["b"])


def _div(number: Column, by: Column) -> Column:
    """``number`` by ``by`` without the remainder, exact beyond what doubles hold."""
    return F.call_function("div", number, by)


def _laid(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced by ``digits``, one by one."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def place(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        text = F.concat(state["text"], F.when(is_digit, F.substr(digits, state["next"], F.lit(1))).otherwise(char))
        return F.struct(text.alias("text"), (state["next"] + is_digit.cast("int")).alias("next"))

    return F.aggregate(F.split(layout, ""), start, place, lambda state: state["text"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _padded(number: Column, width: Column | int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def _power(exponent: Column) -> Column:
    return F.pow(F.lit(10.0), exponent).cast("long")


def _check_digit(payload: Column) -> Column:
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    each = F.transform(F.split(F.reverse(payload), ""), lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.pmod(-F.aggregate(each, F.lit(0), lambda total, d: total + d), F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    """All digits but the last are permuted; the last becomes their check digit."""

    def replaced(digits: Column) -> Column:
        payload = F.substr(digits, F.lit(1), F.length(digits) - 1)
        width = F.length(digits) - 1
        high = F.floor(width / 2)
        new = _let(_padded(permute(_whole(payload), (_power(high), _power(width - high)), key, "card"), width), lambda p: F.concat(p, _check_digit(p)))
        return F.when(F.concat(payload, _check_digit(payload)) == digits, _laid(value, new)).otherwise(value)

    return _let(_digits(value), replaced)


def _cards_in_rows(text: Column) -> Column:
    """The valid card numbers in rows of numbers; of those that start at one place, the shortest."""

    def valid(value: Column) -> Column:
        return _let(_digits(value), lambda digits: _check_digit(F.left(digits, F.length(digits) - 1)) == F.right(digits, F.lit(1)))

    def first_valid(row: Column) -> Column:
        stretches = F.array(*(F.regexp_extract(row, rf"^[0-9](?:[ -]?[0-9]){{{n - 1}}}(?![0-9])", 0) for n in range(13, 20)))
        return F.get(F.filter(stretches, lambda value: (value != "") & valid(value)), F.lit(0))

    rows = F.array_distinct(F.regexp_extract_all(text, F.lit(CARD_ROW), F.lit(1)))
    return F.array_distinct(F.array_compact(F.transform(rows, first_valid)))


def _remainder(account: Column) -> Column:
    """The remainder by 97 of an account number without spaces, its first four signs moved to the end; 1 if valid."""
    signs = F.split(F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4))), "")

    def add(total: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.pmod(F.when(code < 65, total * 10 + code - 48).otherwise(total * 100 + code - 55), F.lit(97))

    return F.aggregate(signs, F.lit(0), add)


def _accounts(text: Column) -> Column:
    """The valid bank account numbers; groups that follow one don't belong to it."""

    def first_valid(row: Column) -> Column:
        shorter = [F.regexp_replace(row, rf"(?: [^ ]+){{{groups}}}$", "") for groups in range(5)]
        valid = lambda value: (F.length(_digits(value)) >= 8) & (_remainder(F.replace(value, F.lit(" "))) == 1)
        return F.get(F.filter(F.array(*shorter), valid), F.lit(0))

    return F.array_distinct(F.array_compact(F.transform(F.array_distinct(F.regexp_extract_all(text, F.lit(ACCOUNT_ROW), F.lit(0))), first_valid)))


def _account(value: Column, key: str) -> Column:
    """The last 18 digits, or all if fewer, are permuted; the check digits follow from the rest."""

    def replaced(digits: Column) -> Column:
        width = F.least(F.length(digits), F.lit(18))
        high = F.floor(width / 2)
        new = _padded(permute(_whole(F.right(digits, width)), (_power(high), _power(width - high)), key, "account"), width)
        return _let(F.concat(F.left(digits, F.length(digits) - width), new), checked)

    def checked(digits: Column) -> Column:
        rest = _remainder(F.replace(_laid(value, F.concat(F.lit("00"), digits)), F.lit(" ")))
        return _laid(value, F.concat(_padded(98 - rest, 2), digits))

    return _let(F.substr(_digits(value), F.lit(3)), replaced)


def _phone(value: Column, key: str) -> Column:
    """The country code stays, and so does a zero in brackets; the digits after the code are permuted."""
    plain = F.replace(value, F.lit("(0)"), F.lit("()"))
    country = _digits(F.regexp_extract(F.regexp_replace(plain, "[^0-9+]", ""), COUNTRY, 0))

    def replaced(number: Column) -> Column:
        width = F.length(number)
        high = F.floor(width / 2)
        new = _padded(permute(_whole(number), (_power(high), _power(width - high)), key, "phone"), width)
        return F.replace(_laid(plain, F.concat(country, new)), F.lit("()"), F.lit("(0)"))

    return _let(F.substr(_digits(plain), F.length(country) + 1), replaced)


def _ssn(value: Column, key: str) -> Column:
    """Areas 001 to 899 but 666, groups from 01 and serials from 0001 are valid."""
    part = lambda at, length: F.substring(value, at, length).cast("long")
    area, group, serial = part(1, 3), part(5, 2), part(8, 4)
    number = (area - 1 - (area > 666).cast("long")) * (99 * 9999) + (group - 1) * 9999 + serial - 1

    def text(new: Column) -> Column:
        place = _div(new, F.lit(99 * 9999))
        new_area = place + 1 + (place >= 665).cast("long")
        rest = F.pmod(new, F.lit(99 * 9999))
        return F.concat_ws("-", _padded(new_area, 3), _padded(_div(rest, F.lit(9999)) + 1, 2), _padded(F.pmod(rest, F.lit(9999)) + 1, 4))

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, _let(permute(number, (898, 99 * 9999), key, "ssn"), text)).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda part: part.cast("long"))
    number = F.aggregate(octets, F.expr("0L"), lambda total, octet: total * 256 + octet)
    text = lambda new: F.concat_ws(".", *(F.shiftright(new, bits).bitwiseAND(255).cast("string") for bits in (24, 16, 8, 0)))
    return F.when(F.array_max(octets) < 256, _let(permute(number, (65536, 65536), key, "ip"), text)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Year, month and day; month, day and year between slashes if there is such a month; else day, month and year."""
    month_first = F.contains(value, F.lit("/")) & (F.left(value, F.lit(2)) <= "12")
    layout = F.when(value.rlike("^[0-9]{4}"), "yyyyMMdd").when(month_first, "MMddyyyy").otherwise("ddMMyyyy")
    digits = _digits(value)
    at = lambda first, length: F.substring(digits, first, length)
    iso = F.when(layout == "yyyyMMdd", F.concat_ws("-", at(1, 4), at(5, 2), at(7, 2)))
    iso = iso.when(layout == "MMddyyyy", F.concat_ws("-", at(5, 4), at(1, 2), at(3, 2))).otherwise(F.concat_ws("-", at(5, 4), at(3, 2), at(1, 2)))
    first = F.lit(FIRST_DAY).cast("date")

    def replaced(day: Column) -> Column:
        new = F.date_add(first, permute(day.cast("long"), DAYS, key, "date").cast("int"))
        parts = {"yyyy": _padded(F.year(new), 4), "MM": _padded(F.month(new), 2), "dd": _padded(F.dayofmonth(new), 2)}
        order = lambda *names: F.concat(*(parts[name] for name in names))
        text = F.when(layout == "yyyyMMdd", order("yyyy", "MM", "dd")).when(layout == "MMddyyyy", order("MM", "dd", "yyyy")).otherwise(order("dd", "MM", "yyyy"))
        return F.when(day.between(0, DAYS[0] * DAYS[1] - 1), _laid(value, text)).otherwise(value)

    return _let(F.datediff(F.try_to_date(iso, "yyyy-MM-dd"), first), replaced)


def _email(value: Column, key: str) -> Column:
    """Each letter and digit before the ``@`` becomes another of its kind; the rest stays."""
    domain = F.substring_index(value, "@", -1)
    local = F.substring_index(value, "@", 1)

    def shifted(char: Column, by: Column) -> Column:
        code = F.ascii(char)
        turn = lambda first, size: F.char(F.lit(first) + F.pmod(code - first + by, F.lit(size)))
        return F.when(char.between("a", "z"), turn(97, 26)).when(char.between("A", "Z"), turn(65, 26)).when(char.between("0", "9"), turn(48, 10)).otherwise(char)

    def moved(half: Column, other: Column, step: Column) -> Column:
        by = lambda digest, i: F.conv(F.substr(digest, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
        drawn = _digest(key, "email", step, F.concat_ws("@", other, domain))
        return _let(drawn, lambda digest: F.array_join(F.transform(F.split(half, ""), lambda char, i: shifted(char, by(digest, i))), ""))

    def one_round(state: Column, step: Column) -> Column:
        odd = F.struct(moved(state["a"], state["b"], step).alias("a"), state["b"].alias("b"))
        even = F.struct(state["a"].alias("a"), moved(state["b"], state["a"], step).alias("b"))
        return F.when(step % 2 == 1, odd).otherwise(even)

    middle = F.floor(F.length(local) / 2).cast("int")
    start = F.struct(F.substr(local, F.lit(1), middle).alias("a"), F.substr(local, middle + 1).alias("b"))
    new = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round, lambda state: F.concat(state["a"], state["b"]))
    return F.concat(new, F.lit("@"), domain)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that the patterns found; the value itself if it is not valid."""
    is_a = lambda kind: value.rlike(f"^(?:{KINDS[kind]})$")
    chosen = F.when(is_a("email"), _email(value, key)).when(is_a("ip"), _ip(value, key)).when(is_a("date"), _date(value, key))
    return chosen.when(is_a("ssn"), _ssn(value, key)).when(is_a("phone"), _phone(value, key)).when(value.rlike("^[A-Z]"), _account(value, key)).otherwise(_card(value, key))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``n_replaced``, the number of values replaced.

    A column n_replaced is replaced.  Whoever has ``key`` can undo the pseudonyms.
    """
    pattern = "|".join([rf"(?<![0-9])(?:{KNOWN})(?![0-9])", *KINDS.values()])
    # Two quick looks spare most texts the search for all patterns: each but e-mail has two digits this close.
    likely = F.when(F.contains("text", F.lit("@")) | F.col("text").rlike("[0-9][ .()/-]{0,2}[0-9]"), F.col("text"))
    return beside_others(docs, ("text",), lambda rows: _replaced(rows, likely, pattern, key), ("n_replaced",))


def _replaced(rows: DataFrame, likely: Column, pattern: str, key: str) -> DataFrame:
    marked = rows.withColumn("_known", F.concat(_accounts(likely), _cards_in_rows(likely)))
    known = F.replace(F.lit(pattern), F.lit(KNOWN), F.array_join("_known", "|"))
    marked = marked.withColumn("_pattern", F.when(F.size("_known") > 0, known).otherwise(pattern))
    marked = marked.withColumn("_found", F.regexp_extract_all(likely, F.col("_pattern"), F.lit(0)))
    marked = marked.withColumn("_new", F.when(F.size("_found") > 0, F.transform("_found", lambda value: pseudonym(value, key))))
    rest = F.split("text", F.col("_pattern"))
    text = F.array_join(F.zip_with(rest, "_new", lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))), "")
    changed = F.aggregate(F.zip_with("_found", "_new", lambda old, new: (old != new).cast("long")), F.expr("0L"), lambda total, one: total + one)
    text = F.when(F.col("_new").isNull(), F.col("text")).otherwise(text)
    return marked.withColumns({"text": text, "n_replaced": F.coalesce(changed, F.expr("0L"))})
