"""Replaces personal data in texts by pseudonyms of the same format.

Card and account numbers, phone and social security numbers, IPv4 addresses and dates go through
a keyed Feistel permutation of all values of their format. Equal values get equal pseudonyms in
every document, different values stay different, and with the key they can be turned back. The
names in e-mail addresses are replaced by a keyed hash. All of it is one column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Dates from 1900-01-01 to 2100-01-01 are 150 * 487 days, so the permutation covers them exactly.
FIRST_DAY, DAY_PARTS = "1900-01-01", (150, 487)

OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
DATE_FORMATS = {r"[0-9]{4}-[0-9]{2}-[0-9]{2}": "yyyy-MM-dd", r"[0-9]{2}\.[0-9]{2}\.[0-9]{4}": "dd.MM.yyyy",
                r"[0-9]{2}/[0-9]{2}/[0-9]{4}": "MM/dd/yyyy"}
IPV4 = rf"{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}"
PHONE = (r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{3,4}|"
         r"\+[0-9](?:[ .()-]{0,2}[0-9]){7,14}|"  # 8 to 15 digits in any groups after a plus sign
         r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}|[0-9]{3}[ .-][0-9]{3}[ .-][0-9]{4}")
SOCIAL = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"
ACCOUNT = (r"[0-9]{13,19}|[0-9]{4} [0-9]{4} [0-9]{4} [0-9]{1,7}|[0-9]{4}-[0-9]{4}-[0-9]{4}-[0-9]{1,7}|"
           r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}")
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[A-Za-z0-9][A-Za-z0-9.-]{0,250}\.[A-Za-z]{2,24}"
NUMBER = "|".join([IPV4, *DATE_FORMATS, PHONE, SOCIAL, ACCOUNT])
#: A value does not continue as a longer word or number on either side.
PERSONAL = rf"{EMAIL}|(?<![\p{{L}}\p{{N}}])(?<![0-9][.,-])(?:{NUMBER})(?![\p{{L}}\p{{N}}]|[.,-][0-9])"


def _permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: str, kind: str,
              back: bool) -> Column:
    """Feistel rounds on the pair ``left < sizes[0], right < sizes[1]``, or the way back."""
    left_size, right_size = (s.cast("long") for s in sizes)

    def mask(value: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("/", F.lit(key), F.lit(kind), left_size, right_size, turn, value), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long") % size

    def turned(state: Column, turn: Column) -> Column:
        sign = -1 if back else 1
        new_left = F.pmod(state["l"] + sign * mask(state["r"], turn, left_size), left_size)
        new_right = F.pmod(state["r"] + sign * mask(state["l"], turn, right_size), right_size)
        return F.when(turn % 2 == 0, F.struct(new_left.alias("l"), state["r"].alias("r"))) \
            .otherwise(F.struct(state["l"].alias("l"), new_right.alias("r")))

    turns = F.array(*map(F.lit, reversed(range(ROUNDS)) if back else range(ROUNDS)))
    return F.aggregate(turns, F.struct(left.cast("long").alias("l"), right.cast("long").alias("r")), turned)


def _digits(digits: Column, key: str, kind: str, back: bool) -> Column:
    """Permutation of all digit strings of the same length, which is 2 to 19."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = F.pow(F.lit(10), half), F.pow(F.lit(10), rest)
    new = _permuted(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), sizes, key, kind, back)
    return F.concat(F.lpad(new["l"].cast("string"), half, "0"), F.lpad(new["r"].cast("string"), rest, "0"))


def _refilled(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, separators in place."""
    step = lambda s, c: F.when(c.between("0", "9"), F.struct(
        F.concat(s["out"], F.substring(s["left"], F.lit(1), F.lit(1))).alias("out"),
        F.substring(s["left"], F.lit(2), F.length(s["left"])).alias("left"))) \
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["left"].alias("left")))
    start = F.struct(F.lit("").alias("out"), digits.alias("left"))
    return F.aggregate(F.split(value, ""), start, step, lambda s: s["out"])


def _plain(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _check_digit(body: Column) -> Column:
    """The digit that makes ``body`` followed by it pass the Luhn test."""
    return F.filter(F.sequence(F.lit(0), F.lit(9)),
                    lambda d: F.call_function("luhn_check", F.concat(body, d.cast("string"))))[0]


def _account(value: Column, key: str, back: bool) -> Column:
    """Valid Luhn numbers stay valid: the last digit keeps its distance to the right check digit.

    An unbroken number that neither passes the test nor has a card's 15 or 16 digits, such as a time
    or an order number, is no account and stays as it is.
    """
    digits = _plain(value)
    valid = (digits != value) | F.length(digits).isin(15, 16) | F.call_function("luhn_check", digits)
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    off = F.substring(digits, F.length(digits), F.lit(1)).cast("int") - _check_digit(body)
    # A one-step fold gives the new body a name, so that it is computed once.
    whole = F.transform(F.array(_digits(body, key, "account", back)),
                        lambda new: F.concat(new, F.pmod(_check_digit(new) + off, F.lit(10)).cast("string")))[0]
    return F.when(valid, _refilled(value, whole)).otherwise(value)


def _phone(value: Column, key: str, back: bool) -> Column:
    """A country code that is set apart stays."""
    code = F.regexp_extract(value, r"^\+(?:[0-9]{1,3}(?=[^0-9]))?", 0)
    rest = F.substring(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _refilled(rest, _digits(_plain(rest), key, "phone", back)))


def _address(value: Column, key: str, back: bool) -> Column:
    part = lambda i: F.split(value, r"\.")[i].cast("long")
    new = _permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), (F.lit(65536), F.lit(65536)), key, "ipv4", back)
    halves = F.array(new["l"], new["r"])
    return F.array_join(F.flatten(F.transform(halves, lambda h: F.array(F.floor(h / 256), h % 256))), ".")


def _date(value: Column, form: str, key: str, back: bool) -> Column:
    """Dates that do not exist or lie outside the range stay as they are."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    rows, columns = DAY_PARTS
    new = _permuted(F.floor(day / columns), day % columns, (F.lit(rows), F.lit(columns)), key, "date", back)
    moved = F.transform(F.array(new), lambda n: F.date_add(
        F.lit(FIRST_DAY).cast("date"), (n["l"] * columns + n["r"]).cast("int")))[0]
    return F.when(day.between(0, rows * columns - 1), F.date_format(moved, form)).otherwise(value)


def _email(value: Column, key: str) -> Column:
    name = F.sha2(F.concat_ws("/", F.lit(key), F.lower(value)), 256)
    return F.concat(F.lit("u"), F.substring(name, 1, 20), F.lit("@"), F.substring_index(value, "@", -1))


def pseudonym(value: Column, key: str, back: bool = False) -> Column:
    """The pseudonym of one value that matches ``PERSONAL``, or with ``back`` the value of one.

    Names in e-mail addresses can't be turned back.
    """
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    result = F.when(F.contains(value, F.lit("@")), value if back else _email(value, key)) \
        .when(whole(IPV4), _address(value, key, back))
    for pattern, form in DATE_FORMATS.items():
        result = result.when(whole(pattern), _date(value, form, key, back))
    return result.when(whole(PHONE), _phone(value, key, back)) \
        .when(whole(SOCIAL), _refilled(value, _digits(_plain(value), key, "social", back))) \
        .otherwise(_account(value, key, back))


def pseudonymised(text: Column, key: str, back: bool = False) -> Column:
    """``text`` with all personal data replaced; null stays null, other characters stay in place."""
    # Each match is the text up to the next personal value or the end, and that value.
    pieces = lambda group: F.regexp_extract_all(text, F.lit(rf"(?s)(.*?)({PERSONAL}|\z)"), F.lit(group))
    joined = F.zip_with(pieces(1), pieces(2), lambda before, value: F.concat(
        before, F.when(value == "", "").otherwise(pseudonym(value, key, back))))
    # Most texts hold neither digits nor addresses and are passed on after one quick look.
    return F.when(text.rlike("[0-9@]"), F.array_join(joined, "")).otherwise(text)


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced; all rows and columns stay.

    Whoever holds ``key`` can turn numbers and dates back, and it shows in query plans, so treat
    the logs of such a job as secret.
    """
    return docs.withColumn(text_col, pseudonymised(F.col(text_col), key))
