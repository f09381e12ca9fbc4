"""Format-preserving pseudonyms for personal data.

A number, date, address or credential found in a text is replaced by another
of the same format. The replacement is a keyed permutation of all values of
that format (a Feistel network that walks on until it lands inside), so equal
values stay equal across documents, different ones stay different, and only
the key's owner can go back. Checksums are valid before and after.

Formats: e-mail addresses (the part before the @), payment cards, IBANs,
North American phone numbers, international ones that start with +, US social
security numbers, IPv4 and IPv6 addresses, dates from 1900 to 2099 (alone or
before a time), access keys, bearer tokens, private keys in PEM form, and the
values of assignments such as password=... and token = "...". Country codes of
phone numbers and the first group of IPv6 addresses stay.
"""

from __future__ import annotations

import re
import secrets
from collections.abc import Callable
from datetime import date, timedelta
from hashlib import blake2b
from ipaddress import IPv6Address

from pyspark.sql import DataFrame, SparkSession

from pricelake.llm.tables import read_table
from pricelake.llm.texts import map_rows

KEY_SETTING = "pricelake.pseudonym.key"
ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HEX = "0123456789abcdef"
#: Characters of an IBAN by its country.
IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for country in countries.split()}

#: Calling codes of one and of two digits; all others have three.
SHORT_CODES = {"1", "7"} | set("20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 "
                               "60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split())

FOUND = re.compile(r"""
    (?<![\w.%+-]) (?P<email> [\w.%+-]{1,64} ) (?=@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+)
  | (?P<phone> (?<![\w+]) (?:\+?1[ .-]?)? (?: \(\d{3}\)[ ]? | \d{3}[ .-] ) \d{3}[ .-]\d{4} (?!\d)
             | (?<![\w+.,]) (?:\+?1)? [2-9]\d\d[2-9]\d{6} (?! \w | [.,]\d )
             | (?<![\w+]) \+[2-9]\d (?: [ .-]? \(?\d\)? ){6,13} (?!\w) )
  | (?P<card> (?<![\w.]) (?: \d{13,19} | \d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4} | \d{4}[ -]\d{6}[ -]\d{5} ) (?!\w) )
  | (?P<iban> (?<!\w) [A-Z]{2}\d\d (?: [ ]? [A-Z0-9]{4} ){2,7} (?: [ ]? [A-Z0-9]{1,3} )? (?!\w) )
  | (?P<ssn> (?<![\w-]) (?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4} (?![\w-]) )
  | (?P<address> (?<![\w.]) \d{1,3}(?:\.\d{1,3}){3} (?!\.?\w) )
  | (?P<address6> (?<![\w:.]) (?= [A-Fa-f:]*\d ) (?i: [23][0-9a-f]{3} | f[cde][0-9a-f]{2} ) (?: :[0-9A-Fa-f]{0,4} ){2,7} (?![\w:]) )
  | (?P<day> (?<![\w/.-]) (?: \d{4}-\d\d-\d\d (?= T\d\d | (?![\w/-]) ) | \d\d[/.]\d\d[/.]\d{4} (?![\w/-]) ) )
  | (?<!\w) (?:AKIA|ASIA) (?P<access> [A-Z0-9]{16} ) (?!\w)
  | (?<!\w) gh[pousr]_ (?P<github> [A-Za-z0-9]{36,} )
  | (?<!\w) (?i:bearer) [ ]+ (?P<bearer> (?=[A-Za-z_.~+/-]*\d) [\w.~+/-]{16,} )
  | PRIVATE[ ]KEY-----(?:\s|\\[nr])* (?P<pem> [A-Za-z0-9+/]{40,} (?: (?:\s|\\[nr])+ [A-Za-z0-9+/]{40,} )*
      (?: (?:\s|\\[nr])+ [A-Za-z0-9+/]{1,39} (?= =* (?:\s|\\[nr])* -----END ) )? )
  | (?i: password | passwd | secret | token | api_?key ) ["']? \s* [=:] \s* ["']? (?P<secret> [\w+/.-]{8,} )
""", re.VERBOSE)


def permuted(value: int, size: int, key: bytes, kind: str) -> int:
    """The place of ``value`` in a keyed permutation of the numbers below ``size``."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask, width = (1 << half) - 1, (half + 7) // 8
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            seed = bytes([turn]) + size.to_bytes(64, "little") + right.to_bytes(width, "little")
            mixed = blake2b(seed, key=key, person=kind.encode()[:16], digest_size=min(width, 64)).digest()
            left, right = right, left ^ int.from_bytes(mixed, "little") & mask
        value = left << half | right
        if value < size:
            return value


def like(text: str, key: bytes, kind: str, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Another text with the same kinds of characters in the same places; marks stay as they are.

    Lower-case hexadecimal texts stay hexadecimal. Texts go on being permuted
    until one is valid, so the valid ones are permuted among themselves.
    """
    hexadecimal = kind == "secret" and set(text) <= set(HEX)
    for start in range(0, len(text), 80):  # longer texts than any such value are taken in parts
        part = text[start:start + 80]
        alphabets = [HEX if hexadecimal else next((a for a in (DIGITS, LOWER, UPPER) if c in a), c) for c in part]
        value, size = 0, 1
        for c, alphabet in zip(part, alphabets):
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
        while True:
            value = permuted(value, size, key, kind)
            rest, new = value, []
            for alphabet in reversed(alphabets):
                rest, at = divmod(rest, len(alphabet))
                new.append(alphabet[at])
            if valid("".join(reversed(new))):
                break
        text = text[:start] + "".join(reversed(new)) + text[start + 80:]
    return text


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    doubled = (int(d) if k % 2 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits)))
    return str(-sum(doubled) % 10)


def iban_digits(country: str, account: str) -> str:
    """The two check digits of an IBAN."""
    return f"{98 - int(''.join(str(int(c, 36)) for c in account + country + '00')) % 97:02d}"


def iban_in(found: str) -> str | None:
    """The IBAN that ``found`` starts with; upper-case words and numbers may follow it.

    The length that its country prescribes comes first, then the longest whose check digits are right.
    """
    ends = [at for at in range(len(found), 4, -1) if found[at - 1] != " " and found[at:at + 1] in ("", " ")]
    values = [(found[:end], found[:end].replace(" ", "")) for end in ends]
    values.sort(key=lambda value: len(value[1]) != IBAN_LENGTHS.get(found[:2]))
    return next((value for value, plain in values if len(plain) > 11 and iban_digits(plain[:2], plain[4:]) == plain[2:4]), None)


def _in_place(new: str, old: str) -> str:
    """The characters of ``new`` with the separators of ``old``."""
    left = iter(new)
    return "".join(next(left) if c.isalnum() else c for c in old)


def pseudonym(kind: str, value: str, key: bytes) -> str:
    """The replacement for a value of the given kind; a value that fails its format's checks stays."""
    plain = "".join(c for c in value if c.isalnum())
    if kind == "card":
        if luhn_digit(plain[:-1]) != plain[-1]:
            return value
        body = like(plain[:-1], key, kind)
        return _in_place(body + luhn_digit(body), value)
    if kind == "iban":
        account = like(plain[4:], key, kind)
        return _in_place(plain[:2] + iban_digits(plain[:2], account) + account, value)
    if kind == "phone":
        code = len(plain) - 10
        if value[0] == "+":
            code = next((n for n in (1, 2) if plain[:n] in SHORT_CODES), 3)
        return _in_place(plain[:code] + like(plain[code:], key, kind), value)
    if kind == "ssn":
        ordinary = lambda n: n[:3] not in ("000", "666") and n[0] != "9" and n[3:5] != "00" and n[5:] != "0000"
        return _in_place(like(plain, key, kind, ordinary), value)
    if kind == "address":
        octets = [int(o) for o in value.split(".")]
        if max(octets) > 255:
            return value
        return ".".join(map(str, permuted(int.from_bytes(octets), 1 << 32, key, kind).to_bytes(4)))
    if kind == "address6":
        try:
            number = int(IPv6Address(value))
        except ValueError:
            return value
        first, rest = divmod(number, 1 << 112)
        return str(IPv6Address(first << 112 | permuted(rest, 1 << 112, key, kind)))
    if kind == "pem":  # line by line, whether the lines end in line breaks or in their escaped form
        return "".join(like(part, key, kind) if part[:1].isalnum() or part[:1] in ("+", "/") else part
                       for part in re.split(r"((?:\s|\\[nr])+)", value))
    if kind == "day":
        form = "%Y-%m-%d" if value[4] == "-" else f"%d{value[2]}%m{value[5]}%Y"
        parts = [int(p) for p in re.split(r"\D", value)]
        year, month, day = parts if value[4] == "-" else reversed(parts)
        if month > 12 and form[1] == "d":  # the month comes first
            day, month, form = month, day, f"%m{value[2]}%d{value[5]}%Y"
        try:
            at = (date(year, month, day) - FIRST_DAY).days
        except ValueError:
            return value
        return (FIRST_DAY + timedelta(permuted(at, DAYS, key, kind))).strftime(form) if 0 <= at < DAYS else value
    return like(value, key, kind)


def pseudonymized(text: str, key: bytes) -> tuple[str, int]:
    """The text with all personal data replaced, and how many values that were."""
    parts, count, done, at = [], 0, 0, 0
    while match := FOUND.search(text, at):
        kind = match.lastgroup if match.lastgroup != "gap" else "card"
        value, start = match[kind], match.start(kind)
        if kind == "iban" and not (value := iban_in(value)):
            at = start + 4  # what follows the first four characters can be of another format
            continue
        new = pseudonym(kind, value, key)
        count += new != value
        parts += text[done:start], new
        done = at = start + len(value)
    return "".join(parts) + text[done:], count


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Add ``n_replaced`` and put pseudonyms into ``text``; other columns stay, a null text stays null.

    A column of the name ``n_replaced`` is replaced.
    """
    documents = documents.drop("n_replaced")
    marks = re.compile(rb"[0-9@=:]|AKIA|ASIA|gh[pousr]_|PRIVATE KEY")
    at = documents.columns.index("text")

    def row(*values):
        text, count = values[at], 0
        if text is not None and marks.search(text):
            text, count = pseudonymized(text.decode(), key)
        yield *values[:at], text, *values[at + 1:], count

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema)
    return map_rows(documents, row, f"{schema}, n_replaced int")


def secret_key(spark: SparkSession) -> bytes:
    """The key that ``pricelake.pseudonym.key`` names; without one, a new key that links values in this result only."""
    named = spark.conf.get(KEY_SETTING, None)
    return blake2b(named.encode(), digest_size=32).digest() if named else secrets.token_bytes(32)


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for its personal data, and how many values were replaced."""
    return pseudonymize(read_table(spark, tables_dir, "documents"), secret_key(spark))


def without_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with pseudonyms for their personal data, with their own columns."""
    renamed = documents.withColumnRenamed("n_replaced", "_own")
    replaced = pseudonymize(renamed, secret_key(documents.sparkSession)).drop("n_replaced")
    return replaced.withColumnRenamed("_own", "n_replaced").select(*documents.columns)
