"""Format-preserving pseudonymization of PII, using only Spark SQL functions.

Each value is matched by regex, validated, and mapped by a keyed Feistel permutation to another valid value of the same
format. The mapping is deterministic, so pseudonyms are consistent across documents without a lookup table or a shuffle.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_repeat,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    element_at,
    floor,
    format_string,
    get,
    instr,
    left,
    length,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

_ROUNDS = 10
_FIRST_DAY = dt.date(1900, 1, 1)
# The years 1900 to 2099 have 17 x 4297 days.
_DAY_FACTORS = (17, 4297)
# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
# Calling codes by national number length, for countries where that length is almost always the same.
_CALLING_CODES = {
    8: "45 47 65 216 356 357 370 371 852 965 968 973 974",
    9: "27 31 33 34 40 41 48 56 61 94 212 351 380 420 421 966",
    10: "7 30 44 52 57 90 91 98",
}
# Calling codes have three digits, except for those listed here. A following "(0)" is not part of the national number.
_CALLING_PREFIX = r"\+(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d(?:\D{0,2}\d){2})(?: ?\(0\))?"
# Code point ranges for accented Latin, Greek and Cyrillic letters.
_SCRIPTS = (
    [(0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x24F), (0x1E00, 0x1EFF)],
    [(0x386, 0x3CE)],
    [(0x400, 0x4FF)],
)
# About 40% of day-first dates are also valid month-first. The chance of hitting this many in a row is negligible.
_MAX_DATE_CYCLE_WALKS = 64
# A match must not be part of a word or of a longer dotted number. A date may be followed by a time.
_LEFT_BOUNDARY = r"(?<![A-Za-z0-9_])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?:(?![A-Za-z0-9_]|\.[0-9])|(?=T[0-9]{2}:))"


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of integer arrays in which each element has its own range."""

    secret: str
    reverse: bool = False

    def permute(self, values: Column, lows: Column, sizes: Column) -> Column:
        """Map ``values``, with ``lows[i] <= values[i] < lows[i] + sizes[i]``, to another array in the same ranges.

        Even and odd indices form the two Feistel halves. Each round shifts one half by a keyed hash of the other.
        """

        def apply_round(state: Column, round_index: Column) -> Column:
            def is_active(index: Column) -> Column:
                return index % 2 == round_index % 2

            def shift_element(
                round_hash: Column, element: Column, index: Column
            ) -> Column:
                shift = pmod(xxhash64(round_hash, index), element["size"]) * (
                    -1 if self.reverse else 1
                )
                shifted = element.withField(
                    "rank", pmod(element["rank"] + shift, element["size"])
                )
                return when(is_active(index), shifted).otherwise(element)

            inactive_half = F.filter(
                state["rank"], lambda _, index: ~is_active(index)
            ).cast("array<string>")
            round_hash = sha2(
                concat_ws(
                    ",", lit(self.secret), round_index, size(state), inactive_half
                ),
                256,
            )
            return _let(
                round_hash,
                lambda digest: transform(
                    state, lambda x, i: shift_element(digest, x, i)
                ),
            )

        elements = arrays_zip(
            zip_with(values, lows, lambda value, low: value - low), lows, sizes
        )
        rounds = lit(sorted(range(_ROUNDS), reverse=self.reverse))
        permuted = aggregate(
            rounds,
            elements.cast("array<struct<rank:bigint,low:bigint,size:bigint>>"),
            apply_round,
        )
        return transform(permuted, lambda element: element["low"] + element["rank"])

    def permute_digits(self, digits: Column) -> Column:
        return self.permute(
            digits,
            array_repeat(lit(0), size(digits)),
            array_repeat(lit(10), size(digits)),
        )


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII. ``replace`` returns a value's pseudonym, or null if it is invalid.

    ``shape`` is a regex that matches the pseudonym wherever it matched the original value.
    """

    kind: str
    shape: str
    replace: Callable[[Column, FeistelCipher], Column]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), body)[0]


def _extract_numbers(text: Column, pattern: str = "[0-9]") -> Column:
    return regexp_extract_all(text, lit(pattern), 0).cast("array<bigint>")


def _replace_matches(
    text: Column, replacements: Column, pattern: str = "[0-9]"
) -> Column:
    """Replace the matches of ``pattern`` in ``text`` with ``replacements``, in order."""
    parts = zip_with(
        split(text, pattern),
        replacements,
        lambda segment, value: concat_ws("", segment, value),
    )
    return array_join(parts, "")


def _luhn_digit(payload: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    total = aggregate(
        transform(F.reverse(payload), weight_digit),
        lit(0).cast("long"),
        lambda acc, x: acc + x,
    )
    return pmod(-total, 10)


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    digits = _extract_numbers(value)
    payload = concat(
        F.slice(digits, 1, 1),
        cipher.permute_digits(F.slice(digits, 2, size(digits) - 2)),
    )
    is_valid = _luhn_digit(F.slice(digits, 1, size(digits) - 1)) == element_at(
        digits, -1
    )
    return when(
        is_valid,
        _let(
            payload, lambda x: _replace_matches(value, array_append(x, _luhn_digit(x)))
        ),
    )


def _pseudonymize_grouped_cards(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize the card numbers in a run of four-digit groups.

    Any four consecutive groups may be a card number, so all candidates are validated before non-overlapping ones are
    selected. Numbers with a major network's prefix take priority, then the leftmost.
    """

    def classify(number: Column) -> Column:
        return (
            when(number.isNull(), "-").when(number.rlike("^[3-6]"), "N").otherwise("n")
        )

    def replace_selected(pseudonyms: Column) -> Column:
        def replace_group(marker: Column, i: Column) -> Column:
            offset = marker.try_cast("int")
            new_group = substring(get(pseudonyms, i - offset), 5 * offset + 1, 4)
            return concat(
                coalesce(new_group, substring(value, 5 * i + 1, 4)),
                substring(value, 5 * i + 5, 1),
            )

        # Each group has a one-character label. In a selected card number, it is replaced by the group's offset (0-3).
        labels = concat(array_join(transform(pseudonyms, classify), ""), lit("---"))
        markers = regexp_replace(
            regexp_replace(labels, "N...", "0123"), "n[n-]{3}", "0123"
        )
        return when(
            labels.rlike("[Nn]"),
            array_join(transform(split(markers, ""), replace_group), ""),
        )

    starts = sequence(lit(1), length(value) - 18, lit(5))
    candidates = transform(starts, lambda start: substring(value, start, 19))
    return _let(
        transform(candidates, lambda candidate: _pseudonymize_card(candidate, cipher)),
        replace_selected,
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (remainder * when(number < 10, 10).otherwise(100) + number) % 97

    chars = regexp_extract_all(concat(account, country, lit("00")), lit("[0-9A-Z]"), 0)
    return format_string("%02d", 98 - aggregate(chars, lit(0), update_mod97))


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code and any letters and recomputing the check digits."""
    country = left(value, lit(2))
    check_digits = substring(value, 3, 2)
    account = substr(value, lit(5))
    new_account = _replace_matches(
        account, cipher.permute_digits(_extract_numbers(account))
    )
    is_valid = _iban_check_digits(country, account) == check_digits
    return when(
        is_valid,
        _let(new_account, lambda x: concat(country, _iban_check_digits(country, x), x)),
    )


def _pseudonymize_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a North American phone number, whose area code and exchange must start with 2 to 9.

    A value starting with +1 or a parenthesis is clearly a phone number, so it is accepted even if it violates that
    rule. Its pseudonym then violates the rule in the same way.
    """
    digits = _extract_numbers(value)
    national = F.slice(digits, -10, 10)
    lows, sizes = [lit(0)] * 10, [lit(10)] * 10
    for index in (0, 3):
        lows[index] = when(national[index] >= 2, 2).otherwise(0)
        sizes[index] = when(national[index] >= 2, 8).otherwise(2)
    permuted = cipher.permute(national, array(*lows), array(*sizes))
    is_valid = value.rlike(r"^[+(]") | ((national[0] >= 2) & (national[3] >= 2))
    return when(
        is_valid,
        _replace_matches(
            value, concat(F.slice(digits, 1, size(digits) - 10), permuted)
        ),
    )


def _pseudonymize_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an international phone number, preserving the calling code."""
    prefix = regexp_extract(value, _CALLING_PREFIX, 0)
    national = regexp_replace(value, _CALLING_PREFIX, "")
    return concat(
        prefix,
        _replace_matches(national, cipher.permute_digits(_extract_numbers(national))),
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN. The area must be 1 to 899, excluding 666, and the group and serial must be nonzero."""

    def format_ssn(parts: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            parts[0] + (parts[0] >= 666).cast("int"),
            parts[1],
            parts[2],
        )

    parts = _extract_numbers(value, "[0-9]+")
    ranks = array(parts[0] - (parts[0] > 666).cast("int"), parts[1], parts[2])
    is_valid = (array_min(parts) > 0) & (parts[0] < 900) & (parts[0] != 666)
    return when(
        is_valid,
        _let(cipher.permute(ranks, lit([1, 1, 1]), lit([898, 99, 9999])), format_ssn),
    )


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_numbers(value, "[0-9]+")
    lows = transform(
        octets, lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    sizes = transform(
        octets, lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156)
    )
    is_valid = (array_max(octets) < 256) & ~value.rlike(r"\b0[0-9]")
    return when(
        is_valid, _replace_matches(value, cipher.permute(octets, lows, sizes), "[0-9]+")
    )


def _pseudonymize_date(layout: str, value: Column, cipher: FeistelCipher) -> Column:
    fields = (
        substring(value, layout.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    )
    day = datediff(concat_ws("-", *fields).try_cast("date"), lit(_FIRST_DAY))
    n_rows, n_cols = _DAY_FACTORS
    permuted = cipher.permute(
        array(floor(day / n_cols), day % n_cols), lit([0, 0]), lit([n_rows, n_cols])
    )
    date = date_add(
        lit(_FIRST_DAY),
        _let(permuted, lambda coords: coords[0] * n_cols + coords[1]).cast("int"),
    )
    # Rearrange the ISO string to avoid date_format, which depends on the session time zone.
    template = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
    return when(
        day.between(0, n_rows * n_cols - 1),
        regexp_replace(date.cast("string"), "(.+)-(.+)-(.+)", template),
    )


def _pseudonymize_slash_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a date as month-first if valid. Otherwise, cycle-walk to another date valid only as day-first."""

    def cycle_walk(date: Column, step: Column) -> Column:
        return when((step > 0) & (date >= "13"), date).otherwise(
            _pseudonymize_date("dd/MM/yyyy", date, cipher)
        )

    day_first = aggregate(
        sequence(lit(0), lit(_MAX_DATE_CYCLE_WALKS)), value, cycle_walk
    )
    return when(value >= "13", day_first).otherwise(
        _pseudonymize_date("MM/dd/yyyy", value, cipher)
    )


def _alphabet(script: Sequence[tuple[int, int]]) -> str:
    """Return the lowercase letters of ``script`` that map one-to-one to an uppercase letter in the same script."""
    letters = {chr(code) for first, last in script for code in range(first, last + 1)}
    return "".join(
        sorted(
            ch
            for ch in letters
            if ch.upper() in letters - {ch} and ch.upper().lower() == ch
        )
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize only the local part. Digits map to digits, and letters to letters of the same alphabet and case."""
    alphabets = [string.digits, string.ascii_lowercase, *map(_alphabet, _SCRIPTS)]
    lowercase = "".join(alphabets)
    bounds = lit([0, *accumulate(map(len, alphabets))])
    charset = lit(lowercase + lowercase.upper())
    pattern = f"[{lowercase}{lowercase.upper()}]"

    def decode_char(old_index: Column, code: Column) -> Column:
        return substring(
            charset, (old_index - old_index % len(lowercase) + code + 1).cast("int"), 1
        )

    def permute_chars(indices: Column) -> Column:
        codes = transform(indices, lambda index: index % len(lowercase))
        lows = transform(
            codes, lambda code: array_max(F.filter(bounds, lambda bound: bound <= code))
        )
        sizes = transform(
            lows,
            lambda low: array_min(F.filter(bounds, lambda bound: bound > low)) - low,
        )
        return zip_with(indices, cipher.permute(codes, lows, sizes), decode_char)

    local_part = substring_index(value, "@", 1)
    indices = transform(
        regexp_extract_all(local_part, lit(pattern), 0),
        lambda ch: instr(charset, ch) - 1,
    )
    return concat_ws(
        "@",
        _replace_matches(local_part, _let(indices, permute_chars), pattern),
        substring_index(value, "@", -1),
    )


def date_format(layout: str) -> PiiFormat:
    """Build a ``PiiFormat`` for dates from 1900 to 2099, given a ``layout`` made of ``yyyy``, ``MM`` and ``dd``."""
    return PiiFormat(
        "date",
        re.sub("[yMd]", "[0-9]", re.escape(layout)),
        partial(_pseudonymize_date, layout),
    )


_IBAN_PATTERNS = (
    f"(?:{codes.replace(' ', '|')})\\d\\d(?: ?[0-9A-Z]){{{n - 4}}}"
    for n, codes in _IBAN_COUNTRIES.items()
)
# Includes combining diacritical marks.
_LETTERS = "A-Za-z\u0300-\u036f" + "".join(
    f"{chr(first)}-{chr(last)}" for script in _SCRIPTS for first, last in script
)
_MAILBOX = rf"[{_LETTERS}\d][{_LETTERS}\d._%+-]{{0,63}}+"
_DOMAIN = rf"(?:[{_LETTERS}\d-]{{1,63}}\.){{1,8}}[{_LETTERS}]{{2,24}}"
_TRUNK, _GAP = r"(?: ?\(0\))?+", r"\)?[ .-]?\(?"
# After ten digits, a variable-length number stops before a short group that follows a long one, such as "24 hours".
_PHONE_PATTERNS = [
    *(
        rf"(?:{codes.replace(' ', '|')}){_TRUNK}(?:{_GAP}\d){{{n}}}"
        for n, codes in _CALLING_CODES.items()
    ),
    rf"[2-9](?:{_TRUNK}{_GAP}\d){{7,9}}(?:(?!(?<=\d{{3}}) \d\d?(?![ .-]?\d))[ .-]?\d){{0,5}}",
]

FORMATS = (
    PiiFormat("email", f"{_MAILBOX}@{_DOMAIN}", _pseudonymize_email),
    PiiFormat(
        "iban", rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(_IBAN_PATTERNS)})", _pseudonymize_iban
    ),
    # A group followed by "-MM-" is the year of a date, not part of a card number.
    PiiFormat(
        "card",
        r"\d{4}(?:[ -]\d{4}(?!-\d\d-|\w|\.\d)){3,}+",
        _pseudonymize_grouped_cards,
    ),
    PiiFormat(
        "card", r"\d{16}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}", _pseudonymize_card
    ),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "international phone",
        rf"\+(?:{'|'.join(_PHONE_PATTERNS)})",
        _pseudonymize_international_phone,
    ),
    PiiFormat("social security number", r"\d{3}-\d{2}-\d{4}", _pseudonymize_ssn),
    PiiFormat("ip address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    *map(date_format, ("yyyy-MM-dd", "dd.MM.yyyy")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", _pseudonymize_slash_date),
)


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    reverse: bool = False,
) -> DataFrame:
    """Replace the valid card, account, phone and social security numbers, addresses and dates in ``text``.

    Adds ``pseudonyms``, the ``kind`` and new ``value`` of every replacement, in place of any column of that name.
    Texts of any length are searched whole and keep that length. Values that fail their check stay as they are, and so
    does a null or empty text, with no pseudonyms. Every row is treated on its own, repeated or not, and keeps its other
    columns. No documents give no rows. With ``reverse``, the same key restores the original texts, unless a card's
    pseudonym happens to form another valid number with the digit groups beside it.

    A hash of the key appears in the query plan, so guard plans and event logs like the key itself. The formats' ranges
    are small: this hides values from readers of the corpus, not from someone who can have chosen texts processed.
    """
    if not key:
        raise ValueError("the key must not be empty")

    def build_replacement(value: Column) -> Column:
        cases = []
        for fmt in formats:
            cipher = FeistelCipher(
                hashlib.sha256(f"{fmt.kind}\n{key}".encode()).hexdigest(), reverse
            )
            pseudonym = struct(
                lit(fmt.kind).alias("kind"), fmt.replace(value, cipher).alias("value")
            )
            cases.append(when(value.rlike(f"^(?:{fmt.shape})$"), pseudonym))
        return struct(value.alias("old"), coalesce(*cases).alias("new"))

    text, matches = col("text"), col("pseudonyms")
    pattern = (
        f"{_LEFT_BOUNDARY}(?:{'|'.join(fmt.shape for fmt in formats)}){_RIGHT_BOUNDARY}"
    )
    # Most prose contains no digit or @, and checking for those is much faster than running the full pattern.
    values = when(
        text.rlike("[0-9@]"), regexp_extract_all(text, lit(pattern), 0)
    ).otherwise(array())
    replacements = transform(
        matches, lambda match: coalesce(match["new"]["value"], match["old"])
    )
    return docs.withColumn(
        "pseudonyms", transform(values, build_replacement)
    ).withColumns(
        {
            "text": when(
                size(matches) > 0, _replace_matches(text, replacements, pattern)
            ).otherwise(text),
            "pseudonyms": F.filter(
                matches["new"], lambda pseudonym: pseudonym["value"].isNotNull()
            ),
        }
    )
