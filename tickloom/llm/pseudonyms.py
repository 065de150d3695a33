"""Format-preserving pseudonymization of PII such as personal numbers, dates and addresses.

Each value is encoded as a mixed-radix list of symbols and permuted by a keyed Feistel network.
Every list decodes to a valid value, so no cycle walking is needed. The mapping is deterministic
across documents, one-to-one, and requires no lookup table.
"""

import hashlib
from calendar import monthrange
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_position,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    floor,
    format_string,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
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

from tickloom.llm.frames import bind_once, total, unpack_row_struct

FEISTEL_ROUNDS = 10

# The years 1900 to 2099 have 17 * 4297 days.
_MIN_DATE = date(1900, 1, 1)
_DAY_RADICES = [17, 4297]

# The dd/MM values in a non-leap year that cannot be parsed as MM/dd.
_UNAMBIGUOUS_DAY_MONTHS = [
    f"{day}/{month:02}"
    for month in range(1, 13)
    for day in range(13, monthrange(1, month)[1] + 1)
]

# European country codes, keyed by IBAN length.
_IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    23: "GI",
    24: "AD CZ ES RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}


@dataclass(frozen=True)
class _FeistelCipher:
    secret: str
    backwards: bool

    def permute(self, tweak: str, symbols: Column, radices: Column) -> Column:
        """Alternately shift the symbols at even and odd positions by a keyed hash of the others."""
        rounds = list(range(FEISTEL_ROUNDS))
        sign = -1 if self.backwards else 1

        def apply_round(state: Column, round_index: Column, moduli: Column) -> Column:
            def shift_symbol(digest: Column, symbol: Column, i: Column) -> Column:
                offset = sign * pmod(xxhash64(digest, i), moduli[i])
                shifted = pmod(symbol + offset, moduli[i]).cast("int")
                return when((i + round_index) % 2 == 0, shifted).otherwise(symbol)

            fixed_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
            round_input = concat(array(round_index), moduli, fixed_half).cast(
                "array<string>"
            )
            return bind_once(
                sha2(concat_ws(",", lit(self.secret), lit(tweak), round_input), 256),
                lambda digest: transform(
                    state, lambda symbol, i: shift_symbol(digest, symbol, i)
                ),
            )

        return bind_once(
            radices,
            lambda moduli: aggregate(
                lit(rounds[::sign]),
                symbols.cast("array<int>"),
                lambda state, round_index: apply_round(state, round_index, moduli),
            ),
        )


def _extract_all(pattern: str, value: Column) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _replace_matches(value: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    parts = zip_with(
        split(value, pattern),
        replacements.cast("array<string>"),
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    return array_join(parts, "")


def _permute_digits(cipher: _FeistelCipher, tweak: str, digits: Column) -> Column:
    return cipher.permute(tweak, digits, array_repeat(lit(10), size(digits)))


def _permute_characters(cipher: _FeistelCipher, tweak: str, value: Column) -> Column:
    """Permute ASCII digits and letters, preserving their class and case. Leave the rest as is."""
    characters = _extract_all("[A-Za-z0-9]", value)
    base_codes = transform(
        characters,
        lambda c: F.ascii(when(c >= "a", "a").when(c >= "A", "A").otherwise("0")),
    )
    radices = transform(characters, lambda c: when(c >= "A", 26).otherwise(10))
    symbols = zip_with(characters, base_codes, lambda c, base: F.ascii(c) - base)
    permuted = zip_with(
        cipher.permute(tweak, symbols, radices),
        base_codes,
        lambda symbol, base: char(symbol + base),
    )
    return _replace_matches(value, "[A-Za-z0-9]", permuted)


def _luhn_sum(digits: Column) -> Column:
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = reverse(digits.cast("array<int>"))
    return total(
        transform(
            reversed_digits, lambda d, i: when(i % 2 == 1, doubled[d]).otherwise(d)
        )
    )


def _permute_long_number(cipher: _FeistelCipher, value: Column) -> Column:
    """Permute a number, choosing the last digit to preserve its Luhn checksum.

    Valid card numbers stay valid, and other numbers never become valid card numbers.
    """
    digits = _extract_all(r"\d", value)

    def append_check_digit(payload: Column) -> Column:
        check_digit = pmod(
            _luhn_sum(digits) - _luhn_sum(array_append(payload, 0)), lit(10)
        )
        return array_append(payload, check_digit.cast("int"))

    payload = _permute_digits(cipher, "number", F.slice(digits, 1, size(digits) - 1))
    return _replace_matches(value, r"\d", bind_once(payload, append_check_digit))


def _permute_card(cipher: _FeistelCipher, value: Column) -> Column:
    return when(
        _luhn_sum(_extract_all(r"\d", value)) % 10 == 0,
        _permute_long_number(cipher, value),
    )


def _iban_remainder(account: Column, country: Column) -> Column:
    """Compute the IBAN mod-97 remainder with check digits 00, mapping A to Z to 10 to 35."""
    characters = _extract_all(r"[A-Z\d]", concat(account, country, lit("00")))
    numbers = transform(characters, lambda c: conv(c, 36, 10).cast("int"))
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )


def _permute_bank_account(cipher: _FeistelCipher, value: Column) -> Column:
    """Permute the account part of an IBAN, preserving the country code.

    The check digits (02 to 98) are adjusted to preserve the mod-97 remainder, and thus validity.
    """
    country, check_digits, account = _split_iban(value)

    def format_iban(new_account: Column) -> Column:
        delta = _iban_remainder(account, country) - _iban_remainder(
            new_account, country
        )
        return format_string(
            "%s%02d%s",
            country,
            pmod(check_digits - 2 + delta, lit(97)) + 2,
            new_account,
        )

    return bind_once(_permute_characters(cipher, "iban", account), format_iban)


def _permute_iban(cipher: _FeistelCipher, value: Column) -> Column:
    country, check_digits, account = _split_iban(value)
    is_valid = (_iban_remainder(account, country) + check_digits) % 97 == 1
    return when(is_valid, _permute_bank_account(cipher, value))


def _split_iban(value: Column) -> tuple[Column, Column, Column]:
    return value.substr(1, 2), value.substr(3, 2).cast("int"), substr(value, lit(5))


def _build_iban_pattern(length: int, countries: str) -> str:
    """Build a regex for IBANs written without spaces or in groups of four."""
    n_groups, remainder = divmod(length - 4, 4)
    last_group = rf" ?[A-Z\d]{{{remainder}}}" if remainder else ""
    return rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z\d]{{4}}){{{n_groups}}}{last_group}"


def _permute_phone(cipher: _FeistelCipher, value: Column) -> Column:
    """Permute a phone number, preserving the country code (its first digit, if not delimited)."""
    country_code = regexp_extract(value, r"^\+(?:1|\d{1,3}(?!\d)|\d)", 0)
    national_number = substr(value, F.length(country_code) + 1)
    digits = _permute_digits(cipher, "phone", _extract_all(r"\d", national_number))
    return concat(country_code, _replace_matches(national_number, r"\d", digits))


def _permute_ip_address(cipher: _FeistelCipher, value: Column) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_all(r"\d+", value)
    lower_bounds = transform(
        octets, lambda octet: lit([0, 10, 100])[F.length(octet) - 1]
    )
    radices = transform(octets, lambda octet: lit([10, 90, 156])[F.length(octet) - 1])
    symbols = zip_with(octets, lower_bounds, lambda octet, low: octet.cast("int") - low)
    permuted = zip_with(
        cipher.permute("ip", symbols, radices),
        lower_bounds,
        lambda symbol, low: symbol + low,
    )
    return _replace_matches(value, r"\d+", permuted)


def _permute_ssn(cipher: _FeistelCipher, value: Column) -> Column:
    """Permute an SSN within the valid ranges: area 1-899 except 666, group 1-99, serial 1-9999."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    return bind_once(
        cipher.permute("ssn", symbols, lit([898, 99, 9999])),
        lambda permuted: format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        ),
    )


def _permute_date(layout: str, cipher: _FeistelCipher, value: Column) -> Column:
    """Map a valid date to another valid date, consistently across date formats."""
    fields = (
        substring(value, layout.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "dd")
    )
    day_offset = datediff(concat_ws("-", *fields).try_cast("date"), lit(_MIN_DATE))
    base = _DAY_RADICES[1]
    permuted_date = bind_once(
        cipher.permute(
            "date",
            array(floor(day_offset / base), day_offset % base),
            lit(_DAY_RADICES),
        ),
        lambda permuted: date_add(
            lit(_MIN_DATE), permuted[0] * base + permuted[1]
        ).cast("string"),
    )
    template = layout.replace("yyyy", "$1").replace("MM", "$2").replace("dd", "$3")
    return when(
        day_offset.isNotNull(),
        regexp_replace(permuted_date, r"(\d+)-(\d+)-(\d+)", template),
    )


def _permute_day_first_date(cipher: _FeistelCipher, value: Column) -> Column:
    """Map an unambiguous day-first date, such as 25/12/1984, to another unambiguous one.

    The 49 leap days, from 1904 to 2096, are permuted among themselves.
    """
    day_months = split(lit(" ".join(_UNAMBIGUOUS_DAY_MONTHS)), " ")
    year_offset = value.substr(7, 4).cast("int") - 1900
    day_index = array_position(day_months, value.substr(1, 5)) - 1
    leap_index = floor(year_offset / 4) - 1
    regular_date = bind_once(
        cipher.permute(
            "late day",
            array(day_index, year_offset),
            lit([len(_UNAMBIGUOUS_DAY_MONTHS), 200]),
        ),
        lambda permuted: format_string(
            "%s/%d", day_months[permuted[0]], 1900 + permuted[1]
        ),
    )
    leap_date = bind_once(
        cipher.permute(
            "leap day", array(floor(leap_index / 7), leap_index % 7), lit([7, 7])
        ),
        lambda permuted: format_string(
            "29/02/%d", 1904 + 4 * (7 * permuted[0] + permuted[1])
        ),
    )
    is_leap_day = value.startswith("29/02") & (year_offset % 4 == 0) & (year_offset > 0)
    return when(day_index >= 0, regular_date).when(is_leap_day, leap_date)


def _permute_email(cipher: _FeistelCipher, value: Column) -> Column:
    """Permute the local part of an email address, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat_ws("@", _permute_characters(cipher, "email", local_part), domain)


_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_YEAR_PATTERN = r"(?:19|20)\d\d"
_LONG_NUMBER_PATTERN = r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"
_IBAN_FORMATS_PATTERN = "|".join(
    _build_iban_pattern(*entry) for entry in _IBAN_COUNTRIES_BY_LENGTH.items()
)
_IBAN_PATTERN = rf"(?=[A-Z][A-Z](?!0[01]|99)\d)(?:{_IBAN_FORMATS_PATTERN})"
_NORTH_AMERICAN_PHONE_PATTERN = r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
_INTERNATIONAL_PHONE_PATTERN = (
    r"\+[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)|\d)(?:[ .-]?\d){6,11}"
)

# (kind, pattern, replacement function) in priority order. Invalid values yield a null replacement.
_PII_FORMATS: tuple[
    tuple[str, str, Callable[[_FeistelCipher, Column], Column]], ...
] = (
    (
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d-]{1,63}(?:\.[\p{L}\d-]{1,63}){1,8}",
        _permute_email,
    ),
    (
        "ip_address",
        rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)",
        _permute_ip_address,
    ),
    ("date", rf"{_YEAR_PATTERN}-\d\d-\d\d", partial(_permute_date, "yyyy-MM-dd")),
    ("date", rf"{_YEAR_PATTERN}/\d\d/\d\d", partial(_permute_date, "yyyy/MM/dd")),
    ("date", rf"\d\d\.\d\d\.{_YEAR_PATTERN}", partial(_permute_date, "dd.MM.yyyy")),
    ("date", rf"\d\d/\d\d/{_YEAR_PATTERN}", partial(_permute_date, "MM/dd/yyyy")),
    ("date", rf"\d\d/\d\d/{_YEAR_PATTERN}", _permute_day_first_date),
    ("social_security", r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", _permute_ssn),
    ("iban", _IBAN_PATTERN, _permute_iban),
    ("account", _IBAN_PATTERN, _permute_bank_account),
    ("card", _LONG_NUMBER_PATTERN, _permute_card),
    ("account", _LONG_NUMBER_PATTERN, _permute_long_number),
    (
        "phone",
        f"{_NORTH_AMERICAN_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}",
        _permute_phone,
    ),
)

# A match must not be adjacent to a letter or digit, except that a time may follow a date.
_ANY_PII_PATTERN = "|".join(dict.fromkeys(pattern for _, pattern, _ in _PII_FORMATS))
_CANDIDATE_PATTERN = (
    rf"(?<![\p{{L}}\d])(?:{_ANY_PII_PATTERN})(?=T\d\d:|[^\p{{L}}\d]|\z)"
)


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms, row by row and without a shuffle.

    Covers payment cards, European IBANs, phone numbers, IPv4 addresses, US social security numbers,
    dates from 1900 to 2099, and the local part of email addresses. Lengths and separators are
    preserved, so text offsets remain valid. A card or IBAN with an invalid checksum may be a
    mistyped real one, so it is replaced as an "account" with the same checksum error. Impossible
    values, such as 30 February, are left unchanged. A date gets the same pseudonym in every format
    except dd/MM/yyyy, which is only assumed when the value cannot be parsed as MM/dd/yyyy.

    Adds ``pseudonyms`` (``kind`` and new ``value``, in text order) and ``n_replaced``. Null and
    empty texts are unchanged, and duplicate rows get the same result. A digest of the key appears
    in the query plan, so treat plans and event logs as being as sensitive as the key.
    """
    return _rewrite_pii(docs, key, backwards=False)


def depseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """Undo ``pseudonymize`` with the same key."""
    return _rewrite_pii(docs, key, backwards=True).drop("pseudonyms", "n_replaced")


def _rewrite_pii(docs: DataFrame, key: str, backwards: bool) -> DataFrame:
    if not key:
        raise ValueError("pseudonyms need a key")
    cipher = _FeistelCipher(hashlib.sha256(key.encode()).hexdigest(), backwards)

    def build_entry(kind: str | None, value: Column) -> Column:
        entry = struct(lit(kind).cast("string").alias("kind"), value.alias("value"))
        return when(value.isNotNull(), entry)

    def replace_candidate(value: Column) -> Column:
        attempts = (
            when(
                value.rlike(f"^(?:{pattern})$"),
                bind_once(permute_fn(cipher, value), partial(build_entry, kind)),
            )
            for kind, pattern, permute_fn in _PII_FORMATS
        )
        return coalesce(*attempts, build_entry(None, value))

    text, entries = col("row.text"), col("found")
    candidates = when(
        text.rlike(r"[\d@]"), _extract_all(_CANDIDATE_PATTERN, text)
    ).otherwise(array())
    rows = docs.select(struct("*").alias("row")).withColumn(
        "found", transform(candidates, replace_candidate)
    )
    valid_entries = F.filter(entries, lambda entry: entry["kind"].isNotNull())
    rewritten_text = _replace_matches(text, _CANDIDATE_PATTERN, entries["value"])
    new_text = when(size(entries) > 0, rewritten_text).otherwise(text)
    return unpack_row_struct(
        rows,
        {
            "text": new_text,
            "n_replaced": size(valid_entries),
            "pseudonyms": valid_entries,
        },
    )
