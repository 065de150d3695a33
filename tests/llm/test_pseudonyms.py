"""Pseudonymization tests. All numbers, addresses and keys are synthetic."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address

import pytest

from tests.helpers import get_physical_plan, collect_values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tickloom.llm.pseudonyms import pseudonymize, depseudonymize

SECRET_KEY = "made-up key"
PII_KIND_BY_VALUE = {
    "4111 1111 1111 1111": "card",
    "4111111111111111": "card",
    "3782-822463-10005": "card",
    "4111111111111112": "account",
    "+1 (017) 555-0113": "phone",
    "017-555-0113": "phone",
    "+44 20 7946 0958": "phone",
    "+4915112345678": "phone",
    "192.0.2.77": "ip_address",
    "078-05-1120": "social_security",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "1984/02/29": "date",
    "25/12/1984": "date",
    "DE89 3704 0044 0532 0130 00": "iban",
    "DE89370400440532013000": "iban",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "GB83 WEST 1234 5698 7654 32": "account",
    "Jo.é81@mail7.example.com": "email",
}


def pseudonymize_texts(spark, texts, key=SECRET_KEY):
    return collect_values(pseudonymize(documents(spark, texts), key), "text")


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    weighted = (
        int(digit) * (1 + index % 2)
        for index, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(sum(divmod(value, 10)) for value in weighted) % 10 == 0


def test_pseudonyms_preserve_format_and_referential_integrity(spark):
    def to_format_mask(text):
        return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d", "9", text)))

    texts = [f"\U0001f600 see {value}. Or ({value})" for value in PII_KIND_BY_VALUE]
    result = pseudonymize(documents(spark, texts), SECRET_KEY)
    assert "Exchange" not in get_physical_plan(result)
    pseudonyms = {}
    for (value, kind), original, (text, matches) in zip(
        PII_KIND_BY_VALUE.items(), texts, collect_values(result, "text", "pseudonyms")
    ):
        pseudonyms[value] = matches[0]["value"]
        assert matches == [{"kind": kind, "value": pseudonyms[value]}] * 2
        assert text == original.replace(
            value, pseudonyms[value]
        ) != original and to_format_mask(text) == to_format_mask(original)

    assert [passes_luhn(text) for text in list(pseudonyms.values())[:4]] == [
        True,
        True,
        True,
        False,
    ]
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (017) 555-0113"]) == "1" + extract_digits(
        pseudonyms["017-555-0113"]
    )
    assert (
        pseudonyms["DE89 3704 0044 0532 0130 00"].replace(" ", "")
        == pseudonyms["DE89370400440532013000"]
    )
    assert pseudonyms["1984/02/29"] == pseudonyms["1984-02-29"].replace("-", "/")
    day = datetime.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{day:%d.%m.%Y}",
        f"{day:%m/%d/%Y}",
    )
    assert pseudonymize_texts(spark, ["192.0.2.77"], "another made-up key") != [
        pseudonyms["192.0.2.77"]
    ]


@pytest.mark.parametrize("layouts", [["%Y-%m-%d"], ["%m/%d/%Y", "%d/%m/%Y"]])
def test_date_pseudonyms_are_a_permutation_of_valid_dates(spark, layouts):
    dates = [date(1900, 1, 1) + timedelta(n) for n in range(73_049)]
    date_strings = sorted(
        {format(day, date_format) for day in dates for date_format in layouts}
    )
    texts = [date_strings[start::8] for start in range(8)]
    result = pseudonymize(documents(spark, texts).repartition(8), SECRET_KEY)
    pseudonyms = [
        day
        for _, text in sorted(collect_values(result, "doc_id", "text"))
        for day in text.split()
    ]
    assert sorted(pseudonyms) == sorted(date_strings)
    assert (
        sum(day == original for day, original in zip(pseudonyms, sum(texts, []))) < 20
    )


def test_iban_pseudonyms_preserve_country_code_and_checksum(spark):
    def compute_mod97(iban):
        return (
            int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97
        )

    templates = [
        "NO{:02}86011117947",
        "BE{:02} 5390 0754 7034",
        "FR{:02}20041010050500013M02606",
    ]
    ibans = [
        template.format(check_digits)
        for template in templates
        for check_digits in range(2, 99)
    ]
    result = pseudonymize(
        documents(spark, [f"PAY {iban} THEN" for iban in ibans]), SECRET_KEY
    )
    for iban, (text, (match,)) in zip(
        ibans, collect_values(result, "text", "pseudonyms"), strict=True
    ):
        pseudonym = match["value"]
        assert (
            text == f"PAY {pseudonym} THEN"
            and pseudonym[:2] == iban[:2]
            and pseudonym[4:] != iban[4:]
        )
        assert compute_mod97(pseudonym) == compute_mod97(iban)
        assert match["kind"] == ("iban" if compute_mod97(iban) == 1 else "account")


def test_depseudonymize_restores_original_texts(spark):
    ip_addresses = [f"{n}.{n * 7 % 256}.0.{255 - n}" for n in range(256)]
    ssns = [f"{n:03}-{n % 99 + 1:02}-{n:04}" for n in range(1, 900)]
    texts = [
        ", ".join(ip_addresses),
        " ".join(ssns),
        "; ".join(PII_KIND_BY_VALUE),
        "2024-03-01T12:00",
        *EDGE_CASE_TEXTS,
    ]
    pseudonymized = pseudonymize_texts(spark, texts)
    assert all(text != original for text, original in zip(pseudonymized[:4], texts))
    assert len(set(map(IPv4Address, pseudonymized[0].split(", ")))) == 256
    assert (
        collect_values(
            depseudonymize(documents(spark, pseudonymized), SECRET_KEY), "text"
        )
        == texts
    )


def test_invalid_values_are_left_unchanged(spark):
    texts = [
        "2023-02-30",
        "13/13/2020",
        "256.1.1.1",
        "1.2.3.4.5",
        "666-12-3456",
        "version 4.0.",
    ]
    texts += [
        "31/04/2020",
        "29/02/1900",
        "29/02/2023",
        "XX89370400440532013000",
        "DE89 3704",
    ]
    texts += ["a4111111111111111", "1" * 20, "12345", "no@domain", *EDGE_CASE_TEXTS]
    result = pseudonymize(documents(spark, texts), SECRET_KEY)
    assert collect_values(result, "text", "n_replaced") == [(text, 0) for text in texts]
    with pytest.raises(ValueError, match="key"):
        pseudonymize(result, "")
