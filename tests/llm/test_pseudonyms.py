"""All personal data and keys here are made up for the tests."""

import datetime as dt
import hashlib
import ipaddress
import random
import re
from contextlib import suppress

import pytest
from pyspark.sql.functions import col, lit
from xxhash import xxh64

from millbook.llm.pseudonyms import FeistelCipher, date_format, pseudonymize
from tests.llm.support import EDGE_CASE_TEXTS, by_id, documents, add_conflicting_columns

VALID_PII = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "8000000000000003": "card",
    "3782-822463-10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "NO93 8601 1117 947": "iban",
    "PL61 1090 1014 0000 0712 1981 2874": "iban",
    "+1 (212) 555-0142": "phone",
    "212-555-0142": "phone",
    "+1 (112) 555-0142": "phone",
    "+44 20 7946 0958": "international phone",
    "+44 (20) 7946 0958": "international phone",
    "+44 (0)20 7946 0958": "international phone",
    "+49 30 123456": "international phone",
    "+46 8 123 456 78 90": "international phone",
    "+351 21 234 5678": "international phone",
    "219-09-9999": "social security number",
    "192.0.2.77": "ip address",
    "1984-02-29": "date",
    "29.02.1984": "date",
    "02/29/1984": "date",
    "25/12/1999": "date",
    "josé.Núñez@example.com": "email",
    "Émile@bücher.example": "email",
    "Иван7@example.com": "email",
    "Jo.Doe42@mail.example.com": "email",
    "jo.doe42@mail.example.com": "email",
}
INVALID_PII = [
    "4111111111111112",
    "DE88 3704 0044 0532 0130 00",
    "012-555-0142",
    "666-12-3456",
    "123-00-4567",
    "256.1.1.1",
    "01.2.3.4",
    "1.2.3.4.5",
    "1985-02-29",
    "1899-12-31",
    "31/04/1999",
    "2021 2022 2023 2025",
    "x4111111111111111",
    "version 4.0, page 12, @home",
]


def replace(spark, texts, key="test key", **options):
    return by_id(pseudonymize(documents(spark, texts), key, **options))


def shape(text):
    return [
        (char.isdigit(), char.isupper(), char.isascii()) if char.isalnum() else char
        for char in text
    ]


def extract_digits(text):
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def pseudonyms(spark):
    rows = replace(spark, [f"Écris à {value}, merci." for value in VALID_PII])
    assert [[match["kind"] for match in row["pseudonyms"]] for row in rows] == [
        [kind] for kind in VALID_PII.values()
    ]
    assert all(
        row["text"] == f"Écris à {row['pseudonyms'][0]['value']}, merci."
        for row in rows
    )
    return {value: row["pseudonyms"][0]["value"] for value, row in zip(VALID_PII, rows)}


def test_changes_every_value_and_preserves_format(pseudonyms):
    assert all(
        pseudonym != original and shape(pseudonym) == shape(original)
        for original, pseudonym in pseudonyms.items()
    )


def test_pseudonyms_are_valid_for_their_pii_type(pseudonyms):
    for original, pseudonym in pseudonyms.items():
        if VALID_PII[original] == "card":
            assert (
                sum(
                    sum(divmod(int(d) * (1 + i % 2), 10))
                    for i, d in enumerate(extract_digits(pseudonym)[::-1])
                )
                % 10
                == 0
            )
            assert pseudonym[0] == original[0]
        if VALID_PII[original] == "iban":
            assert (
                int(
                    "".join(
                        str(int(c, 36))
                        for c in (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
                    )
                )
                % 97
                == 1
            )
    assert ipaddress.ip_address(pseudonyms["192.0.2.77"]).version == 4
    assert re.fullmatch(
        r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}", pseudonyms["+1 (212) 555-0142"]
    )


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111 1111 1111 1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (212) 555-0142"]) == "1" + extract_digits(
        pseudonyms["212-555-0142"]
    )
    assert (
        pseudonyms["Jo.Doe42@mail.example.com"].lower()
        == pseudonyms["jo.doe42@mail.example.com"]
    )
    date = dt.date.fromisoformat(pseudonyms["1984-02-29"])
    assert (pseudonyms["29.02.1984"], pseudonyms["02/29/1984"]) == (
        f"{date:%d.%m.%Y}",
        f"{date:%m/%d/%Y}",
    )


def test_adjacent_numbers_do_not_affect_detection_or_pseudonyms(spark, pseudonyms):
    card = "4111 1111 1111 1111"
    uk_phone = "+44 20 7946 0958"
    german_phone = "+49 30 123456"
    cases = [
        ("paid 2024 {} ok", card),
        ("{} 24 hours", uk_phone),
        ("{} 2024", uk_phone),
        ("{} 24 hours", german_phone),
    ]
    cases += [("{} {} {}", card, card, "1984-02-29"), ("({}) (2)", german_phone)]
    cases += [(f"{year} {{}} {year}", card) for year in range(1990, 2030)]
    rows = replace(spark, [template.format(*values) for template, *values in cases])
    assert [row["text"] for row in rows] == [
        template.format(*map(pseudonyms.get, values)) for template, *values in cases
    ]
    assert (
        len(
            {
                extract_digits(
                    pseudonyms[f"+44 {area_code} 7946 0958"].replace("(0)", "")
                )
                for area_code in ("20", "(20)", "(0)20")
            }
        )
        == 1
    )


def apply_reference_feistel(kind, ranks, radices):
    secret = hashlib.sha256(f"{kind}\ntest key".encode()).hexdigest()
    ranks = list(ranks)
    for round_index in range(10):
        round_hash = hashlib.sha256(
            ",".join(
                map(
                    str,
                    [secret, round_index, len(ranks), *ranks[1 - round_index % 2 :: 2]],
                )
            ).encode()
        )
        for position in range(round_index % 2, len(ranks), 2):
            shift = xxh64(
                position.to_bytes(4, "little"),
                xxh64(round_hash.hexdigest().encode(), 42).intdigest(),
            ).digest()
            ranks[position] = (
                ranks[position] + int.from_bytes(shift, "big", signed=True)
            ) % radices[position]
    return ranks


def plain_pseudonym(word):
    """Return the reference pseudonym for a standalone card number, date or IP address; leave other words unchanged."""

    def append_check_digit(payload):
        return payload + str(
            -sum(
                sum(divmod(int(d) * (2 - i % 2), 10))
                for i, d in enumerate(payload[::-1])
            )
            % 10
        )

    def encrypt_date(date):
        high, low = apply_reference_feistel(
            "date", divmod((date - dt.datetime(1900, 1, 1)).days, 4297), (17, 4297)
        )
        return dt.datetime(1900, 1, 1) + dt.timedelta(high * 4297 + low)

    if word.isdigit() and append_check_digit(word[:-1]) == word:
        return append_check_digit(
            word[0]
            + "".join(
                map(
                    str,
                    apply_reference_feistel("card", map(int, word[1:-1]), [10] * 14),
                )
            )
        )
    for date_pattern, min_day in (("%Y-%m-%d", 1), ("%m/%d/%Y", 1), ("%d/%m/%Y", 13)):
        with suppress(ValueError):
            date = encrypt_date(dt.datetime.strptime(word, date_pattern))
            while date.day < min_day:
                date = encrypt_date(date)
            return date.strftime(date_pattern)
    with suppress(ValueError):
        octets = ipaddress.ip_address(word).packed
        octet_ranges = [
            [range(10), range(10, 100), range(100, 256)][len(str(octet)) - 1]
            for octet in octets
        ]
        ranks = apply_reference_feistel(
            "ip address",
            map(range.index, octet_ranges, octets),
            list(map(len, octet_ranges)),
        )
        return ".".join(
            str(octet_range[rank]) for octet_range, rank in zip(octet_ranges, ranks)
        )
    return word


def test_random_values_match_reference_implementation(spark):
    rng = random.Random(1)
    templates = [
        "{0:04d}-{1:02d}-{2:02d}",
        "{1:02d}/{2:02d}/{0}",
        "{3}.{1}.{2}.7",
        "{4:016d}",
    ]
    field_bounds = [(1900, 2100), (0, 20), (0, 33), (0, 300), (0, 10**16)]
    word_lists = [
        [
            rng.choice(templates).format(
                *(rng.randrange(*bounds) for bounds in field_bounds)
            )
            for _ in range(30)
        ]
        for _ in range(40)
    ]
    rows = replace(spark, [" ".join(words) for words in word_lists])
    assert [row["text"].split() for row in rows] == [
        list(map(plain_pseudonym, words)) for words in word_lists
    ]


def test_invalid_values_and_edge_case_texts_are_unchanged(spark):
    texts = INVALID_PII + EDGE_CASE_TEXTS
    assert [(row["text"], row["pseudonyms"]) for row in replace(spark, texts)] == [
        (text, []) for text in texts
    ]


def test_long_text_with_adjacent_values_round_trips_only_with_same_key(spark):
    text = " ".join(
        [
            *VALID_PII,
            *INVALID_PII,
            "2099-12-31T10:30:00",
            "1900-01-01",
            "899-99-9999",
            "filler " * 3000,
        ]
        * 10
    )
    (row,) = replace(spark, [text])
    assert len(row["text"]) == len(text) and not any(
        value in row["text"].replace(INVALID_PII[-2], "") for value in VALID_PII
    )
    assert replace(spark, [row["text"]], reverse=True)[0]["text"] == text
    assert (
        replace(spark, [row["text"]], key="other key", reverse=True)[0]["text"] != text
    )


def test_cipher_is_a_permutation_of_its_domain(spark):
    domain_df = spark.range(3 * 7 * 11).selectExpr(
        "array(1 + id % 3, id % 7, 10 + id % 11) AS cell"
    )
    permuted = FeistelCipher("secret").permute(
        col("cell"), lit([1, 0, 10]), lit([3, 7, 11])
    )
    rows = domain_df.select("cell", permuted).collect()
    assert sorted(row[0] for row in rows) == sorted(row[1] for row in rows)
    assert sum(row[0] == row[1] for row in rows) < 8


def test_formats_are_configurable(spark):
    (row,) = replace(
        spark, ["31/12/1999 192.0.2.77"], formats=[date_format("dd/MM/yyyy")]
    )
    assert dt.datetime.strptime(row["text"], "%d/%m/%Y 192.0.2.77").date() != dt.date(
        1999, 12, 31
    )


def test_handles_duplicate_rows_null_ids_conflicting_columns_and_empty_input(
    spark, pseudonyms
):
    docs = add_conflicting_columns(
        documents(spark, ["192.0.2.77"] * 3, [1, 1, None]),
        "pseudonyms",
        "value",
        "kind",
    )
    actual = [
        (row["text"], row["value"], row["odd.`name"])
        for row in by_id(pseudonymize(docs, "test key"))
    ]
    assert actual == [(pseudonyms["192.0.2.77"], "mine", "mine")] * 3
    assert replace(spark, []) == []
    with pytest.raises(ValueError):
        pseudonymize(docs, "")
