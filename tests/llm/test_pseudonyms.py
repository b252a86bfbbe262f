"""Tests for PII pseudonymisation. All numbers, addresses, keys and secrets are synthetic or published test values."""

import datetime
import ipaddress
import random
import re

import pytest

from chalkline.llm.feistel import FeistelCipher
from chalkline.llm.pii_formats import DAY_FIRST_FORMATS, FORMATS
from chalkline.llm.pseudonyms import pseudonymise, depseudonymise
from chalkline.llm.queries import PSEUDONYM_KEY_CONF, pseudonymised_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, collect_sorted_by_id
from tests.support import collect_sorted_tuples

KEY = "made-up key"
PII_VALUES = {
    "4111111111111111": "card",
    "4111 1111 1111 1111": "card",
    "3782-822463-10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "219-09-9999": "social_security",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "212 555 0147": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ipv4",
    "2001:db8::8a2e:370:7334": "ipv6",
    "2001:0DB8:0000:0000:0000:8A2E:0370:7334": "ipv6",
    "00:00:5e:00:53:af": "mac",
    "00-00-5E-00-53-AF": "mac",
    "2024-02-29": "date",
    "29.02.2024": "date",
    "02/29/2024": "date",
    "29/02/2024": "date",
    "February 29, 2024": "date",
    "jo.doe7@mail.example.com": "email",
    "JO.DOE7@MAIL.EXAMPLE.COM": "email",
    "zoë@example.org": "email",
}
PII_NEAR_MISSES = [
    "4111111111111112",
    "0.4111111111111111",
    "x4111111111111111",
    "DE88370400440532013000",
    "666-12-3456",
    "192.0.2.256",
    "1.2.3.4.5",
    "2001:db8:1:2:3 at 10:30:59",
    "face::add::bed and ::1",
    "the Bearer of news",
    "2023-02-29",
    "1066-10-14",
    "version 2.0, see @someone at 10:30",
]


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    rows = collect_sorted_by_id(
        pseudonymise(
            make_documents_df(
                spark, enumerate(f"🧗\nSee {value}!" for value in PII_VALUES)
            ),
            KEY,
        )
    )
    for row, kind in zip(rows, PII_VALUES.values()):
        (span,) = row["pii_spans"]
        assert (span["kind"], span["start"], span["end"]) == (
            kind,
            6,
            len(row["text"]) - 1,
        )
    return {value: row["text"][6:-1] for value, row in zip(PII_VALUES, rows)}


@pytest.mark.parametrize("bound", [1, 2, 10, 97, 1000])
def test_feistel_cipher_is_invertible_permutation(bound):
    cipher = FeistelCipher(KEY)
    ciphertexts = [cipher.permute(value, bound) for value in range(bound)]
    assert (
        sorted(ciphertexts)
        == [
            cipher.permute(ciphertext, bound, inverse=True)
            for ciphertext in ciphertexts
        ]
        == list(range(bound))
    )


def test_keys_and_tweaks_give_different_permutations():
    assert (
        len(
            {
                FeistelCipher(key).permute(5, 10**12, tweak)
                for key in "ab"
                for tweak in "xy"
            }
        )
        == 4
    )


def test_pseudonyms_differ_but_preserve_format(pseudonyms):
    def to_format_mask(text: str) -> list[str]:
        return [
            (
                "9"
                if char.isdigit()
                else "A" if char.isupper() else "a" if char.islower() else char
            )
            for char in text
        ]

    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value and (
            to_format_mask(pseudonym) == to_format_mask(value) or "February" in value
        )
    assert pseudonyms["+44 20 7946 0958"].startswith("+44") and pseudonyms[
        "zoë@example.org"
    ].endswith(".org")


def test_pseudonyms_are_valid(pseudonyms):
    digits = [int(digit) for digit in pseudonyms["4111111111111111"]]
    assert (
        sum(digits[1::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[::2])
    ) % 10 == 0
    iban = pseudonyms["DE89370400440532013000"]
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1
    assert all(int(octet) < 256 for octet in pseudonyms["192.0.2.17"].split("."))


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        pseudonyms["4111 1111 1111 1111"].replace(" ", "")
        == pseudonyms["4111111111111111"]
    )
    assert re.findall(r"\d{3,}", pseudonyms["+1 (202) 555-0143"]) == pseudonyms[
        "202.555.0143"
    ].split(".")
    assert (
        pseudonyms["JO.DOE7@MAIL.EXAMPLE.COM"].lower()
        == pseudonyms["jo.doe7@mail.example.com"]
    )
    assert (
        len(
            {
                ipaddress.ip_address(pseudonyms[value])
                for value, kind in PII_VALUES.items()
                if kind == "ipv6"
            }
        )
        == 1
    )
    assert pseudonyms["00-00-5E-00-53-AF"].lower().split("-") == pseudonyms[
        "00:00:5e:00:53:af"
    ].split(":")
    date = datetime.date.fromisoformat(pseudonyms["2024-02-29"])
    assert (pseudonyms["29.02.2024"], pseudonyms["02/29/2024"]) == (
        f"{date:%d.%m.%Y}",
        f"{date:%m/%d/%Y}",
    )
    assert pseudonyms["February 29, 2024"] == f"{date:%B} {date.day}, {date.year}"


def test_month_names_round_trip_in_four_languages(spark):
    texts = [
        "1990-03-12",
        "12 March 1990",
        "12 März 1990",
        "12. März 1990",
        "12 mars 1990",
        "12 de marzo de 1990",
    ]
    docs = make_documents_df(spark, enumerate([*texts, "12/03/1990"]))
    pseudonymised = pseudonymise(docs, KEY, day_first=True)
    iso_date, *month_name_dates, slash_date = (
        row["text"] for row in collect_sorted_by_id(pseudonymised)
    )
    date = datetime.date.fromisoformat(iso_date)
    assert (
        all(
            re.fullmatch(rf"{date.day}\.? \D+ {date.year}", text)
            for text in month_name_dates
        )
        and slash_date == f"{date:%d/%m/%Y}"
    )
    assert collect_sorted_tuples(
        depseudonymise(pseudonymised, KEY)
    ) == collect_sorted_tuples(docs)


@pytest.mark.parametrize(
    "layout, formats",
    [
        *(
            (layout, FORMATS)
            for layout in ("%d/%m/%Y", "%m/%d/%Y", "%Y-%m-%d", "%d.%m.%Y", "%d %B %Y")
        ),
        ("%m/%d/%Y", DAY_FIRST_FORMATS),
    ],
)
def test_dates_map_one_to_one_to_valid_dates(layout, formats):
    def pseudonymise_date(text: str) -> str:
        """Pseudonymise a date with a cheap modular shift; the Feistel cipher is tested separately."""
        return next(
            converted
            for fmt in matching_formats
            if (
                converted := fmt.convert(
                    text, lambda value, bound: (value + 9999) % bound
                )
            )
        )

    dates = [
        datetime.datetime(1900, 1, 1) + datetime.timedelta(offset)
        for offset in range(73_049)
    ]
    matching_formats = [
        fmt
        for fmt in formats.values()
        if fmt.pattern.fullmatch(f"{dates[-1]:{layout}}")
    ]
    assert (
        sorted(
            datetime.datetime.strptime(pseudonymise_date(f"{date:{layout}}"), layout)
            for date in dates
        )
        == dates
    )


def test_no_original_iban_or_card_number_remains_as_substring(spark):
    def is_valid_iban(text: str) -> bool:
        number = int("".join(str(int(char, 36)) for char in text[4:] + text[:4]))
        return (
            bool(re.fullmatch(r"[A-Z]{2}\d\d[A-Z\d]{11,}", text)) and number % 97 == 1
        )

    def is_valid_card(text: str) -> bool:
        luhn_terms = (
            str(int(digit) * (1 + index % 2)) for index, digit in enumerate(text[::-1])
        )
        return (
            text.isdigit()
            and len(text) == 16
            and sum(map(int, "".join(luhn_terms))) % 10 == 0
        )

    def find_account_numbers(text: str) -> set[str]:
        words = text.split()
        candidates = {
            "".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        }
        return {
            candidate
            for candidate in candidates
            if is_valid_iban(candidate) or is_valid_card(candidate)
        }

    accounts = [
        "BE68 5390 0754 7034",
        "SC18 SSCB 1101 0000 0000 0000 1497 USD",
        "NO93 8601 1117 947",
    ]
    accounts += [
        "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
        "AT611904300234573201",
        "4111 1111 1111 1111",
    ]
    rng = random.Random(6)
    distractors = ["100 EUR", "BANK", "2024", "IBAN", "to", "7", "AB12"]
    texts = [
        f"{rng.choice(distractors)} {account} {suffix}"
        for account in accounts
        for suffix in distractors
    ]
    rows = collect_sorted_by_id(
        pseudonymise(make_documents_df(spark, enumerate(texts)), KEY)
    )
    for text, row, suffix in zip(texts, rows, distractors * len(accounts), strict=True):
        assert find_account_numbers(text) and not find_account_numbers(
            text
        ) & find_account_numbers(row["text"])
        assert find_account_numbers(row["text"]) and row["text"].endswith(f" {suffix}")


def test_near_misses_and_edge_case_texts_are_unchanged(spark):
    texts = [*PII_NEAR_MISSES, *EDGE_CASE_TEXTS, "7" * 200_000, "a." * 50_000 + "@"]
    rows = collect_sorted_by_id(
        pseudonymise(make_documents_df(spark, enumerate(texts)), KEY)
    )
    assert [(row["text"], row["pii_spans"]) for row in rows] == [
        (text, []) for text in texts
    ]


def test_depseudonymise_restores_text_only_with_correct_key(spark):
    secret = "0123456789abcdef0123"
    pii_text = " ".join(
        [*PII_VALUES, f'token = "{secret}"', "1234 4111 1111 1111 1111"]
    )
    docs = make_documents_df(
        spark, [(1, f"{pii_text}\n{pii_text}"), (1, pii_text), (None, None), (2, "")]
    )
    pseudonymised = pseudonymise(docs, KEY)
    assert not any(
        value in (row.text or "")
        for row in pseudonymised.collect()
        for value in [*PII_VALUES, secret]
    )
    assert (
        collect_sorted_tuples(depseudonymise(pseudonymised, KEY))
        == collect_sorted_tuples(docs)
        != collect_sorted_tuples(depseudonymise(pseudonymised, "another key"))
    )


def test_secrets_are_replaced_fully_and_consistently_across_contexts(spark):
    token = "ghp_" + "MadeUp" * 6
    segment = "made0up1part2"
    dotted_secret = f"Bearer {segment}.{segment}.{segment}"
    long_secret = f"key={segment * 20_000}"
    docs = make_documents_df(
        spark,
        enumerate(
            [token, f"token: {token}", f"Bearer {token}", dotted_secret, long_secret]
        ),
    )
    pseudonymised = pseudonymise(docs, KEY)
    standalone, assignment, bearer, *other_texts = (
        row["text"] for row in collect_sorted_by_id(pseudonymised)
    )
    assert (
        standalone != token
        and standalone.startswith("ghp_")
        and (assignment, bearer) == (f"token: {standalone}", f"Bearer {standalone}")
    )
    assert not any(segment in text for text in other_texts)
    assert collect_sorted_tuples(
        depseudonymise(pseudonymised, KEY)
    ) == collect_sorted_tuples(docs)


def test_assigned_secrets_are_replaced_regardless_of_length_or_characters(spark):
    # These credentials are synthetic test values.
    cases = [
        ("password=", "hunter2", " stays"),
        ('password: "', "S3cret!pass#2024", '" stays'),
        ('token="', "abcdefghijkl!rest", '", stays'),
        ("SECRET  =  '", "two wörds it\\'s here", "' stays"),
        ('{"apiKey": "', "left open", ""),
        ("password=", "!@#$%^&*", ""),
        ("token: ghp_", "MadeUpMadeUp!rest", ""),
        ("password=", "jodoe@example.de!rest", ""),
        ("secret: ", "4111 1111 1111 1111", " stays"),
        ("key=", "key=madeup" * 20_000, ""),
    ]
    docs = make_documents_df(spark, enumerate(map("".join, cases)))
    pseudonymised = pseudonymise(docs, KEY)
    for (prefix, value, suffix), row in zip(
        cases, collect_sorted_by_id(pseudonymised), strict=True
    ):
        pseudonym = row["text"][len(prefix) :][: len(value)]
        assert row["text"] == prefix + pseudonym + suffix and pseudonym != value
        assert not {*re.findall(r"\w{4,}", value)} & {*re.findall(r"\w+", pseudonym)}
    assert collect_sorted_tuples(
        depseudonymise(pseudonymised, KEY)
    ) == collect_sorted_tuples(docs)


def test_text_without_secret_assignment_is_unchanged(spark):
    texts = [
        "monkey: banana",
        'password="" stays',
        "password:\nstays",
        "if token == other",
        "Token::new",
    ]
    texts += [
        "sorted(xs, key=len)",
        "xs.sort(key=lambda x: -x)",
        "max(rows, key=length_of_the_row)",
    ]
    rows = collect_sorted_by_id(
        pseudonymise(make_documents_df(spark, enumerate(texts)), KEY)
    )
    assert [(row["text"], row["pii_spans"]) for row in rows] == [
        (text, []) for text in texts
    ]


def test_all_emails_and_phone_numbers_in_sample_data_are_replaced(spark, sample_dir):
    def extract_contacts(docs) -> list[str]:
        return re.findall(
            r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}",
            " ".join(row["text"] for row in collect_sorted_by_id(docs)),
        )

    before = extract_contacts(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    default_key_docs = pseudonymised_documents(spark, sample_dir)
    spark.conf.set(PSEUDONYM_KEY_CONF, KEY)
    try:
        after = extract_contacts(pseudonymised_documents(spark, sample_dir))
    finally:
        spark.conf.unset(PSEUDONYM_KEY_CONF)
    assert len(before) == len(after) > 0 and not {*after} & {
        *before,
        *extract_contacts(default_key_docs),
    }
    assert len({*before}) == len({*after}) == len({*zip(before, after)})
