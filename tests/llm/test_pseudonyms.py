"""All numbers, addresses and secrets in these tests are synthetic."""

import hashlib
import ipaddress
import random
import re
import unicodedata
from datetime import date, datetime, timedelta

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_tuples
from vitrine.llm import pseudonyms, queries
from vitrine.llm.feistel import FeistelCipher
from vitrine.sources.tables import read_table

SECRET = "made-up secret"
NON_PII_TEXTS = [
    "4111111111111112",
    "x4111111111111111",
    "0.4111111111111111",
    "256.1.1.1 1.2.3.4.5 01.2.3.4",
    "000-12-3456 666-12-3456 900-12-3456 123-00-4567 123-45-0000",
    "2023-02-29 13/01/2020 31.04.2020 1899-01-01",
    "DE88370400440532013000",
    "version 2.0, 3 of 1234567 in 2024, at 5 @ 3, user@host",
]
EQUIVALENT_VALUES = [
    ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    ["+1 (212) 555-0147", "212.555.0147", "(212) 555-0147", "+12125550147"],
]


def extract_digits(text):
    return re.sub(r"\D", "", text)


def passes_luhn(text):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


def passes_mod_97(text):
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def generate_pii_cases():
    """Yield ``(kind, value, validator)`` for valid PII values. Each pseudonym must pass the validator."""
    rng = random.Random(0)

    def digits(n):
        return "".join(rng.choices("0123456789", k=n))

    for _ in range(40):
        payload, account = (
            digits(rng.randint(12, 18)),
            f"WEST {digits(4)} {digits(4)} {digits(4)} {digits(2)}",
        )
        day = date(1900, 1, 1) + timedelta(rng.randrange(73049))
        yield "card", next(
            filter(passes_luhn, (f"{payload}{n}" for n in range(10)))
        ), passes_luhn
        yield "iban", next(
            filter(passes_mod_97, (f"GB{n:02} {account}" for n in range(2, 99)))
        ), passes_mod_97
        yield "ip", str(ipaddress.ip_address(rng.getrandbits(32))), ipaddress.ip_address
        ssn = f"{rng.choice([1, 665, 667, 899]):03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}"
        yield "ssn", ssn, re.compile(
            r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}"
        ).fullmatch
        yield "phone", f"+1 (2{digits(2)}) 555-{digits(4)}", re.compile(
            r"\+1 \([2-9]\d\d\) [2-9]"
        ).match
        yield "phone", f"+1 (0{digits(2)}) 155-{digits(4)}", re.compile(
            r"\+1 \([01]\d\d\) [01]"
        ).match
        yield "email", f"Ян.é{digits(1)}@example.org", re.compile(
            r"[А-Я][а-я]\.[ß-ö]\d@example\.org"
        ).fullmatch
        yield "phone", f"+49 30 {digits(7)}", re.compile(r"\+49").match
        yield "email", f"Jo.Doe+{digits(3)}@mail.example.org", re.compile(
            r"@mail\.example\.org$"
        ).search
        for date_format in ("%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y"):
            yield "date", day.strftime(
                date_format
            ), lambda text, date_format=date_format: datetime.strptime(
                text, date_format
            )


def reference_permute(symbols, radices, domain, key):
    def apply_feistel_rounds(state, rounds, direction):
        for round_index in rounds:
            message = ":".join(
                map(
                    str,
                    [
                        key,
                        domain,
                        *radices,
                        round_index,
                        *state[1 - round_index % 2 :: 2],
                    ],
                )
            )
            seed = xxhash.xxh64_intdigest(
                hashlib.sha256(message.encode()).hexdigest().encode(), 42
            )
            for i in range(round_index % 2, len(state), 2):
                shift = xxhash.xxh64_intdigest(i.to_bytes(4, "little"), seed) >> 2
                state[i] = (state[i] + direction * shift) % radices[i]
        return state

    encrypted = apply_feistel_rounds(list(symbols), range(10), 1)
    for i, radix in enumerate(radices):
        encrypted[i] = (encrypted[i] + 1) % radix
        if encrypted[i]:
            break
    return apply_feistel_rounds(encrypted, reversed(range(10)), -1)


def shape(text):
    return [
        unicodedata.category(character) if character.isalnum() else character
        for character in text
    ]


def pseudonymize_texts(spark, texts, secret=SECRET, **options):
    rows = collect_tuples(
        pseudonyms.pseudonymize(make_documents_df(spark, texts), secret, **options),
        "doc_id",
        "text",
        "pii_kinds",
    )
    return [row[1:] for row in rows]


@pytest.mark.parametrize("radices", [[7], [17, 43], [2, 10, 3, 26]])
def test_feistel_permutation_is_invertible_single_cycle(spark, radices):
    symbols, size = [], 1
    for radix in radices:
        symbols, size = [*symbols, F.floor(F.col("id") / size) % radix], size * radix
    df = spark.range(size).select(F.array(*symbols).alias("old"))
    df = df.withColumn(
        "new", FeistelCipher("k").permute(F.col("old"), F.lit(radices), F.lit("d"))
    )
    df = df.withColumn(
        "back",
        FeistelCipher("k", inverse=True).permute(
            F.col("new"), F.lit(radices), F.lit("d")
        ),
    )
    original, permuted, restored = zip(*collect_tuples(df))
    assert (
        sorted(permuted) == sorted(original)
        and restored == original
        and all(a != b for a, b in zip(original, permuted))
    )
    assert list(permuted) == [
        reference_permute(symbols, radices, "d", "k") for symbols in original
    ]
    successors = dict(zip(map(tuple, original), map(tuple, permuted)))
    cycle = [tuple(original[0])]
    while successors[cycle[-1]] != cycle[0]:
        cycle.append(successors[cycle[-1]])
    assert len(cycle) == size


def test_card_and_iban_pseudonyms_match_reference(spark):
    key = hashlib.sha256(SECRET.encode()).hexdigest()

    def permute_digits(text, domain):
        digits = iter(
            reference_permute(
                list(map(int, extract_digits(text))),
                [10] * len(extract_digits(text)),
                domain,
                key,
            )
        )
        return re.sub(r"\d", lambda _: str(next(digits)), text)

    def reference_pseudonym(kind, value, validator):
        if kind == "card":
            return next(
                filter(
                    validator,
                    (
                        f"{value[0]}{permute_digits(value[1:-1], kind)}{n}"
                        for n in range(10)
                    ),
                )
            )
        account = permute_digits(value[4:], value[:2])
        return next(
            filter(validator, (f"{value[:2]}{n:02}{account}" for n in range(2, 99)))
        )

    cases = [case for case in generate_pii_cases() if case[0] in ("card", "iban")]
    assert pseudonymize_texts(spark, [f"a {value}." for _, value, _ in cases]) == [
        (f"a {reference_pseudonym(*c)}.", [c[0]]) for c in cases
    ]


def test_pseudonym_is_independent_of_adjacent_numbers(spark):
    values = [
        "4111 1111 1111 1111",
        "BE68 5390 0754 7034",
        "+49 30 1234567",
        "+47 21 23 45 67",
        "2024-03-01",
    ]
    pseudonym_by_value = {
        value: text
        for value, (text, _) in zip(
            [*values, "+49 30 123456"],
            pseudonymize_texts(spark, [*values, "+49 30 123456"]),
        )
    }
    templates = [
        f"in {year} {{}} {year - 1900} times" for year in range(1900, 2030)
    ] + ["{} BANK", "{} 1234 5678"]
    cases = [(template, [value]) for template in templates for value in values]
    cases += [
        ("{} {}", [first, second]) for first in pseudonym_by_value for second in values
    ] + [("{} " * 3000, values[:1] * 3000)]
    actual = pseudonymize_texts(
        spark, [template.format(*pii_values) for template, pii_values in cases]
    )
    assert all(value != pseudonym for value, pseudonym in pseudonym_by_value.items())
    for (template, pii_values), (text, kinds) in zip(cases, actual, strict=True):
        assert (text, len(kinds)) == (
            template.format(*map(pseudonym_by_value.get, pii_values)),
            len(pii_values),
        )


def test_replaces_email_local_parts_in_any_script(spark):
    local_parts = ["محمد", "דוד", "राम", "สมชาย", "Արամ", "1984-03-07"]
    pseudonymized = pseudonymize_texts(
        spark, [f"{local_part}@example.org" for local_part in local_parts]
    )
    assert all(
        local_part not in text and kinds == ["email"]
        for local_part, (text, kinds) in zip(local_parts, pseudonymized)
    )
    restored_df = pseudonyms.restore(
        make_documents_df(spark, [text for text, _ in pseudonymized]), SECRET
    )
    assert collect_tuples(restored_df, "doc_id", "text") == [
        (i, f"{local_part}@example.org") for i, local_part in enumerate(local_parts)
    ]


def test_pseudonyms_are_valid_and_preserve_format(spark):
    kinds, values, validators = zip(*generate_pii_cases())
    for kind, value, validator, (pseudonym, detected_kinds) in zip(
        kinds, values, validators, pseudonymize_texts(spark, values), strict=True
    ):
        assert (
            detected_kinds == [kind]
            and pseudonym != value
            and shape(pseudonym) == shape(value)
            and validator(pseudonym)
        )


def test_pseudonymize_and_restore_round_trip(spark):
    values = [value for _, value, _ in generate_pii_cases()]
    texts = [
        ", é ".join(values),
        f"{generate_text(100_000)} ({values[0]}).",
        "at 2024-03-01T10:00",
        *NON_PII_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    pseudonymized = pseudonymize_texts(spark, texts)
    assert [len(kinds) for _, kinds in pseudonymized[:3]] == [len(values), 1, 1]
    assert pseudonymized[3:] == [(text, []) for text in texts[3:]]
    restored_df = pseudonyms.restore(
        make_documents_df(spark, [text for text, _ in pseudonymized]), SECRET
    )
    assert collect_tuples(restored_df, "doc_id", "text") == list(enumerate(texts))


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    cards, phones = EQUIVALENT_VALUES
    texts = [
        *cards,
        *phones,
        "1984-03-07",
        "7/3/1984",
        "07.03.1984",
        "Jo@Example.org",
        "jo@example.org",
    ]
    *numbers, iso, slashed, dotted, upper, lower = (
        text for text, _ in pseudonymize_texts(spark, texts, day_first=True)
    )
    assert len({extract_digits(number)[-10:] for number in numbers}) == 2
    day = datetime.fromisoformat(iso)
    assert (
        day
        == datetime.strptime(slashed, "%d/%m/%Y")
        == datetime.strptime(dotted, "%d.%m.%Y")
    )
    assert upper.lower() == lower
    assert (
        pseudonymize_texts(spark, cards[:1], "another made-up secret")[0][0]
        != numbers[0]
    )


def test_handles_duplicates_conflicting_columns_and_empty_input(spark):
    docs = make_documents_df(spark, ["10.0.0.1", "10.0.0.1", None], ids=[1, 1, None])
    pseudonymized_df = pseudonyms.pseudonymize(
        with_conflicting_columns(docs, "found", "row", "pii_kinds"), SECRET
    )
    null_row, first, second = collect_tuples(
        pseudonymized_df, "doc_id", "text", "found", "row", "pii_kinds"
    )
    assert (
        null_row == (None, None, "found", "row", [])
        and first == second
        and first[-1] == ["ip"]
    )
    assert pseudonymize_texts(spark, []) == []
    with pytest.raises(ValueError, match="secret"):
        pseudonyms.pseudonymize(docs, "")


def test_replaces_all_pii_in_shared_documents(spark, data_dir):
    pii_pattern = re.compile(
        r"\S+@\S+|\b\d{16}\b|\+1 \(\d+\) \d+-\d+|\d+\.\d+\.\d+\.\d+"
    )
    pseudonymized_df = queries.pseudonymized_texts(spark, data_dir)
    docs = collect_tuples(read_table(spark, data_dir, "documents"), "doc_id", "text")
    for (_, before), (_, after, n_pseudonyms) in zip(
        docs, collect_tuples(pseudonymized_df), strict=True
    ):
        pairs = list(
            zip(pii_pattern.findall(before), pii_pattern.findall(after), strict=True)
        )
        assert all(
            (old == new) == (old.isdigit() and not passes_luhn(old))
            for old, new in pairs
        )
        assert n_pseudonyms == sum(
            old != new for old, new in pairs
        ) and pii_pattern.split(before) == pii_pattern.split(after)
    assert not any(
        node in get_executed_plan(pseudonymized_df)
        for node in ("Python", "Arrow", "RDD", "hashpartitioning")
    )
