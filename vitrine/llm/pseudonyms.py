"""Format-preserving pseudonymization of PII, using only column expressions.

A single regex finds candidates, which may overlap, and each PII kind validates its own by checksum, range or calendar.
A valid value is permuted among the valid values of its kind and written back in its original format. Equal values
therefore get the same pseudonym across documents, distinct values never collide, and there is no mapping table to
shuffle or secure.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterable
from functools import cache, partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.arrays import count_at_most, let, evaluate_once
from vitrine.llm.feistel import FeistelCipher
from vitrine.llm.rows import pack_row, unpack_row
from vitrine.operators.skew import repartition_if_small

_YEAR_PATTERN = r"(?:19|20)\d\d"

# Regex for each PII kind. If two match at the same position, the earlier entry takes precedence.
PII_PATTERNS = {
    "email": r"[\p{L}\p{M}\w.%+-]{1,64}+@(?:[\p{L}\p{M}\d-]{1,63}\.){1,8}\p{L}{2,24}",
    "iban": r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)",
    "card": r"\d{4}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}| \d{6} \d{4,5}|-\d{6}-\d{4,5})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}",
    "date": rf"{_YEAR_PATTERN}-\d\d-\d\d|{_YEAR_PATTERN}/\d\d/\d\d|\d\d?/\d\d?/{_YEAR_PATTERN}|\d\d?\.\d\d?\.{_YEAR_PATTERN}",
    "phone": (
        r"(?:\+1[ .-]?|1[.-])?(?:\(\d{3}\)[ -]?|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}"
        # A space ends the number after the 11th digit, or after the 10th for countries with no longer numbers.
        r"|\+1(?:[ .()-]{0,2}\d){10}|\+(?:45|47|65)(?:[ .()-]{0,2}\d){8}"
        r"|\+[2-9](?:[ .()-]{0,2}\d){7,10}(?:[.()-]{0,2}\d){0,4}"
    ),
}

# A numeric match must not be part of a word or a longer dotted number, but may be followed by a time of day.
_NUMERIC_PII_PATTERN = "|".join(
    pattern for kind, pattern in PII_PATTERNS.items() if kind != "email"
)
_EMAIL_PATTERN = rf"(?<![\p{{L}}\p{{M}}\w.%+-]){PII_PATTERNS['email']}"
# Consume only the first character of a numeric match so that overlapping candidates are also found.
_CANDIDATE_PATTERN = rf"(?=({_EMAIL_PATTERN}|(?=[\d+(A-Z])(?<!\w)(?<!\d\.)(?:{_NUMERIC_PII_PATTERN})(?:(?=T\d\d:)|(?!\w|\.\d))))(?:{_EMAIL_PATTERN}|.)"
# Upper bound on the number of groups in a candidate, each of which could start another candidate.
_MAX_GROUPS = 16

# IBAN lengths, excluding spaces, for selected countries.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    31: "MT SC",
}

# Character ranges for digits and for Latin, Greek, Cyrillic, kana, Han and Hangul letters.
ALPHABETS = "0-9 A-Z a-z À-Ö Ø-Þ ß-ö ø-ÿ Ā-ž Α-Ρ Σ-Ω α-ω А-Я а-я ぁ-ゖ ァ-ヺ 一-龥 가-힣".split()

# The years 1900 to 2099 contain exactly 17 * 4297 days.
_FIRST_DAY = "1900-01-01"
_DAY_RADICES = (17, 4297)


def pseudonymize(
    docs: DataFrame, secret: str, day_first: bool = False, text: str = "text"
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add or overwrite ``pii_kinds``, which lists the kind of each replaced value.

    =========  =========================================  ========================================
    kind       valid if                                   the pseudonym preserves
    =========  =========================================  ========================================
    ``card``   13 to 19 digits pass the Luhn check        the first digit and checksum validity
    ``iban``   it passes the mod-97 check                 the letters and checksum validity
    ``ssn``    area, group and serial can be issued       validity of all three fields
    ``ip``     four octets up to 255, without padding     the length of each octet
    ``phone``  it has an area code or a country code      the leading 1, or the first two digits
    ``date``   it is a date in the years 1900 to 2099     field order and any padding
    ``email``  it has a local part and a dotted domain    the domain, punctuation and case
    =========  =========================================  ========================================

    Separators are preserved and do not affect the pseudonym. Slash-separated dates that end in the year are parsed
    month first unless ``day_first`` is set. No value maps to itself. Each character of an email's local part stays
    within its range in ``ALPHABETS``, or otherwise within its contiguous range of Unicode letters.

    In consecutive digit groups, a value may start at any group and end at any space. When valid values overlap, the
    leftmost is selected. Ties go to an IBAN of the expected length for its country, then to the longest match.
    However, phone numbers and cards not starting with 3 to 6 rank below any other value that starts within them.
    Query plans contain the key derived from ``secret``, so treat plans and event logs as being equally sensitive.

    Null text stays null, with empty ``pii_kinds``. Text with no valid values, including empty text, is unchanged.
    Text is scanned in full regardless of length. All rows and all other columns are preserved.
    """
    return _replace_pii(docs, FeistelCipher(_derive_key(secret)), day_first, text)


def restore(
    docs: DataFrame, secret: str, day_first: bool = False, text: str = "text"
) -> DataFrame:
    """Reverse ``pseudonymize``. Dates that were originally unpadded may be restored with leading zeros.

    A pseudonym may be skipped or misparsed if it happens to form a valid value with adjacent digit groups.
    """
    return _replace_pii(
        docs, FeistelCipher(_derive_key(secret), inverse=True), day_first, text
    )


def _derive_key(secret: str) -> str:
    if not secret:
        raise ValueError("pseudonyms need a secret")
    return hashlib.sha256(secret.encode()).hexdigest()


def _replace_pii(
    docs: DataFrame, cipher: FeistelCipher, day_first: bool, text: str
) -> DataFrame:
    replace_date = partial(_replace_date, day_first=day_first)
    replacers = {
        "email": _replace_email,
        "iban": _replace_iban,
        "card": _replace_card,
        "ssn": _replace_ssn,
        "ip": _replace_ip,
        "date": replace_date,
        "phone": _replace_phone,
    }

    def build_match(value: Column) -> Column:
        def match_kind(kind: str) -> Column:
            match = F.struct(
                F.lit(kind).alias("kind"),
                value.alias("old"),
                replacers[kind](value, cipher).alias("new"),
            )
            return F.when(value.rlike(rf"\A(?:{PII_PATTERNS[kind]})\z"), match)

        return F.coalesce(*map(match_kind, PII_PATTERNS))

    def find_valid_matches(candidate: Column) -> Column:
        group_counts = F.sequence(F.size(F.split(candidate, " ")), F.lit(1))
        prefixes = F.transform(
            group_counts,
            lambda n: F.call_function("substring_index", candidate, F.lit(" "), n),
        )
        return F.filter(
            F.transform(prefixes, build_match), lambda match: match["new"].isNotNull()
        )

    def build_replacements(text_parts: Column) -> Column:
        candidates, gaps = text_parts[0], text_parts[1]

        def build_piece(candidate: Column, i: Column) -> Column:
            consumed = F.when(candidate.contains("@"), candidate).otherwise(
                candidate.substr(1, 1)
            )
            return F.struct(
                F.concat(consumed, gaps[i + 1]).alias("text"),
                find_valid_matches(candidate).alias("valid"),
            )

        return F.struct(
            gaps[0].alias("opening"),
            let(F.transform(candidates, build_piece), _resolve_overlaps).alias("edits"),
        )

    original = F.col("original")
    text_parts = F.array(
        F.regexp_extract_all(original, F.lit(_CANDIDATE_PATTERN), 1),
        F.split(original, _CANDIDATE_PATTERN),
    )
    # Most texts contain no digit or "@", and this prefilter is much cheaper than the full regex.
    replacements = F.when(original.rlike("[0-9@]"), let(text_parts, build_replacements))
    rewritten = F.coalesce(
        F.concat("found.opening", F.array_join("found.edits.text", "")), original
    )
    kinds = F.coalesce(F.array_compact("found.edits.kind"), F.array())
    packed_df = pack_row(repartition_if_small(docs), original=F.col(text)).withColumn(
        "found", evaluate_once(replacements)
    )
    return unpack_row(
        packed_df.withColumns(
            {"row": F.col("row").withField(text, rewritten), "pii_kinds": kinds}
        ),
        "pii_kinds",
    )


def _resolve_overlaps(pieces: Column) -> Column:
    """Resolve overlapping matches. Each piece holds a candidate's ``valid`` matches and the ``text`` up to the next.

    For each candidate not covered by an earlier selected match, return its ``kind`` and the rewritten ``text`` up to
    the next such candidate.
    """

    def build_edits(best_matches: Column) -> Column:
        def build_edit(span_position: Column, i: Column) -> Column:
            match = best_matches[i]
            span_text = F.array_join(
                F.transform(
                    _index_range(i, match["span"]), lambda j: pieces[j]["text"]
                ),
                "",
            )
            text = F.coalesce(
                F.concat(match["new"], F.substr(span_text, F.length(match["old"]) + 1)),
                pieces[i]["text"],
            )
            return F.when(
                span_position == 1,
                F.struct(text.alias("text"), match["kind"].alias("kind")),
            )

        # Encode each span as a letter so that one regex pass selects non-overlapping matches in text of any length.
        span_codes = F.transform(
            best_matches,
            lambda match: F.char(F.coalesce(match["span"] - 1, F.lit(0)) + ord("a")),
        )
        span_pattern = "|".join(
            f"{chr(ord('a') + n_skipped)}.{{{n_skipped}}}"
            for n_skipped in range(_MAX_GROUPS)
        )
        selected_spans = F.regexp_extract_all(
            F.array_join(span_codes, ""), F.lit(span_pattern), 0
        )
        span_positions = F.flatten(
            F.transform(
                selected_spans, lambda span: _index_range(F.lit(1), F.length(span))
            )
        )
        return F.array_compact(F.transform(span_positions, build_edit))

    return let(
        F.transform(pieces, lambda _, i: _select_best_match(pieces, i)), build_edits
    )


def _select_best_match(pieces: Column, index: Column) -> Column:
    """Return a candidate's best match that no overlapping match outranks, with its ``span`` as a number of pieces."""
    full_iban_pattern = "|".join(
        f"(?:{codes.replace(' ', '|')}).{{{length - 2}}}"
        for length, codes in IBAN_LENGTHS.items()
    )

    def with_span(match: Column) -> Column:
        def consume_piece(acc: Column, i: Column) -> Column:
            n_pieces, remaining_chars = acc[0], acc[1]
            return F.when(
                remaining_chars > 0,
                F.array(n_pieces + 1, remaining_chars - F.length(pieces[i]["text"])),
            ).otherwise(acc)

        initial = F.array(F.lit(0), F.length(match["old"]))
        return match.withField(
            "span",
            F.aggregate(
                _index_range(index, F.lit(_MAX_GROUPS)), initial, consume_piece
            )[0],
        )

    def is_high_confidence(match: Column) -> Column:
        return (match["kind"] != "phone") & (
            (match["kind"] != "card") | match["old"].rlike(r"\A[3-6]")
        )

    def is_eligible(match: Column) -> Column:
        overlaps_high_confidence = F.exists(
            _index_range(index, match["span"]),
            lambda i: F.exists(pieces[i]["valid"], is_high_confidence),
        )
        return is_high_confidence(match) | ~overlaps_high_confidence

    def select_best(eligible_matches: Column) -> Column:
        full_ibans = F.filter(
            eligible_matches,
            lambda match: F.replace(match["old"], F.lit(" ")).rlike(
                rf"\A(?:{full_iban_pattern})\z"
            ),
        )
        return F.get(F.concat(full_ibans, eligible_matches), 0)

    return let(
        F.filter(F.transform(pieces[index]["valid"], with_span), is_eligible),
        select_best,
    )


def _index_range(start: Column, count: Column) -> Column:
    return F.sequence(start, start + count - 1)


def _replace_card(value: Column, cipher: FeistelCipher) -> Column:
    def compute_check_digit(payload: Column) -> Column:
        weighted_digits = F.transform(
            F.reverse(payload), lambda digit, i: digit * (2 - i % 2)
        )
        return (
            9
            * _aggregate_bigint(
                weighted_digits,
                lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
            )
            % 10
        )

    def replace(digits: Column) -> Column:
        n_inner = F.size(digits) - 2
        payload = F.concat(
            F.slice(digits, 1, 1),
            _permute_digits(F.slice(digits, 2, n_inner), cipher, F.lit("card")),
        )
        pseudonym = let(
            payload,
            lambda new_payload: F.array_append(
                new_payload, compute_check_digit(new_payload)
            ),
        )
        is_valid = compute_check_digit(F.slice(digits, 1, n_inner + 1)) == F.element_at(
            digits, -1
        )
        return F.when(is_valid, _replace_matches(value, r"\d", pseudonym))

    return let(_numbers(value, r"\d"), replace)


def _replace_iban(value: Column, cipher: FeistelCipher) -> Column:
    country = value.substr(1, 2)
    account = value.substr(5, 64)

    def compute_check_digits(bban: Column) -> Column:
        characters = F.regexp_extract_all(
            F.concat(bban, country, F.lit("00")), F.lit(r"\w"), 0
        )
        numbers = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("bigint")
        )
        remainder = _aggregate_bigint(
            numbers,
            lambda acc, number: (acc * F.when(number > 9, 100).otherwise(10) + number)
            % 97,
        )
        return F.lpad((98 - remainder).cast("string"), 2, "0")

    permuted = _replace_matches(
        account, r"\d", _permute_digits(_numbers(account, r"\d"), cipher, country)
    )
    pseudonym = let(
        permuted,
        lambda new_account: F.concat(
            country, compute_check_digits(new_account), new_account
        ),
    )
    return F.when(compute_check_digits(account) == value.substr(3, 2), pseudonym)


def _replace_ssn(value: Column, cipher: FeistelCipher) -> Column:
    # Valid ranges: area 1-899 (excluding 666), group 1-99, serial 1-9999.
    def format_ssn(permuted: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            permuted[0] + 1 + (permuted[0] >= 665).cast("int"),
            permuted[1] + 1,
            permuted[2] + 1,
        )

    def replace(fields: Column) -> Column:
        area = fields[0]
        symbols = F.array(
            area - 1 - (area > 666).cast("int"), fields[1] - 1, fields[2] - 1
        )
        is_valid = (F.array_min(fields) > 0) & (area != 666) & (area < 900)
        return F.when(
            is_valid,
            let(
                cipher.permute(symbols, F.lit([898, 99, 9999]), F.lit("ssn")),
                format_ssn,
            ),
        )

    return let(_numbers(value, r"\d+"), replace)


def _replace_ip(value: Column, cipher: FeistelCipher) -> Column:
    def replace(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets,
            lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        radices = F.transform(
            octets,
            lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        is_valid = (F.array_max(octets) < 256) & ~value.rlike(r"\b0\d")
        return F.when(
            is_valid,
            _replace_matches(
                value,
                r"\d+",
                _permute_in_ranges(octets, lower_bounds, radices, cipher, F.lit("ip")),
            ),
        )

    return let(_numbers(value, r"\d+"), replace)


def _replace_phone(value: Column, cipher: FeistelCipher) -> Column:
    def replace(digits: Column) -> Column:
        prefix_length = F.when(value.rlike(r"\A\+[2-9]"), 2).otherwise(
            F.size(digits) - 10
        )

        def permute_number(number: Column) -> Column:
            # Preserve validity: an area code or exchange can only be dialled if its first digit is at least 2.
            lower_bounds = F.transform(
                number,
                lambda digit, i: F.when(i.isin(0, 3) & (digit > 1), 2).otherwise(0),
            )
            radices = F.transform(
                number,
                lambda digit, i: F.when(~i.isin(0, 3), 10)
                .when(digit > 1, 8)
                .otherwise(2),
            )
            return _permute_in_ranges(
                number, lower_bounds, radices, cipher, F.lit("phone")
            )

        pseudonym = F.concat(
            F.slice(digits, 1, prefix_length),
            let(F.slice(digits, prefix_length + 1, 15), permute_number),
        )
        return _replace_matches(value, r"\d", pseudonym)

    return let(_numbers(value, r"\d"), replace)


def _replace_date(value: Column, cipher: FeistelCipher, day_first: bool) -> Column:
    base_date = F.lit(_FIRST_DAY).cast("date")
    days_per_block = _DAY_RADICES[1]
    starts_with_year = value.rlike(r"\A\d{4}")
    starts_with_day = value.contains(".") | F.lit(day_first)

    def parse_date(fields: Column) -> Column:
        year_last = F.when(starts_with_day, F.reverse(fields)).otherwise(
            F.array(fields[2], fields[0], fields[1])
        )
        return F.array_join(
            F.when(starts_with_year, fields).otherwise(year_last), "-"
        ).try_cast("date")

    def format_date(date: Column) -> Column:
        year = F.year(date)
        month = F.month(date)
        day = F.day(date)
        year_last = F.when(starts_with_day, F.array(day, month, year)).otherwise(
            F.array(month, day, year)
        )
        fields = F.when(starts_with_year, F.array(year, month, day)).otherwise(
            year_last
        )
        padding = F.when(value.rlike(r"\b\d\b"), "").otherwise("0")
        return _replace_matches(
            value,
            r"\d+",
            F.transform(fields, lambda n: F.concat_ws("", F.when(n < 10, padding), n)),
        )

    def replace(day_offset: Column) -> Column:
        symbols = F.array(
            F.floor(day_offset / days_per_block), day_offset % days_per_block
        )
        permuted = cipher.permute(symbols, F.lit(list(_DAY_RADICES)), F.lit("date"))
        date = let(
            permuted,
            lambda new_symbols: F.date_add(
                base_date,
                (new_symbols[0] * days_per_block + new_symbols[1]).cast("int"),
            ),
        )
        return F.when(day_offset.isNotNull(), let(date, format_date))

    return let(F.datediff(let(F.split(value, r"\D"), parse_date), base_date), replace)


def _replace_email(value: Column, cipher: FeistelCipher) -> Column:
    local_part = F.substring_index(value, "@", 1)
    domain = F.concat(F.lit("@"), F.substring_index(value, "@", -1))
    char_ranges = _get_letter_ranges()
    char_pattern = f"[{''.join(char_ranges)}]"
    range_starts = _int_array_literal(ord(char_range[0]) for char_range in char_ranges)
    range_sizes = _int_array_literal(
        ord(last) - ord(first) + 1 for first, _, last in char_ranges
    )

    def replace(code_points: Column) -> Column:
        def lookup_by_range(range_values: Column) -> Column:
            return F.transform(
                code_points,
                lambda code_point: range_values[
                    count_at_most(range_starts, code_point, len(char_ranges)) - 1
                ],
            )

        permuted = _permute_in_ranges(
            code_points,
            lookup_by_range(range_starts),
            lookup_by_range(range_sizes),
            cipher,
            F.lower(domain),
        )
        characters = F.transform(
            permuted,
            lambda code_point: F.decode(
                F.unhex(F.lpad(F.hex(code_point), 4, "0")), "UTF-16BE"
            ),
        )
        return F.concat(_replace_matches(local_part, char_pattern, characters), domain)

    local_code_points = F.transform(
        F.regexp_extract_all(local_part, F.lit(char_pattern), 0),
        lambda character: F.ascii(character),
    )
    return F.when(local_part.rlike(char_pattern), let(local_code_points, replace))


@cache
def _get_letter_ranges() -> list[str]:
    """Return ``ALPHABETS`` and all other letter ranges, pinned to Unicode 3.2 for stability across Python versions."""
    alphabet_regex = re.compile(f"[{''.join(ALPHABETS)}]")

    def is_other_letter(character: str) -> bool:
        return unicodedata.ucd_3_2_0.category(character).startswith(
            "L"
        ) and not alphabet_regex.match(character)

    other_ranges = (
        "".join(chars)
        for is_letter, chars in groupby(map(chr, range(2**16)), is_other_letter)
        if is_letter
    )
    return sorted([*ALPHABETS, *(f"{chars[0]}-{chars[-1]}" for chars in other_ranges)])


def _int_array_literal(numbers: Iterable[int]) -> Column:
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<int>")


def _numbers(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<bigint>")


def _replace_matches(template: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` in ``template`` with the corresponding element of ``replacements``."""
    parts = F.zip_with(
        F.split(template, pattern),
        replacements.cast("array<string>"),
        lambda a, b: F.concat_ws("", a, b),
    )
    return F.array_join(parts, "")


def _permute_digits(digits: Column, cipher: FeistelCipher, domain: Column) -> Column:
    return cipher.permute(digits, F.array_repeat(F.lit(10), F.size(digits)), domain)


def _permute_in_ranges(
    values: Column,
    lower_bounds: Column,
    radices: Column,
    cipher: FeistelCipher,
    domain: Column,
) -> Column:
    """Permute ``values``, keeping each element within ``[lower_bound, lower_bound + radix)``."""
    permuted = cipher.permute(
        F.zip_with(
            values, lower_bounds, lambda value, lower_bound: value - lower_bound
        ),
        radices,
        domain,
    )
    return F.zip_with(
        permuted, lower_bounds, lambda symbol, lower_bound: symbol + lower_bound
    )


def _aggregate_bigint(
    numbers: Column, merge: Callable[[Column, Column], Column]
) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), merge)
