"""Format-preserving pseudonymization of PII, using only native Spark expressions.

Regexes find candidates, format validation (Luhn, mod 97, calendar, numeric ranges) filters out false
positives, and a keyed Feistel permutation maps each value to another valid value of the same length.
The mapping is one-to-one and consistent across documents, and requires no lookup table or shuffle.
"""

from __future__ import annotations

import datetime
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabwright.llm.feistel import FeistelCipher, interleave
from tabwright.llm.frames import let, with_struct_fields

DIGIT_ALPHABETS = (string.digits,)
NAME_ALPHABETS = (
    string.digits,
    string.ascii_lowercase,
    string.ascii_uppercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ",
)
# a-f and g-z are separate alphabets so that hexadecimal secrets remain hexadecimal.
SECRET_ALPHABETS = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)

# Dates are permuted within the half-open range [FIRST_DAY, END_DAY).
FIRST_DAY = datetime.date(1900, 1, 1)
END_DAY = datetime.date(2100, 1, 1)
DATE_FORMATS = ("yyyy-MM-dd", "yyyy/MM/dd", "MM/dd/yyyy", "dd.MM.yyyy")

# Non-secret prefixes of access keys and of password or token assignments.
KEY_PREFIX_PATTERN = r"(?:AKIA|ASIA|gh[opsu]_)"
SECRET_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?[=:] ?["']?"""
)
# Boundary lookarounds that reject numbers embedded in a word or a decimal number.
NUMBER_START = r"(?<!\d\.)"
NUMBER_END = r"(?![\p{L}\p{N}]|\.\d)"
WORD_START = r"(?<![\p{L}\p{N}])"
# Every PII value contains a match for this prefilter, which is much faster than the full patterns.
PII_PREFILTER_PATTERN = r"[0-9@_]|A[KS]IA"


@dataclass(frozen=True)
class PiiFormat:
    """A PII type and its regex. ``rewrite`` returns a candidate's pseudonym, or null if it fails validation."""

    kind: str
    pattern: str
    rewrite: Callable[[Column, FeistelCipher], Column]


def _make_rewriter(
    prefix_pattern: str, suffix_pattern: str, alphabets: Sequence[str]
) -> Callable[[Column, FeistelCipher], Column]:
    """Build a rewrite function that preserves the matched prefix and suffix and permutes the rest."""

    def rewrite(value: Column, cipher: FeistelCipher) -> Column:
        prefix, middle, suffix = (
            F.regexp_extract(
                value, f"^({prefix_pattern})(.*?)({suffix_pattern})$", group
            )
            for group in (1, 2, 3)
        )
        return F.concat(
            prefix, let(middle, lambda body: cipher.text(body, alphabets)), suffix
        )

    return rewrite


def _extract_integers(value: Column, pattern: str) -> Column:
    return F.regexp_extract_all(value, F.lit(pattern), 0).cast("array<int>")


def _luhn_sum(value: Column) -> Column:
    terms = F.transform(
        F.reverse(_extract_integers(value, r"\d")),
        lambda digit, index: digit * (1 + index % 2),
    )
    return F.aggregate(
        terms,
        F.lit(0),
        lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
    )


def _rewrite_card_number(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the first digit (the network) and recomputing the check digit."""
    body = _make_rewriter(r"\d", "", DIGIT_ALPHABETS)(
        F.left(value, F.length(value) - 1), cipher
    )
    card_number = let(
        body,
        lambda digits: F.concat(
            digits, F.pmod(-_luhn_sum(F.concat(digits, F.lit("0"))), F.lit(10))
        ),
    )
    return F.when(_luhn_sum(value) % 10 == 0, card_number)


def _mod_97(iban: Column) -> Column:
    rotated = F.concat(F.substr(iban, F.lit(5)), F.substring(iban, 1, 4))
    codes = F.transform(
        F.regexp_extract_all(rotated, F.lit(r"\w"), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )
    return F.aggregate(
        codes,
        F.lit(0),
        lambda acc, code: (acc * F.when(code > 9, 100).otherwise(10) + code) % 97,
    )


def _rewrite_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IBAN, preserving the country code and recomputing the check digits."""

    def with_check_digits(iban: Column) -> Column:
        return F.overlay(
            iban,
            F.format_string("%02d", 98 - _mod_97(F.overlay(iban, F.lit("00"), 3))),
            3,
        )

    permuted = _make_rewriter(".{4}", "", NAME_ALPHABETS)(value, cipher)
    return F.when(with_check_digits(value) == value, let(permuted, with_check_digits))


def _rewrite_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid range: no part is zero, and the area is neither 666 nor above 899."""
    area, group, serial = (
        _extract_integers(value, r"\d+")[index] for index in range(3)
    )
    digits = F.array(area - F.when(area > 666, 2).otherwise(1), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + F.when(parts[0] > 664, 2).otherwise(1),
            parts[1] + 1,
            parts[2] + 1,
        )

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid, let(cipher.digits(digits, F.lit([898, 99, 9999])), format_ssn)
    )


def _rewrite_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, preserving the number of digits in each octet."""
    octets = _extract_integers(value, r"\d+")
    lower_bounds = F.transform(
        octets, lambda octet: F.when(octet < 10, 0).when(octet < 100, 10).otherwise(100)
    )
    radices = F.transform(
        octets,
        lambda octet: F.when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
    )
    permuted = cipher.digits(
        F.zip_with(octets, lower_bounds, lambda octet, low: octet - low), radices
    )
    address = F.array_join(
        F.zip_with(
            permuted, lower_bounds, lambda digit, low: (digit + low).cast("string")
        ),
        ".",
    )
    return F.when(F.array_max(octets) <= 255, address)


def _rewrite_date(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the day offset, so that a date maps to the same pseudonymous date in every format."""
    layout = F.coalesce(
        *(F.when(value.rlike(_date_format_to_regex(fmt)), fmt) for fmt in DATE_FORMATS)
    )
    parts = [
        F.substring(value, F.instr(layout, part), len(part))
        for part in ("yyyy", "MM", "dd")
    ]
    day_offset = F.datediff(F.concat_ws("-", *parts).try_cast("date"), F.lit(FIRST_DAY))
    n_days = (END_DAY - FIRST_DAY).days
    permuted = F.date_add(F.lit(FIRST_DAY), cipher.number(day_offset, n_days)).cast(
        "string"
    )
    replacement = F.translate(
        F.regexp_replace(layout, r"([yMd])\1+", r"\$$1"), "yMd", "123"
    )
    return F.when(
        day_offset.between(0, n_days - 1),
        F.regexp_replace(permuted, r"(\d+)-(\d+)-(\d+)", replacement),
    )


def _date_format_to_regex(layout: str) -> str:
    return "".join(
        r"\d" if character.isalpha() else f"[{character}]" for character in layout
    )


def _with_number_boundaries(*patterns: str) -> str:
    return f"{NUMBER_START}(?:{'|'.join(patterns)}){NUMBER_END}"


PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _make_rewriter("", r"\.[^.]+", NAME_ALPHABETS),
    ),
    PiiFormat(
        "secret",
        rf"{KEY_PREFIX_PATTERN}[A-Za-z0-9]{{16,}}+|{SECRET_ASSIGNMENT_PATTERN}(?=[A-Za-z_+/-]*+\d)[\w+/-]{{8,}}+",
        _make_rewriter(
            f"{KEY_PREFIX_PATTERN}|{SECRET_ASSIGNMENT_PATTERN}{KEY_PREFIX_PATTERN}?",
            "",
            SECRET_ALPHABETS,
        ),
    ),
    PiiFormat(
        "iban",
        _with_number_boundaries(
            r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
        ),
        _rewrite_iban,
    ),
    PiiFormat(
        "card",
        _with_number_boundaries(
            r"[2-6]\d{12,18}",
            r"[2-6]\d{3}(?:[ -]\d{4}){3}",
            r"3\d{3}[ -]\d{6}[ -]\d{4,5}",
        ),
        _rewrite_card_number,
    ),
    PiiFormat(
        "social_security", _with_number_boundaries(r"\d{3}-\d\d-\d{4}"), _rewrite_ssn
    ),
    PiiFormat(
        "date",
        _with_number_boundaries(*map(_date_format_to_regex, DATE_FORMATS)),
        _rewrite_date,
    ),
    PiiFormat(
        "ip_address",
        _with_number_boundaries(r"(?:(?:[1-9]\d{0,2}|0)\.){3}(?:[1-9]\d{0,2}|0)"),
        _rewrite_ip_address,
    ),
    PiiFormat(
        "phone",
        _with_number_boundaries(
            r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}",
            r"\+\d(?:[ -]?\d){7,14}",
        ),
        _make_rewriter(r"\+\d{1,3}(?=\D)|\+[17]|\+\d\d|", "", DIGIT_ALPHABETS),
    ),
)


def pseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Pseudonymize PII in the full ``text`` column and list the type of each replaced value in ``pii_kinds``.

    Text length and all other content are preserved, including candidates that fail validation. Null text
    stays null and gets an empty ``pii_kinds``. Overlapping candidates are resolved by start position, then
    by order in ``formats``. Rows are processed independently, so duplicates are retained. Other columns
    pass through, except that an existing ``pii_kinds`` is overwritten.

    Anyone with ``key``, or with the query plan containing the secrets derived from it, can recover the
    original values (see ``depseudonymize``).
    """
    return with_struct_fields(
        docs, _rewrite_pii(F.col("text").cast("string"), key, formats, inverse=False)
    )


def pseudonymize_text(
    text: Column, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> Column:
    """Pseudonymize any column as in ``pseudonymize``, returning only the rewritten text."""
    return _rewrite_pii(text.cast("string"), key, formats, inverse=False)["text"]


def depseudonymize(
    docs: DataFrame, key: str, formats: Sequence[PiiFormat] = PII_FORMATS
) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key."""
    return with_struct_fields(
        docs, _rewrite_pii(F.col("text").cast("string"), key, formats, inverse=True)
    )


def _rewrite_pii(
    text: Column, key: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    pattern = (
        f"{WORD_START}(?:{'|'.join(pii_format.pattern for pii_format in formats)})"
    )

    def rewrite_candidate(value: Column) -> Column:
        def try_format(pii_format: PiiFormat) -> Column:
            replacement = pii_format.rewrite(
                value, FeistelCipher(key, pii_format.kind, inverse)
            )
            result = F.struct(
                F.lit(pii_format.kind).alias("kind"), replacement.alias("new")
            )
            return F.when(value.rlike(f"^(?:{pii_format.pattern})$"), result)

        return F.coalesce(*map(try_format, formats))

    def replace_candidates(candidates: Column) -> Column:
        def build_result(rewrites: Column) -> Column:
            values = F.zip_with(
                rewrites["new"], candidates, lambda new, old: F.coalesce(new, old)
            )
            kinds = F.filter(rewrites, lambda x: x["new"].isNotNull())["kind"]
            new_text = F.when(
                F.size(kinds) > 0, interleave(F.split(text, pattern), values)
            ).otherwise(text)
            return F.struct(new_text.alias("text"), kinds.alias("pii_kinds"))

        return let(F.transform(candidates, rewrite_candidate), build_result)

    matches = F.when(
        text.rlike(PII_PREFILTER_PATTERN), F.regexp_extract_all(text, F.lit(pattern), 0)
    ).otherwise(F.array())
    return let(matches, replace_candidates)
