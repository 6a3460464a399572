"""Format-preserving pseudonymization of PII, using built-in column expressions.

A value that passes validation for its PII kind is encoded as an array of mixed-radix digits, so
that the arrays map one-to-one to the valid values of its format. A keyed Feistel network permutes
the arrays (Bellare, Rogaway and Spies, "The FFX Mode of Operation", 2010), and the result is
formatted with the original separators and recomputed check digits. The mapping is deterministic
across documents and collision-free, and needs no lookup table or shuffle.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_repeat,
    char,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_diff,
    floor,
    format_string,
    get,
    left,
    length,
    lit,
    lower,
    lpad,
    monthname,
    pmod,
    printf,
    regexp_extract,
    replace,
    reverse,
    sequence,
    sha2,
    shiftrightunsigned,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
    year,
    zip_with,
)

from rillstat.llm.expressions import (
    let,
    find_matches,
    replace_matches,
    replace_valid_matches,
    sum_over,
)

FEISTEL_ROUNDS = 10
MIN_DATE = "1900-01-01"
MONTHS = "January February March April May June July August September October November December".split()
# The number of days from 1900 through 2099 is 17 * 4,297.
_DAY_RADICES = (17, 4297)
_DIGIT_PATTERN = "[0-9]"
_NUMBER_PATTERN = "[0-9]+"
_ALPHANUMERIC_PATTERN = "[A-Za-z0-9]"
_MONTH_PATTERN = (
    f"(?=[A-Z])(?:{'|'.join([*MONTHS, 'Sept', *(name[:3] for name in MONTHS)])})"
)


class FeistelCipher:
    """A keyed permutation of mixed-radix digit arrays.

    Rounds alternate: one adds a keyed hash of the digits at odd positions to those at even
    positions, each modulo its radix, and the next swaps the roles. Each round is invertible by
    subtraction.
    """

    def __init__(self, key: str):
        if not key:
            raise ValueError("pseudonyms need a key")
        self._key = hashlib.sha256(key.encode()).hexdigest()

    def permute(self, digits: Column, radices: Column, *tweak: Column | str) -> Column:
        """Encrypt ``digits``. Each combination of ``tweak`` and ``radices`` selects its own permutation."""

        def apply_rounds(params: Column) -> Column:
            def apply_round(state: Column, round_num: Column) -> Column:
                fixed_half = F.filter(
                    state, lambda _, pos: (pos + round_num) % 2 == 1
                ).cast("array<string>")
                digest = sha2(
                    concat_ws(
                        "|", params["context"], round_num.cast("string"), fixed_half
                    ),
                    256,
                )
                return let(
                    digest,
                    lambda seed: transform(
                        state,
                        lambda digit, pos: shift_digit(digit, pos, round_num, seed),
                    ),
                )

            def shift_digit(
                digit: Column, pos: Column, round_num: Column, seed: Column
            ) -> Column:
                shifted = (digit + shiftrightunsigned(xxhash64(seed, pos), 2)) % params[
                    "radices"
                ][pos]
                return when((pos + round_num) % 2 == 0, shifted.cast("int")).otherwise(
                    digit
                )

            return aggregate(
                sequence(lit(0), lit(FEISTEL_ROUNDS - 1)), digits, apply_round
            )

        context = concat_ws(
            "|", lit(self._key), *map(lit, tweak), radices.cast("array<string>")
        )
        return let(
            struct(context.alias("context"), radices.alias("radices")), apply_rounds
        )

    def permute_symbols(self, text: Column, *tweak: Column | str) -> Column:
        """Encrypt the ASCII alphanumerics in ``text``, mapping digits to digits and letters to same-case letters."""

        def encrypt(symbols: Column) -> Column:
            base_codes = transform(
                symbols,
                lambda s: F.ascii(when(s < "A", "0").when(s < "a", "A").otherwise("a")),
            )
            digits = zip_with(
                symbols,
                base_codes,
                lambda symbol, base_code: F.ascii(symbol) - base_code,
            )
            radices = transform(
                symbols, lambda symbol: when(symbol < "A", 10).otherwise(26)
            )
            encrypted = zip_with(
                self.permute(digits, radices, *tweak),
                base_codes,
                lambda digit, base_code: char(digit + base_code),
            )
            return replace_matches(text, _ALPHANUMERIC_PATTERN, encrypted)

        return let(find_matches(text, _ALPHANUMERIC_PATTERN), encrypt)


def _extract_numbers(text: Column, pattern: str) -> Column:
    return find_matches(text, pattern).cast("array<int>")


def _luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to ``digits``."""

    def weight_digit(digit: Column, pos: Column) -> Column:
        return (
            when(pos % 2 == 1, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return pmod(-sum_over(reverse(digits), weight_digit), lit(10)).cast("int")


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a card number, preserving the first digit (the major industry identifier)."""

    def encrypt(digits: Column) -> Column:
        account_length = size(digits) - 2
        account = cipher.permute(
            F.slice(digits, 2, account_length),
            array_repeat(lit(10), account_length),
            "card",
        )
        encrypted = let(
            array_prepend(account, digits[0]),
            lambda payload: array_append(payload, _luhn_check_digit(payload)),
        )
        is_valid = (
            _luhn_check_digit(F.slice(digits, 1, account_length + 1))
            == digits[account_length + 1]
        )
        return when(is_valid, replace_matches(value, _DIGIT_PATTERN, encrypted))

    return let(_extract_numbers(value, _DIGIT_PATTERN), encrypt)


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IBAN, preserving the country code."""
    country = left(value, lit(2))
    account = substr(value, lit(5))

    def build_iban(bban: Column) -> Column:
        numbers = transform(
            find_matches(concat(bban, country, lit("00")), _ALPHANUMERIC_PATTERN),
            lambda s: conv(s, 36, 10),
        )
        remainder = aggregate(
            numbers,
            lit(0),
            lambda acc, n: concat(acc.cast("string"), n).cast("int") % 97,
        )
        return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), bban)

    return when(
        build_iban(account) == value,
        let(cipher.permute_symbols(account, country), build_iban),
    )


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an email address, preserving the domain."""
    local_part = substring_index(value, "@", 1)
    domain = substring_index(value, "@", -1)
    return concat(
        cipher.permute_symbols(local_part, "email", lower(domain)), lit("@"), domain
    )


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an SSN. No part may be zero, and area numbers 666 and 900-999 are never issued."""

    def encrypt(parts: Column) -> Column:
        digits = array(
            parts[0] - 1 - (parts[0] > 666).cast("int"), parts[1] - 1, parts[2] - 1
        )
        encrypted = let(cipher.permute(digits, lit([898, 99, 9999]), "ssn"), format_ssn)
        return when(
            (array_min(parts) > 0) & (parts[0] != 666) & (parts[0] < 900), encrypted
        )

    def format_ssn(digits: Column) -> Column:
        return format_string(
            "%03d-%02d-%04d",
            digits[0] + 1 + (digits[0] >= 665).cast("int"),
            digits[1] + 1,
            digits[2] + 1,
        )

    return let(_extract_numbers(value, _NUMBER_PATTERN), encrypt)


def _permute_in_ranges(
    values: Column,
    lower_bounds: Column,
    range_sizes: Column,
    cipher: FeistelCipher,
    *tweak: Column | str,
) -> Column:
    """Encrypt ``values``, keeping each within the range given by ``lower_bounds`` and ``range_sizes``."""
    digits = zip_with(values, lower_bounds, lambda value, low: value - low)
    return zip_with(
        cipher.permute(digits, range_sizes, *tweak),
        lower_bounds,
        lambda digit, low: digit + low,
    )


def _pseudonymize_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a phone number.

    Numbers outside North America keep their first three digits to preserve the country code.

    In North American (NANP) numbers, area and exchange codes start with 2-9. A number that violates
    this rule is accepted only if a plus sign or parentheses mark it as a phone number, and its
    pseudonym violates the rule too.
    """

    def encrypt_nanp(national: Column) -> Column:
        def map_digits(valid_lead: int, invalid_lead: int, default: int) -> Column:
            return transform(
                national,
                lambda digit, pos: when(~pos.isin(0, 3), default)
                .when(digit > 1, valid_lead)
                .otherwise(invalid_lead),
            )

        is_valid = value.rlike("[+(]") | ((national[0] > 1) & (national[3] > 1))
        return when(
            is_valid,
            _permute_in_ranges(
                national, map_digits(2, 0, 0), map_digits(8, 2, 10), cipher, "phone"
            ),
        )

    def encrypt(digits: Column) -> Column:
        country = F.slice(digits, 1, 3)
        rest = F.slice(digits, 4, 12)
        radices = array_repeat(lit(10), size(rest))
        international = concat(
            country,
            cipher.permute(rest, radices, "phone", country.cast("array<string>")),
        )
        nanp = concat(
            F.slice(digits, 1, size(digits) - 10),
            let(F.slice(digits, -10, 10), encrypt_nanp),
        )
        encrypted = when(value.rlike(r"^\+[2-9]"), international).otherwise(nanp)
        return let(
            encrypted,
            lambda new_digits: when(
                new_digits.isNotNull(),
                replace_matches(value, _DIGIT_PATTERN, new_digits),
            ),
        )

    return let(_extract_numbers(value, _DIGIT_PATTERN), encrypt)


def _pseudonymize_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""

    def encrypt(octets: Column) -> Column:
        lower_bounds = transform(
            octets,
            lambda octet: when(octet < 10, 0).when(octet < 100, 10).otherwise(100),
        )
        range_sizes = transform(
            octets,
            lambda octet: when(octet < 10, 10).when(octet < 100, 90).otherwise(156),
        )
        encrypted = concat_ws(
            ".",
            _permute_in_ranges(octets, lower_bounds, range_sizes, cipher, "ipv4").cast(
                "array<string>"
            ),
        )
        return when((array_max(octets) < 256) & ~value.rlike(r"\b0[0-9]"), encrypted)

    return let(_extract_numbers(value, _NUMBER_PATTERN), encrypt)


def _pseudonymize_date_fields(
    fields: Column, cipher: FeistelCipher, formatter: Callable[[Column], Column]
) -> Column:
    """Pseudonymize a ``[year, month, day]`` array and format the result with ``formatter``.

    Returns null unless the fields form a valid date from 1900 through 2099.
    """
    high_radix, low_radix = _DAY_RADICES

    def encrypt(day_offset: Column) -> Column:
        digits = array(
            floor(day_offset / low_radix).cast("int"), day_offset % low_radix
        )
        encrypted = cipher.permute(digits, lit([high_radix, low_radix]), "date")
        new_date = let(
            encrypted,
            lambda new_digits: date_add(
                lit(MIN_DATE), new_digits[0] * low_radix + new_digits[1]
            ),
        )
        return when(
            (day_offset >= 0) & (day_offset < high_radix * low_radix),
            let(new_date, formatter),
        )

    parsed_date = let(
        fields,
        lambda ymd: format_string("%04d-%d-%d", ymd[0], ymd[1], ymd[2]).try_cast(
            "date"
        ),
    )
    return let(date_diff(parsed_date, lit(MIN_DATE)), encrypt)


def _pseudonymize_numeric_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a numeric date. A date maps to the same replacement date in every format.

    Slash-separated dates are parsed month-first where possible. The output follows the same rule,
    since a leading day of 12 or less would be parsed as a month and collide with the pseudonym of
    another date.
    """

    def encrypt(parts: Column) -> Column:
        year_first = value.rlike(r"^\d{4}")
        day_first = value.contains(".") | (parts[0] > 12)

        def format_date(date: Column) -> Column:
            fmt = (
                when(value.contains("-"), "%1$04d-%2$02d-%3$02d")
                .when(year_first, "%1$04d/%2$02d/%3$02d")
                .when(value.contains("."), "%3$02d.%2$02d.%1$04d")
                .when(day_first & (F.day(date) > 12), "%3$02d/%2$02d/%1$04d")
                .otherwise("%2$02d/%3$02d/%1$04d")
            )
            fmt = when(length(value) == 10, fmt).otherwise(
                replace(fmt, lit("02d"), lit("d"))
            )
            return printf(fmt, year(date), F.month(date), F.day(date))

        fields = when(year_first, parts).when(day_first, reverse(parts))
        return _pseudonymize_date_fields(
            fields.otherwise(array(parts[2], parts[0], parts[1])), cipher, format_date
        )

    return let(_extract_numbers(value, _NUMBER_PATTERN), encrypt)


def _pseudonymize_named_date(value: Column, cipher: FeistelCipher) -> Column:
    """Pseudonymize a date with a month name, preserving the full or abbreviated style.

    An ordinal suffix such as "th" is updated to match the new day.
    """
    month_name = regexp_extract(value, _MONTH_PATTERN, 0)
    month = array_position(
        lit([name[:3] for name in MONTHS]), left(month_name, lit(3))
    ).cast("int")

    def format_date(date: Column) -> Column:
        day = F.day(date)
        is_full_name = month_name.isin(MONTHS) & ~value.rlike("[.-]")
        new_month = when(is_full_name, lit(MONTHS)[F.month(date) - 1]).otherwise(
            monthname(date)
        )
        suffix = (
            when(day.isin(1, 21, 31), "st")
            .when(day.isin(2, 22), "nd")
            .when(day.isin(3, 23), "rd")
        )
        fmt = (
            when(value.rlike(r"\d[a-z]"), "%d%s")
            .when(value.rlike(r"\b0|^\d\d-"), "%02d")
            .otherwise("%d")
        )
        new_day = printf(fmt, day, suffix.otherwise("th"))
        parts = when(value.rlike(r"^\d"), array(new_day, new_month)).otherwise(
            array(new_month, new_day)
        )
        return replace_matches(
            value, r"[0-9A-Z]\w*", array_append(parts, year(date).cast("string"))
        )

    return _pseudonymize_date_fields(
        let(
            _extract_numbers(value, _NUMBER_PATTERN),
            lambda parts: array(parts[1], month, parts[0]),
        ),
        cipher,
        format_date,
    )


def _group_prefixes(match: Column) -> Column:
    """Return the prefixes of ``match`` ending at each space- or hyphen-separated group, shortest first.

    The last group may be an adjacent word or number rather than part of the value.
    """

    def build_prefixes(groups: Column) -> Column:
        return transform(
            groups, lambda _, pos: array_join(F.slice(groups, 1, pos + 1), "")
        )

    return let(split(match, "(?=[ -])"), build_prefixes)


@dataclass(frozen=True)
class PiiKind:
    """The detection regex and pseudonymization function for one kind of PII.

    ``pseudonym`` returns null for a value that fails validation. ``readings`` returns the prefixes
    of a match that are candidates for the value, most likely first.
    """

    name: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]
    readings: Callable[[Column], Column] = array

    def fits(self, value: Column) -> Column:
        return value.rlike(f"^(?:{self.pattern})$")

    def judge(self, match: Column, cipher: FeistelCipher) -> Column:
        """Return a ``kind, old, new`` struct for the first valid candidate in ``match``.

        Returns null if no candidate is valid or the match is a different kind of PII.
        """

        def build_replacement(value: Column) -> Column:
            new_value = self.pseudonym(value, cipher).alias("new")
            return struct(lit(self.name).alias("kind"), value.alias("old"), new_value)

        replacements = transform(
            F.filter(self.readings(match), self.fits), build_replacement
        )
        return when(
            self.fits(match),
            get(F.filter(replacements, lambda x: x["new"].isNotNull()), 0),
        )


_END_BOUNDARY = f"(?!{_ALPHANUMERIC_PATTERN})"
_EMAIL_PATTERN = r"[\w.%+À-ɏ-]{1,64}+@(?:[\p{L}0-9-]{1,63}+\.){1,8}[A-Za-z]{2,24}"
_IBAN_PATTERN = r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?=(?: ?[A-Z0-9]){11})(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)"
# When written in groups of four, card numbers with 13, 14, 15 or 19 digits end in a shorter group.
_IRREGULAR_CARD_PATTERN = r"[3-6]\d{3}(?:[ -]\d{4}){3}[ -]\d{3}|3\d{3}(?:[ -]\d{4}){2}[ -]\d{2,3}|4\d{3}(?:[ -]\d{4}){2}[ -]\d"
_STANDARD_CARD_PATTERN = r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})"
_NANP_PHONE_PATTERN = (
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1 ?\d{10}"
)
_INTERNATIONAL_PHONE_PATTERN = (
    r"\+[2-9](?:(?:[ -]| ?\((?=\d{1,4}\) ?\d)|(?<=\(\d{1,4})\) ?)?\d){7,14}(?![./-]\d)"
)
_NUMERIC_DATE_PATTERN = (
    r"\d{4}(?:-\d\d-|/\d\d/)\d\d|\d\d?/\d\d?/\d{4}|\d\d?\.\d\d?\.\d{4}"
)
_DAY_PATTERN = r"\d\d?(?:st|nd|rd|th)?"
_NAMED_DATE_PATTERN = rf"(?:{_DAY_PATTERN}(?: of)? {_MONTH_PATTERN}\.?,? |\d\d?-{_MONTH_PATTERN}-|{_MONTH_PATTERN}\.? {_DAY_PATTERN},? )\d{{4}}"
PII_KINDS = (
    PiiKind("email", _EMAIL_PATTERN, _pseudonymize_email),
    PiiKind(
        "iban",
        _IBAN_PATTERN + _END_BOUNDARY,
        _pseudonymize_iban,
        lambda match: reverse(_group_prefixes(match)),
    ),
    PiiKind(
        "card",
        rf"(?<!\d\.)(?:{_IRREGULAR_CARD_PATTERN}|{_STANDARD_CARD_PATTERN}){_END_BOUNDARY}",
        _pseudonymize_card,
        _group_prefixes,
    ),
    PiiKind("ssn", r"\d{3}-\d\d-\d{4}" + _END_BOUNDARY, _pseudonymize_ssn),
    PiiKind(
        "phone",
        f"(?:{_NANP_PHONE_PATTERN}|{_INTERNATIONAL_PHONE_PATTERN}){_END_BOUNDARY}",
        _pseudonymize_phone,
    ),
    PiiKind(
        "ipv4",
        r"(?<!\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.\d)" + _END_BOUNDARY,
        _pseudonymize_ipv4,
    ),
    PiiKind("date", rf"(?:{_NUMERIC_DATE_PATTERN})(?!\d)", _pseudonymize_numeric_date),
    PiiKind("date", rf"{_NAMED_DATE_PATTERN}(?!\d)", _pseudonymize_named_date),
)
PII_KIND_NAMES = tuple(dict.fromkeys(kind.name for kind in PII_KINDS))


def pseudonymize_text(
    text: Column, key: str, kinds: Sequence[str] = PII_KIND_NAMES
) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``kinds`` of the replaced values, in text order."""
    if not kinds or not set(kinds) <= set(PII_KIND_NAMES):
        raise ValueError(f"kinds must be some of {PII_KIND_NAMES}")
    cipher = FeistelCipher(key)
    selected_kinds = [kind for kind in PII_KINDS if kind.name in kinds]
    pattern = f"(?<!{_ALPHANUMERIC_PATTERN})(?:{'|'.join(kind.pattern for kind in selected_kinds)})"

    def find_replacement(match: Column) -> Column:
        return coalesce(*(kind.judge(match, cipher) for kind in selected_kinds))

    def build_result(rewritten: Column) -> Column:
        replaced_kinds = coalesce(
            rewritten["verdicts"]["kind"], array().cast("array<string>")
        )
        return struct(
            coalesce(rewritten["text"], text).alias("text"),
            replaced_kinds.alias("kinds"),
        )

    # Prefilter on a digit or "@": every PII kind contains one, and the check is far cheaper than the full regex.
    return let(
        when(
            text.rlike("[0-9@]"), replace_valid_matches(text, pattern, find_replacement)
        ),
        build_result,
    )


def pseudonymize(
    docs: DataFrame, key: str, kinds: Sequence[str] = PII_KIND_NAMES
) -> DataFrame:
    """Replace every valid PII value in the ``text`` column with a pseudonym, regardless of text length.

    All rows and other columns are preserved, and null or empty texts are unchanged. A match that
    fails validation is left as is, but does not prevent an overlapping valid value from being
    replaced. When valid values overlap, the leftmost takes precedence, with ties broken by the order
    of ``PII_KINDS``. Duplicate rows produce identical output, and empty input produces an empty result.

    A hash of ``key`` is embedded in the query plan and is enough to reverse the pseudonyms, so
    protect query plans and event logs as you would the key itself.
    """
    return docs.withColumn("text", pseudonymize_text(col("text"), key, kinds)["text"])
