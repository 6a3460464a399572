"""Statistical randomness tests for strings, implemented as built-in column expressions.

Uses the frequency, runs and serial correlation tests from Knuth, "The Art of Computer
Programming", volume 2, section 3.3.2. Each string is tested against the narrowest encoding it matches.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    cbrt,
    coalesce,
    exp,
    greatest,
    instr,
    least,
    lit,
    log,
    octet_length,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from rillstat.llm.expressions import let, sum_over

# Character classes for the runs test. URL-safe base64 is normalized to standard base64.
CHARACTER_CLASSES = (digits, ascii_uppercase, ascii_lowercase, "+/")
# Minimum departure per character for words, names and paths. Random strings score about 4 in total.
ORDINARY_TEXT_DEPARTURE = 1.0
# Random strings of any length exceed this departure with probability below 0.001.
MAX_DEPARTURE = 40.0


@dataclass(frozen=True)
class Encoding:
    """An encoding alphabet. ``needs_digit`` prevents words and names from matching single-case encodings."""

    name: str
    alphabet: str
    needs_digit: bool = True

    def fits(self, token: Column) -> Column:
        return token.rlike(
            f"^{'(?=.*[0-9])' if self.needs_digit else ''}[{self.alphabet}]*+$"
        )

    def constants(self) -> Column:
        class_probs = [
            len(set(chars) & set(self.alphabet)) / len(self.alphabet)
            for chars in CHARACTER_CLASSES
        ]
        return struct(
            lit(self.name).alias("name"),
            lit(self.alphabet).alias("alphabet"),
            lit(class_probs).alias("shares"),
        )


ENCODINGS = (
    Encoding("hex", digits + "abcdef"),
    Encoding("hex", digits + "ABCDEF"),
    Encoding("base32", ascii_uppercase + "234567"),
    Encoding("base36", digits + ascii_lowercase),
    Encoding("base36", digits + ascii_uppercase),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase, needs_digit=False),
    Encoding(
        "base64", ascii_uppercase + ascii_lowercase + digits + "+/", needs_digit=False
    ),
)


def _count_symbol(text: Column, symbol: Column) -> Column:
    return (octet_length(text) - octet_length(replace(text, symbol))).cast("double")


def _symbol_frequency_score(token: Column, n: Column, alphabet: Column) -> Column:
    """Return the chi-squared statistic of symbol frequencies as a z-score (Wilson-Hilferty transformation)."""
    alphabet_size = F.length(alphabet)
    chi_squared = (
        alphabet_size
        / n
        * sum_over(
            split(alphabet, ""), lambda symbol: _count_symbol(token, symbol) ** 2
        )
        - n
    )
    variance = 2 / (9 * (alphabet_size - 1))
    return (cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / sqrt(variance)


def _class_chi_squared(classes: Column, n: Column, class_probs: Column) -> Column:
    """Return chi-squared pooled by character class, which retains power on strings shorter than the alphabet."""

    def chi_squared_term(prob: Column, class_id: Column) -> Column:
        return when(
            prob > 0,
            (_count_symbol(classes, class_id.cast("string")) - n * prob) ** 2
            / (n * prob),
        ).otherwise(0)

    return sum_over(class_probs, chi_squared_term)


def _runs_test_score(classes: Column, n: Column, class_probs: Column) -> Column:
    """Return the z-score of the number of character-class runs, using its exact mean and variance."""
    p_same_pair, p_same_triple = (
        sum_over(class_probs, lambda prob: prob**power) for power in (2, 3)
    )
    transitions = regexp_count(classes, lit("0+|1+|2+|3+")) - 1
    variance = (n - 1) * p_same_pair * (1 - p_same_pair) + 2 * (n - 2) * (
        p_same_triple - p_same_pair**2
    )
    return (transitions - (n - 1) * (1 - p_same_pair)) / sqrt(variance)


def _serial_correlation_score(token: Column, n: Column, alphabet: Column) -> Column:
    """Return the circular lag-1 autocorrelation as a z-score. A constant string has correlation 1."""

    def autocorrelation(values: Column) -> Column:
        sum_products = sum_over(
            values, lambda value, index: value * values[(index + 1) % size(values)]
        )
        sum_squares = sum_over(values, lambda value: value * value)
        total = sum_over(values, lambda value: value)
        return coalesce(
            try_divide(n * sum_products - total**2, n * sum_squares - total**2),
            lit(1.0),
        )

    correlation = let(
        transform(split(token, ""), lambda symbol: instr(alphabet, symbol)),
        autocorrelation,
    )
    return (correlation + 1 / (n - 1)) * sqrt(n)


def run_randomness_tests(token: Column) -> Column:
    """Return the ``encoding``, four test statistics and ``departure`` for a string of 3 or more base64 symbols.

    The departure sums the statistics as chi-squared terms. Too few repeats and too many runs are
    not penalized, because they indicate a manually typed key rather than a word.
    """

    def compute_statistics(inputs: Column) -> Column:
        text = inputs["text"]
        encoding = inputs["encoding"]
        n = octet_length(text).cast("double")
        classes = translate(
            text,
            "".join(CHARACTER_CLASSES),
            "".join(str(k) * len(chars) for k, chars in enumerate(CHARACTER_CLASSES)),
        )
        return struct(
            encoding["name"].alias("encoding"),
            _symbol_frequency_score(text, n, encoding["alphabet"]).alias("symbols"),
            _class_chi_squared(classes, n, encoding["shares"]).alias("classes"),
            _runs_test_score(classes, n, encoding["shares"]).alias("runs"),
            _serial_correlation_score(text, n, encoding["alphabet"]).alias("serial"),
        )

    def with_encoding(text: Column) -> Column:
        inferred = coalesce(
            *(when(encoding.fits(text), encoding.constants()) for encoding in ENCODINGS)
        )
        return struct(text.alias("text"), inferred.alias("encoding"))

    def with_departure(stats: Column) -> Column:
        excess_repeats = greatest(stats["symbols"], lit(0.0))
        run_deficit = least(stats["runs"], lit(0.0))
        return stats.withField(
            "departure",
            excess_repeats**2
            + stats["classes"]
            + run_deficit**2
            + stats["serial"] ** 2,
        )

    return let(
        let(let(translate(token, "-_=", "+/"), with_encoding), compute_statistics),
        with_departure,
    )


def ordinary_text_p_value(departure: Column, length: Column) -> Column:
    """Return the probability that ordinary text of this length scores at most ``departure``.

    For ordinary text, the departure is noncentral chi-squared and grows with length, so a long string
    that passes the tests is stronger evidence than a short one. Returns 1 above ``MAX_DEPARTURE``.
    """
    z_score = sqrt(departure) - sqrt(ORDINARY_TEXT_DEPARTURE * length)
    # Logistic approximation of the normal CDF (Bowling et al., 2009).
    p_value = 1 / (1 + exp(-1.5976 * z_score - 0.07056 * z_score**3))
    return when(departure <= MAX_DEPARTURE, p_value).otherwise(1.0)


def filter_by_fdr(candidates: Column, fdr: float) -> Column:
    """Keep the structs that are significant at false discovery rate ``fdr``. Each needs ``chance`` and ``length``.

    Applies the Benjamini-Hochberg step-up procedure to the ``chance`` p-values, weighted as in Genovese
    et al., 2006. Longer strings are more likely to be secrets, so they get more of the error budget.
    """

    def select_significant(total_weight: Column) -> Column:
        def weighted_p_value(candidate: Column) -> Column:
            return candidate["chance"] * total_weight / log(candidate["length"])

        passing = F.filter(
            sort_array(transform(candidates, weighted_p_value)),
            lambda p, rank: p <= (rank + 1) * fdr,
        )
        return let(
            array_max(passing),
            lambda cutoff: F.filter(
                candidates, lambda x: weighted_p_value(x) <= cutoff
            ),
        )

    return let(sum_over(candidates, lambda x: log(x["length"])), select_significant)
