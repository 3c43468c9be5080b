"""Statistical randomness tests for short strings, implemented as Spark expressions.

The null hypothesis is that a token's characters were drawn uniformly and independently from the alphabet of its
encoding, as in a generated key. Names, paths, dates and counters fail at least one of the tests.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from linkledger.llm.columns import let, make_struct

# Alphabets of common encodings, from smallest to largest. Each lists its symbols in order of digit value.
ALPHABETS = {
    "decimal": digits,
    "hex": digits + "abcdef",
    "hex_upper": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base32_lower": ascii_lowercase + "234567",
    "base36": digits + ascii_lowercase,
    "base36_upper": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Disjoint character classes that cover every alphabet and have very uneven frequencies in natural language.
_CHARACTER_CLASSES = ("[A-Z]", "[acdeilnorst]", "[bfghjkmpquvwxyz]", "[^A-Za-z]")


def infer_encoding(token: Column) -> Column:
    """Return the ``name`` and ``alphabet`` of the smallest encoding that covers the token's characters, or null."""
    return F.coalesce(
        *(
            F.when(
                F.btrim(token, F.lit(alphabet)) == "",
                make_struct(name=F.lit(name), alphabet=F.lit(alphabet)),
            )
            for name, alphabet in ALPHABETS.items()
        )
    )


def run_randomness_tests(token: Column, alphabet: Column) -> Column:
    """Return a struct of p-values for a token of three or more characters. Small values suggest it is not random.

    * ``symbols``: Pearson's chi-squared test that all symbols of the alphabet are equally frequent. It is
      two-sided, because a counter or a spelled-out alphabet is more uniform than expected by chance.
    * ``classes``: a chi-squared test over character classes, which has more power on short tokens.
    * ``runs``: a runs test on symbols from the lower and upper halves of the alphabet.
    * ``serial``: a serial correlation test on the values of adjacent symbols.
    """
    midpoint = (F.length(alphabet) + 1) / 2
    values = F.transform(
        F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - midpoint
    )
    sample = make_struct(
        n=F.length(token).cast("double"),
        k=F.length(alphabet).cast("double"),
        products=let(
            values,
            lambda x: F.array_compact(
                F.zip_with(x, F.slice(x, 2, F.size(x)), lambda a, b: a * b)
            ),
        ),
    )

    def compute_p_values(stats: Column) -> Column:
        n_pairs = stats.n - 1
        sign_changes = F.size(F.filter(stats.products, lambda product: product < 0))
        covariance = (
            F.aggregate(stats.products, F.lit(0.0), lambda acc, product: acc + product)
            / n_pairs
        )
        return make_struct(
            symbols=_symbol_uniformity(token, alphabet, stats.n, stats.k),
            classes=_class_uniformity(token, alphabet, stats.n, stats.k),
            runs=2
            * _normal_tail(
                F.greatest(F.abs(2 * sign_changes - n_pairs) - 1, F.lit(0.0))
                / F.sqrt(n_pairs)
            ),
            serial=2
            * _normal_tail(
                F.abs(covariance) / ((stats.k * stats.k - 1) / 12) * F.sqrt(n_pairs)
            ),
        )

    return let(sample, compute_p_values)


def combined_p_value(p_values: Column) -> Column:
    """Combine the p-values from ``run_randomness_tests`` with Simes' method, which tolerates positive dependence."""

    def combine(results: Column) -> Column:
        sorted_p_values = F.sort_array(
            F.array(results.symbols, results.classes, results.runs, results.serial)
        )
        return F.array_min(
            F.transform(sorted_p_values, lambda p, rank: p * 4 / (rank + 1))
        )

    return let(p_values, combine)


def _symbol_uniformity(token: Column, alphabet: Column, n: Column, k: Column) -> Column:
    def add_squared_count(acc: Column, symbol: Column) -> Column:
        return acc + F.pow(n - F.octet_length(F.replace(token, symbol)), 2)

    statistic = (
        F.aggregate(F.split(alphabet, ""), F.lit(0.0), add_squared_count) * k / n - n
    )
    # For tokens shorter than the alphabet, the usual k - 1 degrees of freedom underestimate the tail. Match the
    # statistic's exact variance and skewness instead.
    variance = 2 * (k - 1) * (n - 1) / n
    dof = (k - 1) * n * (n - 1) / F.pow(n + k / 2 - 3, 2)

    def upper_tail(value: Column) -> Column:
        return _chi_squared_tail(
            dof + (value - (k - 1)) * F.sqrt(2 * dof / variance), dof
        )

    # Continuity correction: the statistic moves in steps of 2 k / n, so extend each tail by half a step.
    return let(
        statistic,
        lambda x: 2
        * F.least(upper_tail(x - k / n), 1 - upper_tail(x + k / n), F.lit(0.5)),
    )


def _class_uniformity(token: Column, alphabet: Column, n: Column, k: Column) -> Column:
    def class_counts(pattern: Column) -> Column:
        return make_struct(
            seen=F.regexp_count(token, pattern),
            due=F.regexp_count(alphabet, pattern) * n / k,
        )

    def compute_p_value(counts: Column) -> Column:
        statistic = F.aggregate(
            counts, F.lit(0.0), lambda acc, c: acc + F.pow(c.seen - c.due, 2) / c.due
        )
        return F.when(
            F.size(counts) > 1, _chi_squared_tail(statistic, F.size(counts) - 1)
        ).otherwise(1.0)

    return let(
        F.filter(
            F.array(*(class_counts(F.lit(pattern)) for pattern in _CHARACTER_CLASSES)),
            lambda c: c.due > 0,
        ),
        compute_p_value,
    )


def _chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared upper-tail probability (Wilson and Hilferty, 1931)."""
    variance = 2 / (9 * dof)
    return _normal_tail((F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance))


def _normal_tail(z_score: Column) -> Column:
    """Approximate the normal upper-tail probability to within 0.3% for any z (Börjesson and Sundberg, 1979)."""

    def upper_tail(z: Column) -> Column:
        tail_prob = (
            F.exp(-z * z / 2)
            / math.sqrt(2 * math.pi)
            / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        )
        return F.when(z >= 0, F.least(tail_prob, F.lit(0.5))).otherwise(1 - tail_prob)

    return let(z_score, upper_tail)
