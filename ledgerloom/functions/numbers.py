"""Integer parsing and primality as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def parse_int64(text: Column) -> Column:
    """Read text as a 64-bit integer after trimming surrounding blanks.

    Only an optional sign followed by decimal digits is accepted (leading zeros are
    fine); anything else, or a value outside the 64-bit range, gives null.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(INTEGER_PATTERN), trimmed.try_cast("bigint"))


# Bases that make the Miller-Rabin test exact for every 64-bit integer.
MILLER_RABIN_BASES = (2, 3, 5, 7, 11, 13, 17, 19, 23, 29, 31, 37)

# Below this bound trial division needs at most 50,000 odd divisors.
TRIAL_DIVISION_LIMIT = 10_000_000_000


def _miller_rabin(n: Column) -> Column:
    """Deterministic Miller-Rabin for odd 64-bit ``n`` above the bases.

    Products of two residues stay below 2^126 and are exact in decimal(38,0).
    The bases are a lambda variable, so the expression is written once.
    """
    d38 = "decimal(38,0)"
    nd = n.cast(d38)
    m = n - 1
    s = F.round(F.log2(m.bitwiseAND(-m))).cast("int")
    odd = F.call_function("shiftright", m, s)
    md = m.cast(d38)

    def mulmod(a: Column, b: Column) -> Column:
        return ((a * b) % nd).cast(d38)

    def powmod(base: Column) -> Column:
        start = F.struct(F.lit(1).cast(d38).alias("r"), (base.cast(d38) % nd).cast(d38).alias("b"))
        return F.aggregate(
            F.sequence(F.lit(0), F.lit(62)),
            start,
            lambda acc, i: F.struct(
                F.when(F.call_function("shiftright", odd, i).bitwiseAND(F.lit(1)) == 1, mulmod(acc["r"], acc["b"]))
                .otherwise(acc["r"])
                .alias("r"),
                mulmod(acc["b"], acc["b"]).alias("b"),
            ),
            lambda acc: acc["r"],
        )

    def passes(x: Column) -> Column:
        squares = F.aggregate(
            F.sequence(F.lit(1), F.greatest(s - 1, F.lit(1))),
            F.struct(x.alias("x"), F.lit(False).alias("hit")),
            lambda acc, r: F.struct(
                F.when(r <= s - 1, mulmod(acc["x"], acc["x"])).otherwise(acc["x"]).alias("x"),
                (acc["hit"] | ((r <= s - 1) & (mulmod(acc["x"], acc["x"]) == md))).alias("hit"),
            ),
            lambda acc: acc["hit"],
        )
        return (x == 1) | (x == md) | squares

    bases = F.array(*[F.lit(b).cast("bigint") for b in MILLER_RABIN_BASES])
    return F.forall(bases, lambda a: F.exists(F.array(powmod(a)), passes))


def is_prime(n: Column) -> Column:
    """True when ``n`` is a prime.

    Values below 9 are decided directly (the divisor sequence would count down
    for them) and even values are rejected. Up to ``TRIAL_DIVISION_LIMIT`` odd
    divisors up to the square root are tried; larger values, up to the 64-bit
    limit, take a deterministic Miller-Rabin test, so no row builds a large
    divisor array.
    """
    n = n.cast("bigint")
    odd_divisors = F.sequence(
        F.lit(3).cast("bigint"), F.floor(F.sqrt(n)).cast("bigint"), F.lit(2).cast("bigint")
    )
    return (
        F.when(n.isNull(), F.lit(None).cast("boolean"))
        .when(n < 9, n.isin(2, 3, 5, 7))
        .when(n % 2 == 0, F.lit(False))
        .when(n < TRIAL_DIVISION_LIMIT, F.forall(odd_divisors, lambda d: n % d != 0))
        .otherwise(_miller_rabin(n))
    )
