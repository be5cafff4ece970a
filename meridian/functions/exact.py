"""Decimal numbers of any length, summed and rounded exactly.

Spark's decimals hold 38 digits. Here a number is written as limbs, whole
numbers below 10**9 that each stand for nine digits. Limbs of the same place
are summed like any column; the mean is a long division over the few sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from meridian.functions.text import strip_space

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
# One with at most nine digits on either side of the point.
SHORT_PATTERN = r"^[+-]?([0-9]{1,9}\.?[0-9]{0,9}|\.[0-9]{1,9})$"
LIMB_DIGITS = 9
LIMB = 10 ** LIMB_DIGITS
_LENGTH_DIGITS = 9


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where ``value`` is worked out once however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def billionths(text: Column | str) -> Column:
    """A decimal number of at most nine digits on either side of the point in billionths; null for any other text."""
    t = strip_space(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(SHORT_PATTERN), (t.try_cast("decimal(18,9)") * F.lit(LIMB)).cast("long"))


def billionths_text(units: Column) -> Column:
    """A number of :func:`billionths` as decimal text."""
    size = F.abs(units)
    return F.concat(F.when(units < 0, "-").otherwise(""), F.call_function("div", size, F.lit(LIMB)).cast("string"),
                    F.lit("."), F.lpad((size % LIMB).cast("string"), LIMB_DIGITS, "0"))


def mean_of_billionths(total: Column, count: Column, digits: int = 3) -> Column:
    """``total`` billionths divided by ``count``, rounded half up to ``digits`` decimals, from 1 to 9, as text."""
    half = count.cast("decimal(19,0)") * 10 ** (LIMB_DIGITS - digits)
    size = F.call_function("div", F.abs(total).cast("decimal(38,0)") * 2 + half, half * 2)
    one = F.lit(10 ** digits)
    return F.concat(F.when((total < 0) & (size > 0), "-").otherwise(""), F.call_function("div", size, one).cast("string"),
                    F.lit("."), F.lpad((size % one).cast("string"), digits, "0"))


def decimal_key(text: Column | str) -> Column:
    """A text that sorts like the decimal number in ``text``; null if it is none.

    A non-negative number is ``1``, the number of whole digits, the digits, a
    point and the fraction. A negative one is ``0`` and the same with every
    digit taken from nine, so that larger sizes come first.
    """
    def key(t: Column) -> Column:
        plain = F.ltrim(t, F.lit("+-"))
        parts = F.struct(F.ltrim(F.split_part(plain, F.lit("."), F.lit(1)), F.lit("0")).alias("whole"),
                         F.rtrim(F.split_part(plain, F.lit("."), F.lit(2)), F.lit("0")).alias("fraction"))
        size = _with(parts, lambda p: F.concat(F.lpad(F.length(p["whole"]).cast("string"), _LENGTH_DIGITS, "0"),
                                               p["whole"], F.lit("."), p["fraction"]))
        signed = F.when(t.startswith("-") & t.rlike("[1-9]"), F.concat(F.lit("0"), _from_nine(size), F.lit("~")))
        return F.when(t.rlike(DECIMAL_PATTERN), signed.otherwise(F.concat(F.lit("1"), size)))

    return _with(strip_space(F.col(text) if isinstance(text, str) else text), key)


def _from_nine(digits: Column) -> Column:
    return F.translate(digits, "0123456789", "9876543210")


def limbs(key: Column | str) -> Column:
    """The number of a :func:`decimal_key` as an array of ``place, value``.

    The value counts units of ``LIMB ** place``, so fractions have places from
    -1 down; a limb for -1 always comes first. Negative numbers have negative
    values.
    """
    def parts(key: Column) -> Column:
        negative, size = key.startswith("0"), F.substring(key, 2, 2 ** 31 - 1)
        return F.struct(F.when(negative, -1).otherwise(1).alias("sign"),
                        F.when(negative, _from_nine(F.rtrim(size, F.lit("~")))).otherwise(size).alias("size"))

    def digits(number: Column) -> Column:
        whole = F.substring(F.split_part(number["size"], F.lit("."), F.lit(1)), _LENGTH_DIGITS + 1, 2 ** 31 - 1)
        fraction = F.split_part(number["size"], F.lit("."), F.lit(2))
        return _with(F.struct(number["sign"].alias("sign"), whole.alias("whole"), fraction.alias("fraction")), cut)

    def cut(number: Column) -> Column:
        """Nine digits at a time, after padding to full limbs."""
        wholes = F.ceil(F.length(number["whole"]) / LIMB_DIGITS).cast("int")
        fractions = F.greatest(F.ceil(F.length(number["fraction"]) / LIMB_DIGITS).cast("int"), F.lit(1))

        def pieces(padded: Column, count: Column, place: Column) -> Column:
            return F.transform(F.slice(F.sequence(F.lit(0), F.greatest(count, F.lit(1))), F.lit(1), count), lambda i: F.struct(
                (place - i).alias("place"), (F.substring(padded, i * LIMB_DIGITS + 1, F.lit(LIMB_DIGITS)).cast("long")
                                             * number["sign"]).alias("value")))

        def single(digits: Column, place: int) -> Column:
            return F.struct(F.lit(place).alias("place"), (digits.cast("long") * number["sign"]).alias("value"))

        # The common case, at most nine digits on either side, spelled out as it is much faster.
        after = single(F.rpad(number["fraction"], LIMB_DIGITS, "0"), -1)
        short = F.when(number["whole"] == "", F.array(after)).otherwise(F.array(after, single(number["whole"], 0)))
        return F.when((wholes <= 1) & (F.length(number["fraction"]) <= LIMB_DIGITS), short).otherwise(
            F.concat(pieces(F.rpad(number["fraction"], fractions * LIMB_DIGITS, F.lit("0")), fractions, F.lit(-1)),
                     pieces(F.lpad(number["whole"], wholes * LIMB_DIGITS, F.lit("0")), wholes, wholes - 1)))

    return _with(parts(F.col(key) if isinstance(key, str) else key), digits)


def _carried(values: Column) -> Column:
    """Values from the lowest place up, each brought between 0 and ``LIMB``, and what is left over at the top."""
    def step(state: Column, value: Column) -> Column:
        total = state["over"] + value
        digit = F.pmod(total, F.lit(LIMB))
        return F.struct(F.call_function("div", total - digit, F.lit(LIMB)).alias("over"),
                        F.array_append(state["digits"], digit).alias("digits"))

    return F.aggregate(values, F.struct(F.lit(0).cast("long").alias("over"), F.array().cast("array<bigint>").alias("digits")), step)


def rounded_mean(sums: Column, count: Column, digits: int = 3) -> Column:
    """The sum of limbs divided by ``count``, rounded half up to ``digits`` decimals, nine at most, as text.

    ``sums`` has ``place, value`` pairs, one for place -1 among them. Half a
    unit of the last decimal is added before dividing, so that cutting the
    quotient off is all the rounding there is.
    """
    def dense(sums: Column) -> Column:
        """Every place from the lowest up; two more at the top take up what the sums carry over."""
        places = F.transform(sums, lambda part: part["place"])
        return F.transform(F.sequence(F.array_min(places), F.array_max(places) + 2), lambda p: F.struct(
            p.alias("place"), F.aggregate(sums, F.lit(0).cast("long"), lambda value, part: value + F.when(
                part["place"] == p, part["value"]).otherwise(0)).alias("value")))

    def signed(limbs: Column) -> Column:
        over = _carried(F.transform(limbs, lambda limb: limb["value"]))["over"]
        return _with(F.struct(limbs.alias("limbs"), F.when(over < 0, -1).otherwise(1).alias("sign")), mean)

    def mean(total: Column) -> Column:
        half = count.cast("long") * (LIMB // (2 * 10 ** digits))
        size = _carried(F.transform(total["limbs"], lambda limb: limb["value"] * total["sign"]
                                    + F.when(limb["place"] == -1, half).otherwise(0)))["digits"]
        from_top = F.slice(F.reverse(size), F.lit(1), F.element_at(total["limbs"], -1)["place"] + 2)      # down to place -1
        text = F.aggregate(from_top, F.struct(F.lit(0).cast("long").alias("rest"), F.lit("").alias("text")), divide)["text"]
        return _with(text, lambda t: _with(shown(t), lambda out: F.concat(
            F.when((total["sign"] < 0) & out.rlike("[1-9]"), "-").otherwise(""), out)))

    def divide(state: Column, digit: Column) -> Column:
        left = state["rest"] * LIMB + digit
        return F.struct(F.pmod(left, count.cast("long")).alias("rest"), F.concat(state["text"], F.lpad(
            F.call_function("div", left, count.cast("long")).cast("string"), LIMB_DIGITS, "0")).alias("text"))

    def shown(text: Column) -> Column:
        whole = F.ltrim(F.substring(text, F.lit(1), F.length(text) - LIMB_DIGITS), F.lit("0"))
        return F.concat(F.when(whole == "", "0").otherwise(whole), F.lit("."),
                        F.substring(text, F.length(text) - (LIMB_DIGITS - 1), F.lit(digits)))

    return F.when(count > 0, _with(dense(sums), signed))


def rounded(key: Column | str, digits: int = 3) -> Column:
    """The number of a :func:`decimal_key`, rounded half up to ``digits`` decimals, as text."""
    return rounded_mean(limbs(key), F.lit(1).cast("long"), digits)
