"""Number parsing and formatting as Spark column expressions.

Four text-to-number rules occur in the pipeline, each from a different
producer, and they disagree on purpose:

- ``leading_number``: the ingest ``dt`` rule. Longest leading number after a
  comma-to-dot swap, 0.0 when there is none.
- ``decimal_number``: the ingest float conversion of ``f0``/``f1``/``f2`` and
  ``p``. The whole text must be a number, else null.
- ``strict_number``: the standalone collector. Comma to dot, then only an
  optional minus, digits and an optional fraction.
- ``python_float_text``: a string as the rule detector's ``float()`` accepts
  it (decimal or exponent numbers, ``nan``, ``inf``, ``infinity``).

``with_python_float_repr`` writes a double the way the rule detector's reasons do:
shortest round-trip digits, plain notation with at least one fractional digit
when 1e-4 <= |x| < 1e16, otherwise mantissa and a two-digit signed exponent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.functions.frames import add_columns

_SIGNED_DECIMAL = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_LEADING = r"^\s*(" + _SIGNED_DECIMAL + ")"
_WHOLE = r"^\s*" + _SIGNED_DECIMAL + r"\s*$"
_STRICT = r"\A-?[0-9]+(\.[0-9]+)?\z"
_PY_FLOAT = (
    r"^\s*[+-]?(?i:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:e[+-]?[0-9]+)?"
    r"|nan|inf|infinity)\s*$"
)


def leading_number(text: Column) -> Column:
    """Comma to dot, then the longest leading number; 0.0 if none; null stays null."""
    swapped = F.translate(text, ",", ".")
    head = F.regexp_extract(swapped, _LEADING, 1)
    return (
        F.when(text.isNull(), F.lit(None).cast("double"))
        .when(head == "", F.lit(0.0))
        .otherwise(F.trim(head).try_cast("double"))
    )


def decimal_number(text: Column) -> Column:
    """The whole text as a decimal number (white space around allowed), else null."""
    return F.when(text.rlike(_WHOLE), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


def strict_number(text: Column) -> Column:
    """Comma to dot; keep only ``-?digits(.digits)?``; anything else is null."""
    swapped = F.translate(text, ",", ".")
    return F.when(swapped.rlike(_STRICT), swapped.try_cast("double"))


def python_float_text(text: Column) -> Column:
    """A string converted as Python's ``float()`` would, else null."""
    return F.when(text.rlike(_PY_FLOAT), F.trim(text, F.lit(" \t\n\r\f\u000b")).try_cast("double"))


def shortest_digits(x: Column) -> Column:
    """The absolute value of a double in the fewest digits that read back as the same double.

    Spark's own text has them between 1e-4 and 1e16; beyond, it may have a digit or two
    too many, so that fewer are tried first.
    """
    size = F.abs(x)
    fewer = [F.format_string(f"%.{n}e", size) for n in (14, 15, 16)]
    tried = F.coalesce(*[F.when(text.try_cast("double") == size, F.upper(text)) for text in fewer])
    is_usual = F.isnan(x) | (size == 0) | size.between(1e-4, 1e16) | (size == float("inf"))
    return F.when(is_usual, size.cast("string")).otherwise(F.coalesce(tried, size.cast("string")))


def with_python_float_repr(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Adds ``target`` columns rendering double ``source`` columns as Python's ``repr``.

    ``60.0``, ``0.0001``, ``5e-05``, ``1e+20``, ``nan``, ``-inf``: shortest
    round-trip digits, plain notation with at least one fractional digit when
    1e-4 <= |x| < 1e16, otherwise mantissa and a two-digit signed exponent.
    The digits come from ``shortest_digits``; the layout is rebuilt in
    steps, each intermediate a column, so no sub-expression is generated twice.
    """
    temps: list[str] = []
    steps: list[dict[str, Column]] = []

    def step(cols: dict[str, Column]) -> None:
        steps.append(cols)
        temps.extend(cols)

    step({f"_{t}_s": shortest_digits(F.col(src)) for t, src in targets.items()})
    step(
        {
            **{f"_{t}_m": F.substring_index(F.col(f"_{t}_s"), "E", 1) for t in targets},
            **{
                f"_{t}_e": F.when(F.col(f"_{t}_s").contains("E"), F.substring_index(F.col(f"_{t}_s"), "E", -1).cast("int"))
                .otherwise(F.lit(0))
                for t in targets
            },
        }
    )
    step(
        {
            **{f"_{t}_i": F.substring_index(F.col(f"_{t}_m"), ".", 1) for t in targets},
            **{
                f"_{t}_f": F.when(F.col(f"_{t}_m").contains("."), F.substring_index(F.col(f"_{t}_m"), ".", -1)).otherwise(F.lit(""))
                for t in targets
            },
        }
    )
    step({f"_{t}_r": F.concat(F.col(f"_{t}_i"), F.col(f"_{t}_f")) for t in targets})
    step(
        {
            **{f"_{t}_d0": F.rtrim(F.ltrim(F.col(f"_{t}_r"), F.lit("0")), F.lit("0")) for t in targets},
            **{
                f"_{t}_p": F.length(F.col(f"_{t}_i")) - (F.length(F.col(f"_{t}_r")) - F.length(F.ltrim(F.col(f"_{t}_r"), F.lit("0"))))
                + F.col(f"_{t}_e")
                for t in targets
            },
        }
    )
    step({f"_{t}_d": F.when(F.col(f"_{t}_d0") == "", F.lit("0")).otherwise(F.col(f"_{t}_d0")) for t in targets})
    step({f"_{t}_n": F.length(F.col(f"_{t}_d")) for t in targets})
    out = {}
    for t, src in targets.items():
        x, d, p, n = F.col(src), F.col(f"_{t}_d"), F.col(f"_{t}_p"), F.col(f"_{t}_n")
        sci_exp = p - 1
        fixed = (
            F.when(p <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -p), d))
            .when(p >= n, F.concat(d, F.repeat(F.lit("0"), p - n), F.lit(".0")))
            .otherwise(F.concat(F.substring(d, 1, p), F.lit("."), F.substring(d, p + 1, 400)))
        )
        exp_digits = F.abs(sci_exp).cast("string")
        sci = F.concat(
            F.substring(d, 1, 1),
            F.when(n > 1, F.concat(F.lit("."), F.substring(d, 2, 400))).otherwise(F.lit("")),
            F.lit("e"),
            F.when(sci_exp < 0, F.lit("-")).otherwise(F.lit("+")),
            F.when(F.length(exp_digits) < 2, F.concat(F.lit("0"), exp_digits)).otherwise(exp_digits),
        )
        body = F.when(x == 0.0, F.lit("0.0")).when((sci_exp >= -4) & (sci_exp < 16), fixed).otherwise(sci)
        sign = F.when(x.cast("string").startswith("-"), F.lit("-")).otherwise(F.lit(""))
        out[t] = (
            F.when(x.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(x), F.lit("nan"))
            .when(x == float("inf"), F.lit("inf"))
            .when(x == float("-inf"), F.lit("-inf"))
            .otherwise(F.concat(sign, body))
        )
    return add_columns(df, *steps, out).drop(*temps)
