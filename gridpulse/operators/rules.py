"""Ordered rule detector over schemaless telemetry events.

Rules, in order, per event:

1. ``frequency_hz`` absent or null: DATA_MISSING_FIELD (4); stop.
2. ``frequency_hz`` not convertible: DATA_BAD_TYPE (4); stop.
3. The trusted deviation is a convertible ``deviation_hz``, else ``f - nominal``.
4. ``f`` below ``hard_min`` or above ``hard_max``: FREQ_OUTLIER_HARD (5); stop.
5. ``f`` outside the band: FREQ_OUT_OF_BAND, severity ``max(3, level)``.
6. ``|dev| >= dev_crit``: FREQ_DEVIATION_CRIT (4); else ``>= dev_warn``: WARN (2).
7. Age strictly above ``stale_sec``: STALE_EVENT (3).

Comparisons with NaN are false, as in Python; Spark orders NaN above every
number, so each frequency and deviation test is guarded with ``isnan``.
All candidates of an event are built as one array of structs and exploded
with their position, so detection is a single narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridpulse.config import (
    DATA_BAD_TYPE,
    DATA_MISSING_FIELD,
    FREQ_DEVIATION_CRIT,
    FREQ_DEVIATION_WARN,
    FREQ_OUT_OF_BAND,
    FREQ_OUTLIER_HARD,
    STALE_EVENT,
    RuleConfig,
)
from gridpulse.functions import json as J
from gridpulse.functions.frames import add_columns
from gridpulse.functions.numbers import with_python_float_repr
from gridpulse.functions.times import seconds_between
from gridpulse.operators.events import (
    event_time_columns,
    frequency_columns,
    identity_columns,
    source_text,
    timestamp_text,
    with_event_members,
)


def _limit_text(x: float) -> str:
    """A configured limit as the detector prints it (Python float repr)."""
    return repr(float(x))


def severity_level(abs_dev: Column, cfg: RuleConfig) -> Column:
    """4 at or above ``dev_crit``, 2 at or above ``dev_warn``, else 1 (NaN gives 1)."""
    ok = ~F.isnan(abs_dev)
    return (
        F.when(ok & (abs_dev >= F.lit(cfg.dev_crit)), F.lit(4))
        .when(ok & (abs_dev >= F.lit(cfg.dev_warn)), F.lit(2))
        .otherwise(F.lit(1))
    )


def rule_inputs(events: DataFrame, cfg: RuleConfig = RuleConfig(), clock: Column | None = None) -> DataFrame:
    """Per valid event: identity, converted frequency, trusted deviation, level and age.

    Built in steps (members, then their kinds, then the derived values) so
    each step refers to columns of the previous one.
    """
    clock = clock if clock is not None else F.col("timestamp")
    staged = with_event_members(events)
    out = add_columns(
        staged,
        {"clock": clock},
        {
            **frequency_columns(),
            **identity_columns(),
            **event_time_columns(F.col("clock")),
            "timestamp_text": timestamp_text(),
            "source_text": source_text(),
        },
        {
            "station_key": F.coalesce(F.col("station"), F.lit("None")),
            "age_sec": seconds_between(F.col("clock"), F.col("event_instant")),
            "dev": F.coalesce(F.col("dev_given"), F.col("f") - F.lit(cfg.nominal_hz)),
        },
        {"abs_dev": F.abs("dev")},
        {"level": severity_level(F.col("abs_dev"), cfg)},
    )
    return out.drop("event_instant", *[c for c in staged.columns if c.startswith(("m_", "k_", "t_"))])


def _candidate(cond: Column, alert_type: str, severity: Column, reason: Column) -> Column:
    return F.when(
        cond,
        F.struct(
            F.lit(alert_type).alias("alert_type"),
            severity.cast("int").alias("severity"),
            reason.alias("reason"),
        ),
    )


CONDITION_COLUMNS = ("missing", "bad", "hard", "band", "crit", "warn", "stale")


def with_conditions(inputs: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """Adds each rule's firing condition as a boolean column ``c_<rule>``.

    Conditions build on one another (a hard outlier stops the later rules), so
    they are computed in steps that read the earlier columns rather than
    repeating the nested expressions in every later rule.
    """
    f, abs_dev = F.col("f"), F.col("abs_dev")
    first = (
        {
            "c_missing": F.col("f_kind").isin(J.KIND_ABSENT, J.KIND_NULL),
            "c_f_nan": F.isnan(f),
            "c_dev_nan": F.isnan(abs_dev),
        }
    )
    second = (
        {
            "c_bad": ~F.col("c_missing") & f.isNull(),
            "c_hard": ~F.col("c_missing") & f.isNotNull() & ~F.col("c_f_nan")
            & ((f < F.lit(cfg.hard_min)) | (f > F.lit(cfg.hard_max))),
        }
    )
    third = {"c_going": ~F.col("c_missing") & ~F.col("c_bad") & ~F.col("c_hard")}
    going = F.col("c_going")
    dev_ok = going & ~F.col("c_dev_nan")
    fourth = (
        {
            "c_band": going & ~F.col("c_f_nan") & ((f < F.lit(cfg.freq_low)) | (f > F.lit(cfg.freq_high))),
            "c_crit": dev_ok & (abs_dev >= F.lit(cfg.dev_crit)),
            "c_warn": dev_ok & (abs_dev < F.lit(cfg.dev_crit)) & (abs_dev >= F.lit(cfg.dev_warn)),
            "c_stale": going & (F.col("age_sec") > F.lit(float(cfg.stale_sec))),
        }
    )
    return add_columns(inputs, first, second, third, fourth).drop("c_f_nan", "c_dev_nan", "c_going")


def deviation_verdict_column() -> Column:
    """The deviation rule's alert type from ``with_conditions`` columns, or null."""
    return F.when(F.col("c_crit"), F.lit(FREQ_DEVIATION_CRIT)).when(F.col("c_warn"), F.lit(FREQ_DEVIATION_WARN))


def rule_candidates(inputs: DataFrame, cfg: RuleConfig = RuleConfig()) -> DataFrame:
    """0 to 3 alert candidates per event, numbered ``seq`` in rule order."""
    # Texts are built for the few events that raise an alert.
    raising = with_conditions(inputs, cfg).filter(F.greatest(*(F.coalesce(f"c_{c}", F.lit(False)) for c in CONDITION_COLUMNS)))
    staged = with_python_float_repr(raising, {"f_repr": "f", "dev_repr": "dev"})
    c = {name: F.col(f"c_{name}") for name in CONDITION_COLUMNS}
    f_txt, dev_txt = F.col("f_repr"), F.col("dev_repr")
    band_label = f"Fuori banda [{_limit_text(cfg.freq_low)}, {_limit_text(cfg.freq_high)}] Hz: "
    candidates = F.array_compact(
        F.array(
            _candidate(c["missing"], DATA_MISSING_FIELD, F.lit(4), F.lit("Manca frequency_hz")),
            _candidate(
                c["bad"], DATA_BAD_TYPE, F.lit(4),
                F.concat(F.lit("frequency_hz non numerico: "), F.coalesce(F.col("f_text"), F.lit(""))),
            ),
            _candidate(c["hard"], FREQ_OUTLIER_HARD, F.lit(5), F.concat(F.lit("Frequenza impossibile: "), f_txt, F.lit(" Hz"))),
            _candidate(c["band"], FREQ_OUT_OF_BAND, F.greatest(F.lit(3), F.col("level")), F.concat(F.lit(band_label), f_txt)),
            _candidate(c["crit"], FREQ_DEVIATION_CRIT, F.lit(4), F.concat(F.lit("Deviazione critica: "), dev_txt, F.lit(" Hz"))),
            _candidate(c["warn"], FREQ_DEVIATION_WARN, F.lit(2), F.concat(F.lit("Deviazione alta: "), dev_txt, F.lit(" Hz"))),
            _candidate(
                c["stale"], STALE_EVENT, F.lit(3),
                F.concat(
                    F.lit("Evento vecchio di "),
                    F.col("age_sec").cast("long").cast("string"),
                    F.lit(f"s (>{int(cfg.stale_sec)}s)"),
                ),
            ),
        )
    )
    keep = [col for col in inputs.columns if col != "ev"] + (["ev"] if "ev" in inputs.columns else [])
    exploded = staged.select(*keep, F.posexplode(candidates).alias("pos", "alert"))
    return exploded.select(
        *keep,
        (F.col("pos") + 1).cast("int").alias("seq"),
        F.col("alert.alert_type").alias("alert_type"),
        F.least(F.greatest(F.col("alert.severity"), F.lit(1)), F.lit(5)).alias("severity"),
        F.col("alert.reason").alias("reason"),
    )


def rule_detect(events: DataFrame, cfg: RuleConfig = RuleConfig(), clock: Column | None = None) -> DataFrame:
    """Inputs and candidates in one step: one row per alert candidate."""
    return rule_candidates(rule_inputs(events, cfg, clock), cfg)
