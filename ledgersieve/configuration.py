"""Load bank settings, rule thresholds and export headers from a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields, replace
from datetime import timedelta
from decimal import Decimal
from typing import Any, TypeVar

from pyspark.sql import SparkSession

from ledgersieve.cleaning.books import Books
from ledgersieve.cleaning.master_data import MasterData
from ledgersieve.reports.screening import Screening
from ledgersieve.rules import ALL_RULES, Rule
from ledgersieve.settings import DEFAULT_PERIOD, Bank, Period
from ledgersieve.sources.inputs import Inputs, Source, find_input_tables
from ledgersieve.sources.layouts import ExportStyle

Settings = TypeVar("Settings")

# Allowed coercions, as (TOML type, setting type) pairs.
_TYPE_COERCIONS = ((int, Decimal), (list, tuple))


@dataclass(frozen=True)
class Configuration:
    """All job parameters other than the input tables and the run time."""

    bank: Bank = Bank()
    rules: tuple[Rule, ...] = ALL_RULES
    headers: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    carried: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    exports: ExportStyle = ExportStyle()
    period: Period = DEFAULT_PERIOD

    def inputs(
        self,
        spark: SparkSession,
        tables: Mapping[str, Source],
        keep_extras: bool = True,
    ) -> Inputs:
        return Inputs(
            spark, tables, self.headers, self.carried, keep_extras, self.exports
        )

    def master(
        self, spark: SparkSession, input_dir: str, keep_extras: bool = False
    ) -> MasterData:
        """Build the master data from the ``<name>.parquet`` inputs in ``input_dir``."""
        return MasterData(
            self.inputs(spark, find_input_tables(spark, input_dir), keep_extras),
            self.bank,
        )

    def books(
        self, spark: SparkSession, input_dir: str, keep_extras: bool = False
    ) -> Books:
        return Books.of(self.master(spark, input_dir, keep_extras).inputs, self.bank)

    def screening(
        self, spark: SparkSession, input_dir: str, keep: Sequence[str] = ()
    ) -> Screening:
        return Screening(self.books(spark, input_dir), self.period, self.rules, keep)

    @classmethod
    def from_toml(cls, text: str) -> Configuration:
        """Parse ``bank``, ``rules.<name>``, ``exports``, ``headers.<input>``, ``carried.<input>``.

        Durations are written like ``{ minutes = 10 }``, and ``enabled = false`` disables a rule.

        Raises:
            ValueError: If a key is unknown or a value has the wrong type, so that a typo
                cannot silently leave a threshold at its default.
        """
        raw_config = tomllib.loads(text, parse_float=Decimal)
        _reject_unknown(
            "section", raw_config, ["bank", "rules", "exports", "headers", "carried"]
        )
        overrides_by_rule = raw_config.get("rules", {})
        _reject_unknown("rule", overrides_by_rule, [rule.name for rule in ALL_RULES])
        rules = []
        for rule in ALL_RULES:
            overrides = dict(overrides_by_rule.get(rule.name, {}))
            if _coerce_to_default_type(True, overrides.pop("enabled", True), "enabled"):
                rules.append(_apply_overrides(rule, overrides))
        bank = _apply_overrides(Bank(), raw_config.get("bank", {}))
        exports = _apply_overrides(ExportStyle(), raw_config.get("exports", {}))
        headers = raw_config.get("headers", {})
        passthrough_columns = raw_config.get("carried", {})
        return cls(bank, tuple(rules), headers, passthrough_columns, exports)


DEFAULTS = Configuration()


def _apply_overrides(defaults: Settings, overrides: Mapping[str, Any]) -> Settings:
    valid_names = [setting.name for setting in fields(defaults)]
    _reject_unknown(f"setting of {type(defaults).__name__}", overrides, valid_names)
    values = {
        name: _coerce_to_default_type(getattr(defaults, name), value, name)
        for name, value in overrides.items()
    }
    return replace(defaults, **values)


def _coerce_to_default_type(default: Any, value: Any, name: str) -> Any:
    """Coerce a value to the type of its default. Settings that default to None take a list."""
    default = () if default is None else default
    if isinstance(default, timedelta) and isinstance(value, dict):
        return timedelta(**{unit: float(number) for unit, number in value.items()})
    if type(value) is type(default) or (type(value), type(default)) in _TYPE_COERCIONS:
        return type(default)(value)
    raise ValueError(
        f"{name} must be of type {type(default).__name__}, but is {value!r}"
    )


def _reject_unknown(label: str, names: Iterable[str], valid_names: list[str]) -> None:
    for name in names:
        if name not in valid_names:
            raise ValueError(
                f"Unknown {label}: {name}. Choose from {', '.join(valid_names)}"
            )
