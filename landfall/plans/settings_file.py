"""Per-entity settings in a JSON file, for running jobs from the command line.

::

    {
      "journal_lines": {
        "time_field": "modifieddatetime",
        "target": "books.journal",
        "rules": {"future_time": "modifieddatetime > landed_at + INTERVAL 1 HOUR"},
        "lookback": {"days": 7, "keys": ["rec_id", "rec_version"]}
      },
      "bank_statements": {"schema": "id bigint, amount decimal(18,2), modified_at timestamp_ntz"},
      "debtors": {"incremental": false, "mapping": {"debtor": "id", "city": "address.city"}}
    }
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql.types import StructType

from landfall.plans.spec import EntitySpec, Lookback
from landfall.storage.zone import Target


def parse_settings(text: str) -> list[EntitySpec]:
    """Parse JSON settings into specs. Keys that are not ``EntitySpec`` fields raise an error."""
    specs = []
    for name, settings in json.loads(text).items():
        try:
            values = {
                key: _SETTING_PARSERS.get(key, lambda v: v)(value)
                for key, value in settings.items()
            }
            specs.append(EntitySpec(name, **values))
        except TypeError as error:
            raise ValueError(f"bad settings for {name}: {error}") from error
    return specs


def _parse_lookback(days: float, keys: Sequence[str], **options: str) -> Lookback:
    return Lookback(timedelta(days=days), keys, **options)


_SETTING_PARSERS = {
    "target": lambda name: Target(*name.split(".", 1)),
    "schema": StructType.fromDDL,
    "lookback": lambda settings: _parse_lookback(**settings),
}
