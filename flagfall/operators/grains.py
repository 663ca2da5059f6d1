"""Single-pass aggregation at multiple grains, without duplicating each input row for every grain."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit

from flagfall.functions.calendar import CALENDAR_KEYS, month_start
from flagfall.schema import INTEGER_TYPES

# Keys derived from a date. A grain that uses them can be rolled up from a grain that includes the date.
DATE_DERIVED_KEYS = {
    "month": month_start,
    **{name: CALENDAR_KEYS[name] for name in ("year", "week_start", "dow")},
}


@dataclass(frozen=True)
class Grains:
    """The grouping keys of each grain and their data types, which must be date or integer types.

    Stacked rows hold a grain ID and their keys, encoded as integers in a few shared slot columns. This keeps them
    much narrower than grouping sets, which need a column for every key of every grain.
    """

    keys: Sequence[Sequence[str]]
    types: Mapping[str, str]

    def __post_init__(self):
        key_types = {key: self.types[key] for keys in self.keys for key in keys}
        if not set(key_types.values()) <= {"date", *INTEGER_TYPES}:
            raise ValueError(
                f"Grains that share passes need dates or whole numbers as keys, not {key_types}."
            )

    @property
    def group(self) -> list[str]:
        """The grouping columns for stacked rows: the grain ID and the key slots."""
        return ["grain", *(f"slot_{slot}" for slot in range(max(map(len, self.keys))))]

    def stack(self, df: DataFrame, grain_ids: Iterable[int] | None = None) -> DataFrame:
        """Explode each row into one row per grain, optionally limited to ``grain_ids``."""
        grain_ids = range(len(self.keys)) if grain_ids is None else grain_ids
        return self._with_slots(
            df.withColumn("grain", explode(lit(sorted(grain_ids)).cast("array<int>")))
        )

    def with_cells(self, base_keys: Sequence[str]) -> "Grains":
        """Return finer grains for pre-aggregation, with ``base_keys`` replacing every grain derivable from it."""
        remaining = [keys for keys in self.keys if not _can_roll_up(base_keys, keys)]
        return Grains(
            [base_keys, *remaining] if len(remaining) < len(self.keys) else remaining,
            self.types,
        )

    def fed_by(self, finer: "Grains") -> list[list[int]]:
        """Return, for each grain in ``finer``, the IDs of this instance's grains that are rolled up from it."""
        rollup_targets = [[] for _ in finer.keys]
        for grain_id, keys in enumerate(self.keys):
            next(
                targets
                for targets, base_keys in zip(rollup_targets, finer.keys)
                if _can_roll_up(base_keys, keys)
            ).append(grain_id)
        return rollup_targets

    def roll_up(self, df: DataFrame, finer: "Grains") -> DataFrame:
        """Re-key stacked rows from the ``finer`` grains to these grains, ready for re-aggregation."""
        key_exprs = {key: expr(finer._key(key)) for keys in finer.keys for key in keys}
        if "date" in key_exprs:
            key_exprs |= {
                name: coalesce(
                    key_exprs.get(name, lit(None)), derive(key_exprs["date"])
                )
                for name, derive in DATE_DERIVED_KEYS.items()
            }
        target_grains = array(
            *(lit(grain_ids).cast("array<int>") for grain_ids in self.fed_by(finer))
        )[col("grain")]
        keyed_df = (
            df.withColumns(key_exprs)
            .withColumn("grain", explode(target_grains))
            .drop(*finer.group[1:])
        )
        return self._with_slots(keyed_df).drop(*key_exprs)

    def unstack(
        self, df: DataFrame, grain_id: int, columns: Sequence[str]
    ) -> DataFrame:
        """Filter stacked rows to one grain and restore the original names and types of its keys."""
        key_exprs = (f"{self._key(key)} AS `{key}`" for key in self.keys[grain_id])
        return df.where(f"grain = {grain_id}").selectExpr(*key_exprs, *columns)

    def _with_slots(self, df: DataFrame) -> DataFrame:
        def encode_key(key: str) -> str:
            return f"unix_date(`{key}`)" if self.types[key] == "date" else f"`{key}`"

        def build_slot_sql(slot: int) -> str:
            slot_keys = (
                (grain_id, keys[slot])
                for grain_id, keys in enumerate(self.keys)
                if slot < len(keys)
            )
            return f"CASE grain {' '.join(f'WHEN {grain_id} THEN {encode_key(key)}' for grain_id, key in slot_keys)} ELSE 0L END"

        return df.withColumns(
            {
                name: expr(build_slot_sql(slot))
                for slot, name in enumerate(self.group[1:])
            }
        )

    def _key(self, key: str) -> str:
        """Return SQL that decodes a key from stacked rows, yielding null for grains without that key."""
        cases = (
            f"WHEN {grain_id} THEN slot_{keys.index(key)}"
            for grain_id, keys in enumerate(self.keys)
            if key in keys
        )
        encoded_key = f"CASE grain {' '.join(cases)} END"
        return (
            f"date_from_unix_date(int({encoded_key}))"
            if self.types[key] == "date"
            else f"{self.types[key]}({encoded_key})"
        )


def _can_roll_up(base_keys: Sequence[str], keys: Sequence[str]) -> bool:
    return set(keys) <= {
        *base_keys,
        *(DATE_DERIVED_KEYS if "date" in base_keys else ()),
    }
