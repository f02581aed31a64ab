"""De-duplicated rows for the reports, computed per job or shared by many.

Reports filter before de-duplicating in different ways (report 3 drops the
`NA` state first, report 4 the `NA` make, and so on), so one de-duplicated
table cannot serve them all.

* `KeptRows` de-duplicates on demand, variant by variant.
* `SharedKeptRows` computes every variant of a table at once (see
  `least_rows_flagged`), writes the kept rows with one flag per variant to the
  shared folder and serves all variants from there, so a batch of reports reads
  each input table once.  Only the columns that the reports need are moved.
* `FlaggedKeptRows` serves the reports from such flagged tables kept up to
  date elsewhere (the report-refresh stream maintains them per batch).
* `WithoutCrash` serves another instance's rows without those of one crash.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import not_placeholder
from crashlens.operators.dedup import least_row_per_key, least_rows_flagged
from crashlens.sources.sink import delete_own_folder
from crashlens.schema import (
    BODY_STYLE_PLACEHOLDERS,
    CHARGES,
    DAMAGES,
    ETHNICITY_PLACEHOLDERS,
    MAKE_PLACEHOLDERS,
    PERSON_KEY,
    PERSONS,
    STATE_PLACEHOLDERS,
    STATE_PLACEHOLDERS_TOP_FEMALE,
    UNIT_KEY,
    UNITS,
    TableSpec,
)


def columns_to(table: TableSpec, last: str) -> list[str]:
    """The columns of `table` up to `last`.

    The least row's values in its first columns don't depend on the columns
    after them, so rows can be cut here before one per key is chosen.
    """
    return table.names[: table.names.index(last) + 1]


#: What the reports read of persons and units, with all columns that decide about it.
REPORT_PERSONS = columns_to(PERSONS, "DRVR_ZIP")
REPORT_UNITS = columns_to(UNITS, "DEATH_CNT")


def person_filters() -> dict[str, Column]:
    """Row filters some reports apply to persons before de-duplicating."""
    return {
        "state_not_na": not_placeholder("DRVR_LIC_STATE_ID", STATE_PLACEHOLDERS_TOP_FEMALE),
        "known_state": not_placeholder("DRVR_LIC_STATE_ID", STATE_PLACEHOLDERS),
        "with_zip": F.col("DRVR_ZIP").isNotNull(),
    }


def unit_filters() -> dict[str, Column]:
    """Row filters some reports apply to units before de-duplicating."""
    return {
        "known_make": not_placeholder("VEH_MAKE_ID", MAKE_PLACEHOLDERS),
        "known_body_style": not_placeholder("VEH_BODY_STYL_ID", BODY_STYLE_PLACEHOLDERS),
        "with_vin": F.col("VIN").isNotNull(),
    }


def known_ethnicity() -> Column:
    """The ethnicity is a real value: not NULL and not the UNKNOWN placeholder."""
    return not_placeholder("PRSN_ETHNICITY_ID", ETHNICITY_PLACEHOLDERS)


class KeptRows:
    """De-duplicates the given tables when a report asks, variant by variant."""

    def __init__(self, persons: DataFrame | None = None, units: DataFrame | None = None,
                 charges: DataFrame | None = None, damages: DataFrame | None = None):
        self._persons = persons
        self._units = units
        self._charges = charges
        self._damages = damages

    def persons(self, variant: str | None = None) -> DataFrame:
        """Kept persons; `variant` names a filter applied before choosing."""
        df = self._persons if variant is None else self._persons.where(person_filters()[variant])
        return least_row_per_key(df, PERSON_KEY)

    def units(self, variant: str | None = None) -> DataFrame:
        """Kept units; `variant` names a filter applied before choosing."""
        df = self._units if variant is None else self._units.where(unit_filters()[variant])
        return least_row_per_key(df, UNIT_KEY)

    def charges(self) -> DataFrame:
        """One charge per person key: CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE."""
        return least_row_per_key(self._charges.select(*columns_to(CHARGES, "CHARGE")), PERSON_KEY)

    def notes(self) -> DataFrame:
        """One damage note per crash: CRASH_ID, DAMAGED_PROPERTY."""
        return least_row_per_key(self._damages.select(*columns_to(DAMAGES, "DAMAGED_PROPERTY")), ["CRASH_ID"])

    def unit_ethnicity(self) -> DataFrame:
        """Per unit key, the person chosen to represent it among raw rows with a
        known ethnicity: lowest PRSN_NBR (NULL last), then lowest ethnicity.
        Columns CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_ETHNICITY_ID."""
        known = self._persons.where(known_ethnicity()).select(*UNIT_KEY, "PRSN_NBR", "PRSN_ETHNICITY_ID")
        return least_row_per_key(known, UNIT_KEY, order=["PRSN_NBR", "PRSN_ETHNICITY_ID"])


def flag_person_rows(persons: DataFrame, eth_candidate: Column | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """Kept person rows with one `_in_<variant>` flag per report filter, plus `_eth`.

    `_eth` is the lowest known ethnicity over the key's rows (for the
    one-person-per-unit pick); `eth_candidate` overrides the per-row value it
    is taken from, so a table of earlier kept rows can carry its own minimum.
    `persons` may lack the last columns of the table (see `columns_to`).
    `groups` names further columns, which follow from the key: the result has
    them, and each task's rows are sorted by them first.
    """
    names = [c for c in PERSONS.names if c in persons.columns]
    eth = F.when(known_ethnicity(), F.col("PRSN_ETHNICITY_ID")) if eth_candidate is None else eth_candidate
    flagged = least_rows_flagged(
        persons, [*groups, *PERSON_KEY], person_filters(), order=[c for c in names if c not in PERSON_KEY], per_key_min={"_eth": eth}
    )
    return flagged.select(*names, *groups, "_eth", *[c for c in flagged.columns if c.startswith("_in_")])


def flag_unit_rows(units: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Kept unit rows with one `_in_<variant>` flag per report filter; the last columns may be missing (see `columns_to`).

    `groups` is as in `flag_person_rows`.
    """
    names = [c for c in UNITS.names if c in units.columns]
    flagged = least_rows_flagged(units, [*groups, *UNIT_KEY], unit_filters(), order=[c for c in names if c not in UNIT_KEY])
    return flagged.select(*names, *groups, *[c for c in flagged.columns if c.startswith("_in_")])


class FlaggedKeptRows(KeptRows):
    """Serves the reports from kept tables that already exist.

    `persons` and `units` are flagged rows (`flag_person_rows`,
    `flag_unit_rows`); `charges` and `damages` hold one row per key.
    """

    def __init__(self, persons: DataFrame, units: DataFrame, charges: DataFrame, damages: DataFrame):
        super().__init__(persons, units, charges, damages)

    def _person_variants(self) -> DataFrame:
        return self._persons

    def _unit_variants(self) -> DataFrame:
        return self._units

    def persons(self, variant: str | None = None) -> DataFrame:
        return self._person_variants().where(F.col(f"_in_{variant or 'all'}")).select(*REPORT_PERSONS)

    def units(self, variant: str | None = None) -> DataFrame:
        return self._unit_variants().where(F.col(f"_in_{variant or 'all'}")).select(*REPORT_UNITS)

    def charges(self) -> DataFrame:
        return self._charges.select(*PERSON_KEY, "CHARGE")

    def notes(self) -> DataFrame:
        return self._damages.select("CRASH_ID", "DAMAGED_PROPERTY")

    def unit_ethnicity(self) -> DataFrame:
        known = self._person_variants().where(F.col("_in_all") & F.col("_eth").isNotNull()).select(
            *UNIT_KEY, "PRSN_NBR", F.col("_eth").alias("PRSN_ETHNICITY_ID")
        )
        return least_row_per_key(known, UNIT_KEY, order=["PRSN_NBR", "PRSN_ETHNICITY_ID"])


class SharedKeptRows(FlaggedKeptRows):
    """Every variant of each table from one pass per table, written once.

    `folder` must be reachable by every executor (the session's checkpoint
    folder); each instance writes under a fresh sub-folder of it.  Exact copies
    of persons and units are removed first, without a second look at the input.
    """

    def __init__(self, persons: DataFrame, units: DataFrame, charges: DataFrame, damages: DataFrame,
                 folder: str):
        super().__init__(persons, units, charges, damages)
        self._spark = persons.sparkSession
        self._folder = f"{folder.rstrip('/')}/kept-{uuid.uuid4().hex}"
        self._tables: dict[str, DataFrame] = {}

    def release(self) -> None:
        """Delete the tables this instance wrote; call once results that read them are written."""
        delete_own_folder(self._spark, self._folder)
        self._tables.clear()

    def _table(self, name: str, build) -> DataFrame:
        if name not in self._tables:
            path = f"{self._folder}/{name}"
            build().write.mode("errorifexists").parquet(path)
            self._tables[name] = self._spark.read.parquet(path)
        return self._tables[name]

    def _person_variants(self) -> DataFrame:
        return self._table("persons", lambda: flag_person_rows(self._persons.select(*REPORT_PERSONS).dropDuplicates()))

    def _unit_variants(self) -> DataFrame:
        return self._table("units", lambda: flag_unit_rows(self._units.select(*REPORT_UNITS).dropDuplicates()))

    def charges(self) -> DataFrame:
        return self._table("charges", lambda: KeptRows(charges=self._charges).charges())

    def notes(self) -> DataFrame:
        return self._table("notes", lambda: KeptRows(damages=self._damages).notes())


class WithoutCrash(KeptRows):
    """What `kept` serves, without one crash.

    Every key contains the crash, so leaving its rows out after choosing one
    row per key gives the same as leaving them out before.
    """

    def __init__(self, kept: KeptRows, crash_id: int):
        super().__init__()
        self._kept = kept
        self._others = F.col("CRASH_ID").isNull() | (F.col("CRASH_ID") != crash_id)

    def persons(self, variant: str | None = None) -> DataFrame:
        return self._kept.persons(variant).where(self._others)

    def units(self, variant: str | None = None) -> DataFrame:
        return self._kept.units(variant).where(self._others)

    def charges(self) -> DataFrame:
        return self._kept.charges().where(self._others)

    def notes(self) -> DataFrame:
        return self._kept.notes().where(self._others)

    def unit_ethnicity(self) -> DataFrame:
        return self._kept.unit_ethnicity().where(self._others)
