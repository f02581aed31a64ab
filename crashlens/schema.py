"""Declared schemas, keys and placeholder labels of the crash extract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "string": T.StringType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
    "boolean": T.BooleanType(),
    "double": T.DoubleType(),
}


@dataclass(frozen=True)
class TableSpec:
    """One table of the extract: its columns in declared order and its keys."""

    name: str
    columns: tuple[tuple[str, str], ...]
    # Columns that identify one entity (a person, a unit, a charge's person, a crash).
    key: tuple[str, ...]
    # Columns whose NULL makes a row unusable at ingest time.
    required: tuple[str, ...]

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def non_key(self) -> list[str]:
        return [c for c in self.names if c not in self.key]

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c, _TYPES[t], True) for c, t in self.columns])

    def ddl(self) -> str:
        return ", ".join(f"{c} {t}" for c, t in self.columns)


PERSONS = TableSpec(
    "persons",
    (
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("PRSN_NBR", "int"),
        ("PRSN_TYPE_ID", "string"),
        ("PRSN_INJRY_SEV_ID", "string"),
        ("PRSN_GNDR_ID", "string"),
        ("PRSN_ETHNICITY_ID", "string"),
        ("PRSN_ALC_RSLT_ID", "string"),
        ("DRVR_LIC_STATE_ID", "string"),
        ("DRVR_LIC_CLS_ID", "string"),
        ("DRVR_ZIP", "string"),
        ("PRSN_AGE", "int"),
        ("TOT_INJRY_CNT", "int"),
        ("DEATH_CNT", "int"),
        ("LOAD_TS", "timestamp"),
    ),
    key=("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    required=("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
)

UNITS = TableSpec(
    "units",
    (
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("VIN", "string"),
        ("VEH_MAKE_ID", "string"),
        ("VEH_COLOR_ID", "string"),
        ("VEH_BODY_STYL_ID", "string"),
        ("VEH_DMAG_SCL_1_ID", "string"),
        ("VEH_DMAG_SCL_2_ID", "string"),
        ("FIN_RESP_TYPE_ID", "string"),
        ("TOT_INJRY_CNT", "int"),
        ("DEATH_CNT", "int"),
        ("UNIT_DESC_ID", "string"),
        ("VEH_MOD_YEAR", "int"),
        ("CONTRIB_FACTR_1_ID", "string"),
        ("LOAD_TS", "timestamp"),
    ),
    key=("CRASH_ID", "UNIT_NBR"),
    required=("CRASH_ID", "UNIT_NBR"),
)

CHARGES = TableSpec(
    "charges",
    (
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("PRSN_NBR", "int"),
        ("CHARGE", "string"),
        ("CITATION_NBR", "string"),
        ("LOAD_TS", "timestamp"),
    ),
    key=("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
    required=("CRASH_ID", "UNIT_NBR", "PRSN_NBR"),
)

DAMAGES = TableSpec(
    "damages",
    (
        ("CRASH_ID", "bigint"),
        ("DAMAGED_PROPERTY", "string"),
        ("LOAD_TS", "timestamp"),
    ),
    key=("CRASH_ID",),
    required=("CRASH_ID",),
)

ENDORSEMENTS = TableSpec(
    "endorsements",
    (
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("DRVR_LIC_ENDORS_ID", "string"),
    ),
    key=("CRASH_ID", "UNIT_NBR"),
    required=("CRASH_ID", "UNIT_NBR"),
)

RESTRICTIONS = TableSpec(
    "restrictions",
    (
        ("CRASH_ID", "bigint"),
        ("UNIT_NBR", "int"),
        ("DRVR_LIC_RESTRIC_ID", "string"),
    ),
    key=("CRASH_ID", "UNIT_NBR"),
    required=("CRASH_ID", "UNIT_NBR"),
)

REPORT_REQUESTS = TableSpec(
    "report_requests",
    (
        ("REQUEST_ID", "bigint"),
        ("REQUESTED", "string"),
        ("SUBMITTED_TS", "timestamp"),
    ),
    key=("REQUEST_ID",),
    required=("REQUEST_ID",),
)

# The six crash tables, in the order they are listed and published.
CRASH_TABLES: dict[str, TableSpec] = {
    t.name: t for t in (PERSONS, UNITS, CHARGES, DAMAGES, ENDORSEMENTS, RESTRICTIONS)
}
ALL_TABLES: dict[str, TableSpec] = {**CRASH_TABLES, REPORT_REQUESTS.name: REPORT_REQUESTS}

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")

# Placeholder labels the reports exclude, per column and per report.  Matching
# is exact and case-sensitive; NULL is always excluded alongside them.
STATE_PLACEHOLDERS_TOP_FEMALE = ("NA",)
STATE_PLACEHOLDERS = ("NA", "Unknown", "Other")
MAKE_PLACEHOLDERS = ("NA",)
BODY_STYLE_PLACEHOLDERS = ("NA", "NOT REPORTED", "UNKNOWN")
ETHNICITY_PLACEHOLDERS = ("UNKNOWN",)
LICENCE_CLASS_PLACEHOLDERS = ("NA", "UNKNOWN", "UNLICENSED")
COLOR_PLACEHOLDERS = ("NA",)

# Labels a data-quality profile counts as placeholders, besides blank text.
PROFILE_PLACEHOLDERS = ("NA", "UNKNOWN", "Unknown", "Other", "NOT REPORTED")

# Body styles counted as two-wheelers.
TWO_WHEELER_STYLES = ("MOTORCYCLE", "POLICE MOTORCYCLE")
# Damage levels counted as severe on either damage scale.
SEVERE_DAMAGE_LEVELS = ("DAMAGED 5", "DAMAGED 6", "DAMAGED 7 HIGHEST")


def spec(name: str) -> TableSpec:
    """The declared table called `name`; an empty or unknown name is an error."""
    if not isinstance(name, str) or not name.strip():
        raise ValueError(f"table name must be a non-empty string, got {name!r}")
    try:
        return ALL_TABLES[name]
    except KeyError:
        raise ValueError(
            f"unknown table name {name!r}; expected one of {', '.join(ALL_TABLES)}"
        ) from None
