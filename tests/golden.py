"""Small hand-written crash tables with answers worked out by hand.

The rows are made up for the tests: they pin down de-duplication order,
placeholder handling, ties and the multiplying joins of the speeding report.
Columns not listed are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.schema import CHARGES, DAMAGES, PERSONS, UNITS, TableSpec

PERSON_COLS = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_GNDR_ID",
               "PRSN_ETHNICITY_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP"]
PERSON_ROWS = [
    (1, 1, 1, "DRIVER", "KILLED", "MALE", "E1", "Positive", "S1", "CLASS C", "01234"),
    (1, 1, 2, "PASSENGER", "KILLED", "MALE", "E2", "Positive", "S1", "CLASS C", "01234"),
    (1, 2, 1, "MOTORCYCLE DRIVER", "INJURED", "FEMALE", "E2", "Negative", "S2", "CLASS M", "75001"),
    (2, 1, 1, "DRIVER", "KILLED", "MALE", "E1", "Positive", "S1", "CLASS M", "75001"),
    (3, 1, 1, "DRIVER", "INJURED", "FEMALE", "E1", "POSITIVE", "Unknown", "CLASS C", "75002"),
    (3, 1, 2, "PASSENGER", "INJURED", "FEMALE", "E2", "Negative", "Unknown", "NA", "75002"),
    (4, 1, 1, "DRIVER", "INJURED", "MALE", "E1", "Positive", "S1", "CLASS C", None),
    (4, 2, 1, "DRIVER", "INJURED", "FEMALE", "E2", "Negative", "Unknown", "UNLICENSED", "75003"),
    (5, 1, 1, "DRIVER", "INJURED", "MALE", "NA", "Negative", "S1", "CLASS C", "75004"),
    (6, 1, 1, "DRIVER", "NOT INJURED", "MALE", "UNKNOWN", "NA", "S2", "CLASS C", "75005"),
    (7, 1, 1, "DRIVER", "NOT INJURED", None, None, None, "S2", "CLASS C", "75006"),
]

UNIT_COLS = ["CRASH_ID", "UNIT_NBR", "VIN", "VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_BODY_STYL_ID",
             "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID", "TOT_INJRY_CNT", "DEATH_CNT"]
UNIT_ROWS = [
    (1, 1, "V1", "ALPHA", "RED", "CAR", "DAMAGED 5", "NA", "LIABILITY INSURANCE", 2, 2),
    (1, 1, "V1", "ALPHA", "RED", "CAR", "DAMAGED 5", "NA", "LIABILITY INSURANCE", 2, 2),
    (1, 2, "V2", "BRAVO", "RED", "MOTORCYCLE", None, "DAMAGED 7 HIGHEST", "LIABILITY INSURANCE", 3, 0),
    (2, 1, "V3", "BRAVO", "BLUE", "POLICE MOTORCYCLE", "DAMAGED 6", "NA", "LIABILITY INSURANCE", 2, 1),
    (2, 2, "V0", "NA", "GREEN", "MOTORCYCLE", "NA", "NA", "NA", 0, 0),
    (3, 1, "V4", "NA", "BLUE", "UNKNOWN", "DAMAGED 6", "NA", "LIABILITY INSURANCE", 0, 0),
    (3, 1, "V5", "CHARLIE", "BLUE", "MOTORCYCLE", "DAMAGED 6", "NA", "LIABILITY INSURANCE", 3, 0),
    (4, 1, None, "DELTA", "RED", "CAR", "DAMAGED 4", "NA", "LIABILITY INSURANCE", 1, 0),
    (4, 2, "V6", "ECHO", "NA", "CAR", "DAMAGED 5", "NA", "NA", 1, 0),
    (5, 1, "V7", "FOXTROT", "RED", "VAN", "NA", "NA", "NA", 9, None),
    (6, 1, "V8", "NA", "RED", "NOT REPORTED", "NA", "NA", "NA", 0, 0),
    (7, 1, "V9", None, "RED", None, "NA", "NA", None, 0, 0),
]

CHARGE_COLS = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE"]
CHARGE_ROWS = [
    (1, 1, 1, "SPEEDING"),
    (1, 2, 1, "UNSAFE SPEED"),
    (2, 1, 1, "SPEEDING"),
    (3, 1, 1, "SPEEDING"),
    (4, 1, 1, "SPEEDING"),
    (5, 1, 1, "NO SEAT BELT"),
    (5, 1, 1, "SPEEDING"),
    (6, 1, 1, "SPEEDING"),
    (7, 1, 1, "SPEEDING"),
]

DAMAGE_COLS = ["CRASH_ID", "DAMAGED_PROPERTY"]
DAMAGE_ROWS = [(1, "FENCE - NO DAMAGE"), (3, "GUARDRAIL"), (3, "NO DAMAGE"), (4, "NO DAMAGE")]


def frame(spark: SparkSession, table: TableSpec, cols: list[str], rows: list[tuple]) -> DataFrame:
    """A DataFrame with `table`'s declared schema; columns outside `cols` are NULL."""
    full = [tuple(dict(zip(cols, r)).get(c) for c in table.names) for r in rows]
    return spark.createDataFrame(full, table.struct)


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        "persons": frame(spark, PERSONS, PERSON_COLS, PERSON_ROWS),
        "units": frame(spark, UNITS, UNIT_COLS, UNIT_ROWS),
        "charges": frame(spark, CHARGES, CHARGE_COLS, CHARGE_ROWS),
        "damages": frame(spark, DAMAGES, DAMAGE_COLS, DAMAGE_ROWS),
    }
