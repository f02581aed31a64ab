"""The eight crash reports and the sub-queries they are built from.

Every public function takes the crash tables as DataFrames (declared schema,
see `crashlens.sources.tables`) and returns a lazy DataFrame.  Report literals
(matched phrases, list sizes, rank bands) are keyword parameters with defaults.  The `*_from`
variants take a `KeptRows` instead, so a batch can serve many reports from one
de-duplication per table.

Where a report filters before de-duplicating, so do we: when duplicates of a
key disagree, the side of the de-duplication a filter sits on decides the
answer.  Reference SQL for each query sits at the end of this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.predicates import (
    any_column_in,
    equals,
    mentions,
    not_placeholder,
    one_of,
)
from crashlens.operators.dedup import least_row_per_key
from crashlens.operators.ranking import (
    number_within_group,
    rank_all,
    rank_band,
    top_k,
    top_per_group,
)
from crashlens.plans import sql_text as q
from crashlens.plans.kept import KeptRows
from crashlens.schema import (
    COLOR_PLACEHOLDERS,
    LICENCE_CLASS_PLACEHOLDERS,
    PERSON_KEY,
    SEVERE_DAMAGE_LEVELS,
    TWO_WHEELER_STYLES,
    UNIT_KEY,
)


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


# --------------------------------------------------------------------------
# De-duplicated tables


def dedup_persons(persons: DataFrame) -> DataFrame:
    """One row per person key, the least by the other columns."""
    return KeptRows(persons=persons).persons()


def dedup_units(units: DataFrame) -> DataFrame:
    """One row per unit key, the least by the other columns."""
    return KeptRows(units=units).units()


def charge_per_person(charges: DataFrame) -> DataFrame:
    """One charge per person key: the least by CHARGE, CITATION_NBR, LOAD_TS."""
    return KeptRows(charges=charges).charges()


def note_per_crash(damages: DataFrame) -> DataFrame:
    """One property-damage note per crash: the least by DAMAGED_PROPERTY, LOAD_TS."""
    return KeptRows(damages=damages).notes()


def person_per_unit(persons: DataFrame) -> DataFrame:
    """One raw person row per unit key: lowest PRSN_NBR (NULL last), then the least row."""
    return least_row_per_key(persons, UNIT_KEY)


# --------------------------------------------------------------------------
# Sub-queries of reports 7 and 8


def _severe(levels=SEVERE_DAMAGE_LEVELS):
    return any_column_in(["VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID"], levels)


def no_damage_crashes_from(kept: KeptRows, phrase: str = "NO DAMAGE") -> DataFrame:
    return kept.notes().where(mentions("DAMAGED_PROPERTY", phrase))


def no_damage_crashes(damages: DataFrame, phrase: str = "NO DAMAGE") -> DataFrame:
    """Crashes whose one kept note mentions `phrase`."""
    return no_damage_crashes_from(KeptRows(damages=damages), phrase)


def severely_damaged_units(units: DataFrame, levels=SEVERE_DAMAGE_LEVELS) -> DataFrame:
    """Kept units at a severe damage level on either scale."""
    return (
        dedup_units(units)
        .where(_severe(levels))
        .select("CRASH_ID", "UNIT_NBR", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")
    )


def insured_units(units: DataFrame, phrase: str = "INSURANCE") -> DataFrame:
    """Kept units whose financial-responsibility type mentions `phrase`."""
    return dedup_units(units).where(mentions("FIN_RESP_TYPE_ID", phrase)).select(*UNIT_KEY)


def severe_insured_units_from(kept: KeptRows) -> DataFrame:
    return kept.units().where(_severe() & mentions("FIN_RESP_TYPE_ID", "INSURANCE")).select(*UNIT_KEY)


def severe_insured_units(units: DataFrame) -> DataFrame:
    """Units both severely damaged and insured, tested on the same kept row."""
    return severe_insured_units_from(KeptRows(units=units))


def speeding_drivers(persons: DataFrame, charges: DataFrame, phrase: str = "SPEED") -> DataFrame:
    """Kept drivers whose one kept charge mentions `phrase`.

    Both sides come out of an aggregation on the person key, so the join needs
    no further shuffle.
    """
    kept = KeptRows(persons=persons, charges=charges)
    drivers = kept.persons().where(mentions("PRSN_TYPE_ID", "DRIVER")).select(*PERSON_KEY)
    charged = kept.charges().where(mentions("CHARGE", phrase))
    return drivers.join(charged, list(PERSON_KEY), "inner").select("CRASH_ID", "UNIT_NBR", "CHARGE")


def licensed_persons(persons: DataFrame) -> DataFrame:
    """Kept persons of any type with a known licence class."""
    return (
        dedup_persons(persons)
        .where(not_placeholder("DRVR_LIC_CLS_ID", LICENCE_CLASS_PLACEHOLDERS))
        .select("CRASH_ID", "UNIT_NBR", "DRVR_LIC_CLS_ID")
    )


def color_counts_from(kept: KeptRows) -> DataFrame:
    """Kept units per colour, placeholder colour and NULL left out."""
    return (
        kept.units()
        .where(not_placeholder("VEH_COLOR_ID", COLOR_PLACEHOLDERS))
        .groupBy("VEH_COLOR_ID")
        .agg(_count("unit_count"))
    )


def top_colors_from(kept: KeptRows, n: int = 10) -> DataFrame:
    return top_k(color_counts_from(kept), "unit_count", "VEH_COLOR_ID", n)


def top_colors(units: DataFrame, n: int = 10) -> DataFrame:
    """The n colours with the most kept units."""
    return top_colors_from(KeptRows(units=units), n)


def state_counts_from(kept: KeptRows) -> DataFrame:
    """Persons per licence state; placeholders dropped before de-duplicating."""
    return kept.persons("known_state").groupBy("DRVR_LIC_STATE_ID").agg(_count("person_count"))


def top_states_from(kept: KeptRows, n: int = 25) -> DataFrame:
    return top_k(state_counts_from(kept), "person_count", "DRVR_LIC_STATE_ID", n)


def top_states(persons: DataFrame, n: int = 25) -> DataFrame:
    """The n licence states with the most persons."""
    return top_states_from(KeptRows(persons=persons), n)


def state_person_ranking(persons: DataFrame) -> DataFrame:
    """Every licence state numbered by person count, without ties."""
    return rank_all(state_counts_from(KeptRows(persons=persons)), "person_count", "DRVR_LIC_STATE_ID")


def units_in_top_colors(units: DataFrame, n: int = 10) -> DataFrame:
    """Kept units whose colour is among the n commonest.

    The top list has at most n rows, so it is broadcast.
    """
    kept = KeptRows(units=units)
    top = top_colors_from(kept, n).select("VEH_COLOR_ID")
    return (
        kept.units()
        .join(F.broadcast(top), "VEH_COLOR_ID", "left_semi")
        .select("CRASH_ID", "UNIT_NBR", "VEH_COLOR_ID")
    )


# --------------------------------------------------------------------------
# Reports 1 to 8


def male_fatality_crashes_from(kept: KeptRows) -> DataFrame:
    killed_males = kept.persons().where(equals("PRSN_INJRY_SEV_ID", "KILLED") & equals("PRSN_GNDR_ID", "MALE"))
    return killed_males.select("CRASH_ID").distinct().agg(_count("crash_count"))


def male_fatality_crashes(persons: DataFrame) -> DataFrame:
    """Report 1: crashes with at least one kept person who is a killed male."""
    return male_fatality_crashes_from(KeptRows(persons=persons))


def two_wheeler_count_from(kept: KeptRows, styles=TWO_WHEELER_STYLES) -> DataFrame:
    return kept.units().where(one_of("VEH_BODY_STYL_ID", styles)).agg(_count("unit_count"))


def two_wheeler_count(units: DataFrame, styles=TWO_WHEELER_STYLES) -> DataFrame:
    """Report 2: kept units that are motorcycles, police motorcycles included."""
    return two_wheeler_count_from(KeptRows(units=units), styles)


def top_female_state_from(kept: KeptRows, gender: str = "FEMALE", n: int = 1) -> DataFrame:
    counts = (
        kept.persons("state_not_na")
        .where(equals("PRSN_GNDR_ID", gender))
        .groupBy("DRVR_LIC_STATE_ID")
        .agg(_count("person_count"))
    )
    return top_k(counts, "person_count", "DRVR_LIC_STATE_ID", n)


def top_female_state(persons: DataFrame, gender: str = "FEMALE", n: int = 1) -> DataFrame:
    """Report 3: the licence state with the most female persons."""
    return top_female_state_from(KeptRows(persons=persons), gender, n)


def casualties_by_make_from(kept: KeptRows) -> DataFrame:
    sums = kept.units("known_make").groupBy("VEH_MAKE_ID").agg(
        F.sum("TOT_INJRY_CNT").cast("bigint").alias("injuries"),
        F.sum("DEATH_CNT").cast("bigint").alias("deaths"),
    )
    return sums.withColumn("casualties", F.col("injuries") + F.col("deaths"))


def casualties_by_make(units: DataFrame) -> DataFrame:
    """Summed injuries, deaths and casualties of every make, numbered by casualties."""
    return rank_all(casualties_by_make_from(KeptRows(units=units)), "casualties", "VEH_MAKE_ID")


def casualty_makes_band_from(kept: KeptRows, lo: int = 5, hi: int = 15) -> DataFrame:
    sums = casualties_by_make_from(kept).select("VEH_MAKE_ID", "casualties")
    return rank_band(sums, "casualties", "VEH_MAKE_ID", lo, hi)


def casualty_makes_band(units: DataFrame, lo: int = 5, hi: int = 15) -> DataFrame:
    """Report 4: makes ranked lo to hi by injuries plus deaths."""
    return casualty_makes_band_from(KeptRows(units=units), lo, hi)


def ethnicity_unit_counts_from(kept: KeptRows) -> DataFrame:
    """Units per (body style, ethnicity), each unit counted through one person.

    The representative person is chosen per unit key before the join; both
    sides then come out of aggregations on the unit key and join 1:1 without
    another shuffle.
    """
    styled = kept.units("known_body_style").select(*UNIT_KEY, "VEH_BODY_STYL_ID")
    joined = styled.join(kept.unit_ethnicity(), list(UNIT_KEY), "inner")
    return joined.groupBy("VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID").agg(_count("unit_count"))


def top_ethnicity_by_body_style_from(kept: KeptRows) -> DataFrame:
    counts = ethnicity_unit_counts_from(kept)
    return top_per_group(counts, "VEH_BODY_STYL_ID", "unit_count", "PRSN_ETHNICITY_ID", 1).select(
        "VEH_BODY_STYL_ID", "PRSN_ETHNICITY_ID", "unit_count"
    )


def top_ethnicity_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Report 5: the commonest ethnic group of every body style."""
    return top_ethnicity_by_body_style_from(KeptRows(persons=persons, units=units))


def ethnicity_counts_by_body_style(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Every (body style, ethnicity) unit count, numbered within its body style."""
    return number_within_group(
        ethnicity_unit_counts_from(KeptRows(persons=persons, units=units)),
        "VEH_BODY_STYL_ID", "unit_count", "PRSN_ETHNICITY_ID",
    )


def top_alcohol_zips_from(kept: KeptRows, result: str = "Positive", n: int = 5) -> DataFrame:
    counts = (
        kept.persons("with_zip")
        .where(equals("PRSN_ALC_RSLT_ID", result))
        .groupBy("DRVR_ZIP")
        .agg(_count("person_count"))
    )
    return top_k(counts, "person_count", "DRVR_ZIP", n)


def top_alcohol_zips(persons: DataFrame, result: str = "Positive", n: int = 5) -> DataFrame:
    """Report 6: the n driver ZIP codes with the most persons testing positive."""
    return top_alcohol_zips_from(KeptRows(persons=persons), result, n)


def insured_severe_no_damage_from(kept: KeptRows) -> DataFrame:
    qualifying = severe_insured_units_from(kept)
    crashes = no_damage_crashes_from(kept).select("CRASH_ID")
    return qualifying.join(crashes, "CRASH_ID", "left_semi").select("CRASH_ID")


def insured_severe_no_damage(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Report 7: crash id of every insured, severely damaged unit in a NO DAMAGE crash.

    The kept unit rows are tested once for both conditions (one scan, one
    de-duplication); the crash test is a semi-join to the crashes whose kept
    note qualifies, which are unique per crash.
    """
    return insured_severe_no_damage_from(KeptRows(units=units, damages=damages))


def speeding_match_factors_from(kept: KeptRows, n_colors: int = 10, n_states: int = 25) -> DataFrame:
    kept_persons = kept.persons()
    states = F.broadcast(
        top_states_from(kept, n_states).select("DRVR_LIC_STATE_ID", F.lit(1).alias("_top_state"))
    )
    charged = kept.charges().where(mentions("CHARGE", "SPEED")).select(*PERSON_KEY, F.lit(1).alias("_speeding"))
    # Persons are reduced to numbers, and those that add to no factor are dropped, before they are moved to their charges.
    counted = (
        kept_persons.where(F.col("UNIT_NBR").isNotNull())
        .join(states, "DRVR_LIC_STATE_ID", "left")
        .select(
            *PERSON_KEY,
            F.coalesce(F.col("_top_state"), F.lit(0)).alias("s"),
            F.when(mentions("PRSN_TYPE_ID", "DRIVER"), 1).otherwise(0).alias("_driver"),
            F.when(not_placeholder("DRVR_LIC_CLS_ID", LICENCE_CLASS_PLACEHOLDERS), 1).otherwise(0).alias("l"),
        )
        .where("s + _driver + l > 0")
    )
    flags = counted.join(charged, list(PERSON_KEY), "left").select(
        *UNIT_KEY, "s", F.when(F.col("_speeding").isNotNull(), F.col("_driver")).otherwise(0).alias("d"), "l"
    )
    per_unit = (
        flags.groupBy(*UNIT_KEY)
        .agg(
            F.sum("s").cast("bigint").alias("state_matches"),
            F.sum("d").cast("bigint").alias("speeding_matches"),
            F.sum("l").cast("bigint").alias("licensed_matches"),
        )
        .where("state_matches > 0 AND speeding_matches > 0 AND licensed_matches > 0")
    )
    colors = F.broadcast(top_colors_from(kept, n_colors).select("VEH_COLOR_ID"))
    kept_units = (
        kept.units("with_vin")
        .join(colors, "VEH_COLOR_ID", "left_semi")
        .select(*UNIT_KEY, "VEH_MAKE_ID")
    )
    return kept_units.join(per_unit, list(UNIT_KEY), "inner").select(
        *UNIT_KEY,
        "VEH_MAKE_ID",
        "state_matches",
        "speeding_matches",
        "licensed_matches",
        (F.col("state_matches") * F.col("speeding_matches") * F.col("licensed_matches")).alias("match_count"),
    )


def speeding_match_factors(units: DataFrame, persons: DataFrame, charges: DataFrame,
                           n_colors: int = 10, n_states: int = 25) -> DataFrame:
    """Per kept unit with a VIN and a top colour, the three match factors of report 8.

    Rather than joining units to persons, speeding drivers and licensed persons
    row by row (which multiplies rows), each factor is counted per unit key
    from the kept persons in one pass, and units join those counts 1:1.  The
    top-colour and top-state lists have at most 10 and 25 rows and are
    broadcast.
    """
    return speeding_match_factors_from(KeptRows(persons=persons, units=units, charges=charges), n_colors, n_states)


def top_speeding_makes_from(kept: KeptRows, n: int = 5) -> DataFrame:
    per_make = (
        speeding_match_factors_from(kept)
        .groupBy("VEH_MAKE_ID")
        .agg(F.sum("match_count").cast("bigint").alias("match_count"))
    )
    return top_k(per_make, "match_count", "VEH_MAKE_ID", n)


def top_speeding_makes(units: DataFrame, persons: DataFrame, charges: DataFrame, n: int = 5) -> DataFrame:
    """Report 8: top makes by speeding-driver, licence, colour and state matches."""
    return top_speeding_makes_from(KeptRows(persons=persons, units=units, charges=charges), n)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names)

_KEPT_PERSONS_KNOWN_STATE = q.dedup('persons', where="DRVR_LIC_STATE_ID NOT IN ('NA', 'Unknown', 'Other')")

_KEPT_PERSONS_STATE_NOT_NA = q.dedup('persons', where="DRVR_LIC_STATE_ID <> 'NA'")

_KEPT_UNITS_KNOWN_MAKE = q.dedup('units', where="VEH_MAKE_ID <> 'NA'")

_KEPT_UNITS_KNOWN_BODY_STYLE = q.dedup('units', where="VEH_BODY_STYL_ID NOT IN ('NA', 'NOT REPORTED', 'UNKNOWN')")

DEDUP_PERSONS_SQL = f"SELECT * FROM {q.dedup('persons')}"

DEDUP_UNITS_SQL = f"SELECT * FROM {q.dedup('units')}"

CHARGE_PER_PERSON_SQL = f"SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE FROM {q.dedup('charges')}"

NOTE_PER_CRASH_SQL = f"SELECT CRASH_ID, DAMAGED_PROPERTY FROM {q.dedup('damages')}"

PERSON_PER_UNIT_SQL = f"SELECT * FROM {q.dedup('persons', keys=UNIT_KEY)}"

NO_DAMAGE_CRASHES_SQL = (
    f"SELECT CRASH_ID, DAMAGED_PROPERTY FROM {q.dedup('damages')} "
    "WHERE contains(DAMAGED_PROPERTY, 'NO DAMAGE')"
)

SEVERELY_DAMAGED_UNITS_SQL = (
    f"SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID FROM {q.dedup('units')} "
    "WHERE VEH_DMAG_SCL_1_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST') "
    "OR VEH_DMAG_SCL_2_ID IN ('DAMAGED 5', 'DAMAGED 6', 'DAMAGED 7 HIGHEST')"
)

INSURED_UNITS_SQL = f"SELECT CRASH_ID, UNIT_NBR FROM {q.dedup('units')} WHERE contains(FIN_RESP_TYPE_ID, 'INSURANCE')"

SEVERE_INSURED_UNITS_SQL = f"SELECT * FROM ({SEVERELY_DAMAGED_UNITS_SQL.replace('VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID FROM', 'FROM', 1)}) INTERSECT SELECT * FROM ({INSURED_UNITS_SQL})"

SPEEDING_DRIVERS_SQL = (
    f"SELECT p.CRASH_ID, p.UNIT_NBR, c.CHARGE FROM {q.dedup('persons')} p "
    f"JOIN {q.dedup('charges')} c ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR "
    "WHERE contains(p.PRSN_TYPE_ID, 'DRIVER') AND contains(c.CHARGE, 'SPEED')"
)

LICENSED_PERSONS_SQL = (
    f"SELECT CRASH_ID, UNIT_NBR, DRVR_LIC_CLS_ID FROM {q.dedup('persons')} "
    "WHERE DRVR_LIC_CLS_ID NOT IN ('NA', 'UNKNOWN', 'UNLICENSED')"
)

TOP_COLORS_SQL = (
    "SELECT * FROM (SELECT VEH_COLOR_ID, count(*) AS unit_count, "
    f"{q.top('count(*)', 'VEH_COLOR_ID')} AS rank FROM {q.dedup('units')} "
    "WHERE VEH_COLOR_ID <> 'NA' GROUP BY VEH_COLOR_ID) WHERE rank <= 10"
)

_STATE_COUNTS_SQL = (
    f"SELECT DRVR_LIC_STATE_ID, count(*) AS person_count, {q.top('count(*)', 'DRVR_LIC_STATE_ID')} AS rank "
    f"FROM {_KEPT_PERSONS_KNOWN_STATE} "
    "GROUP BY DRVR_LIC_STATE_ID"
)

TOP_STATES_SQL = f"SELECT * FROM ({_STATE_COUNTS_SQL}) WHERE rank <= 25"

STATE_PERSON_RANKING_SQL = _STATE_COUNTS_SQL

UNITS_IN_TOP_COLORS_SQL = (
    f"SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM {q.dedup('units')} "
    f"WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM ({TOP_COLORS_SQL}))"
)

MALE_FATALITY_CRASHES_SQL = (
    f"SELECT count(*) AS crash_count FROM (SELECT DISTINCT CRASH_ID FROM {q.dedup('persons')} "
    "WHERE PRSN_INJRY_SEV_ID = 'KILLED' AND PRSN_GNDR_ID = 'MALE')"
)

TWO_WHEELER_COUNT_SQL = (
    f"SELECT count(*) AS unit_count FROM {q.dedup('units')} "
    "WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')"
)

TOP_FEMALE_STATE_SQL = (
    "SELECT * FROM (SELECT DRVR_LIC_STATE_ID, count(*) AS person_count, "
    f"{q.top('count(*)', 'DRVR_LIC_STATE_ID')} AS rank "
    f"FROM {_KEPT_PERSONS_STATE_NOT_NA} "
    "WHERE PRSN_GNDR_ID = 'FEMALE' GROUP BY DRVR_LIC_STATE_ID) WHERE rank <= 1"
)

_CASUALTIES_BY_MAKE_SQL = (
    "SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injuries, CAST(sum(DEATH_CNT) AS BIGINT) AS deaths, "
    "CAST(sum(TOT_INJRY_CNT) + sum(DEATH_CNT) AS BIGINT) AS casualties "
    f"FROM {_KEPT_UNITS_KNOWN_MAKE} GROUP BY VEH_MAKE_ID"
)

CASUALTIES_BY_MAKE_SQL = (
    f"SELECT *, {q.top('casualties', 'VEH_MAKE_ID')} AS rank FROM ({_CASUALTIES_BY_MAKE_SQL})"
)

CASUALTY_MAKES_BAND_SQL = (
    f"SELECT VEH_MAKE_ID, casualties, rank FROM ({CASUALTIES_BY_MAKE_SQL}) WHERE rank BETWEEN 5 AND 15"
)

_ETHNICITY_COUNTS_SQL = (
    "SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, count(*) AS unit_count FROM ("
    "SELECT u.VEH_BODY_STYL_ID, p.PRSN_ETHNICITY_ID, row_number() OVER (PARTITION BY p.CRASH_ID, p.UNIT_NBR "
    "ORDER BY p.PRSN_NBR ASC NULLS LAST, p.PRSN_ETHNICITY_ID ASC NULLS LAST) AS pick FROM persons p "
    f"JOIN {_KEPT_UNITS_KNOWN_BODY_STYLE} u "
    "ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR WHERE p.PRSN_ETHNICITY_ID <> 'UNKNOWN') "
    "WHERE pick = 1 GROUP BY VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID"
)

ETHNICITY_COUNTS_BY_BODY_STYLE_SQL = (
    "SELECT *, CAST(row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY unit_count DESC, "
    f"PRSN_ETHNICITY_ID ASC NULLS LAST) AS INTEGER) AS position FROM ({_ETHNICITY_COUNTS_SQL})"
)

TOP_ETHNICITY_BY_BODY_STYLE_SQL = (
    "SELECT VEH_BODY_STYL_ID, PRSN_ETHNICITY_ID, unit_count "
    f"FROM ({ETHNICITY_COUNTS_BY_BODY_STYLE_SQL}) WHERE position = 1"
)

TOP_ALCOHOL_ZIPS_SQL = (
    "SELECT * FROM (SELECT DRVR_ZIP, count(*) AS person_count, "
    f"{q.top('count(*)', 'DRVR_ZIP')} AS rank FROM {q.dedup('persons', where='DRVR_ZIP IS NOT NULL')} "
    "WHERE PRSN_ALC_RSLT_ID = 'Positive' GROUP BY DRVR_ZIP) WHERE rank <= 5"
)

INSURED_SEVERE_NO_DAMAGE_SQL = (
    f"SELECT u.CRASH_ID FROM {q.dedup('units')} u "
    f"JOIN ({NO_DAMAGE_CRASHES_SQL}) d ON u.CRASH_ID = d.CRASH_ID "
    f"JOIN ({SEVERELY_DAMAGED_UNITS_SQL}) s ON u.CRASH_ID = s.CRASH_ID AND u.UNIT_NBR = s.UNIT_NBR "
    f"JOIN ({INSURED_UNITS_SQL}) i ON u.CRASH_ID = i.CRASH_ID AND u.UNIT_NBR = i.UNIT_NBR"
)

_SPEEDING_JOINED_SQL = (
    f"SELECT u.CRASH_ID, u.UNIT_NBR, u.VEH_MAKE_ID FROM {q.dedup('units', where='VIN IS NOT NULL')} u "
    f"JOIN {q.dedup('persons')} p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR "
    f"JOIN ({SPEEDING_DRIVERS_SQL}) s ON u.CRASH_ID = s.CRASH_ID AND u.UNIT_NBR = s.UNIT_NBR "
    f"JOIN ({LICENSED_PERSONS_SQL}) l ON u.CRASH_ID = l.CRASH_ID AND u.UNIT_NBR = l.UNIT_NBR "
    f"JOIN ({TOP_COLORS_SQL}) c ON u.VEH_COLOR_ID = c.VEH_COLOR_ID "
    f"JOIN ({TOP_STATES_SQL}) t ON p.DRVR_LIC_STATE_ID = t.DRVR_LIC_STATE_ID"
)

TOP_SPEEDING_MAKES_SQL = (
    "SELECT * FROM (SELECT VEH_MAKE_ID, count(*) AS match_count, "
    f"{q.top('count(*)', 'VEH_MAKE_ID')} AS rank FROM ({_SPEEDING_JOINED_SQL}) GROUP BY VEH_MAKE_ID) "
    "WHERE rank <= 5"
)

SPEEDING_MATCH_FACTORS_SQL = (
    "WITH ku AS (SELECT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM "
    f"{q.dedup('units', where='VIN IS NOT NULL')} WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM ({TOP_COLORS_SQL}))), "
    "s AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM "
    f"{q.dedup('persons')} WHERE DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM ({TOP_STATES_SQL})) GROUP BY ALL), "
    f"d AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM ({SPEEDING_DRIVERS_SQL}) GROUP BY ALL), "
    f"l AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM ({LICENSED_PERSONS_SQL}) GROUP BY ALL) "
    "SELECT ku.CRASH_ID, ku.UNIT_NBR, ku.VEH_MAKE_ID, s.n AS state_matches, d.n AS speeding_matches, "
    "l.n AS licensed_matches, s.n * d.n * l.n AS match_count FROM ku "
    "JOIN s ON ku.CRASH_ID = s.CRASH_ID AND ku.UNIT_NBR = s.UNIT_NBR "
    "JOIN d ON ku.CRASH_ID = d.CRASH_ID AND ku.UNIT_NBR = d.UNIT_NBR "
    "JOIN l ON ku.CRASH_ID = l.CRASH_ID AND ku.UNIT_NBR = l.UNIT_NBR"
)
