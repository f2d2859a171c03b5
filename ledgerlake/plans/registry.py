"""Registry linkage: pollution penalties, factory registrations and tax registrations.

- ``valid_penalties``          penalties that were not revoked, corrected or reissued.
- ``temporary_factories``      factories with a temporary ('T' + 7 digits) registration.
- ``penalised_temporary_factories``   penalties of firms running a temporary factory.
- ``penalised_without_factory``       tax-registered, penalised firms with no named
                                      (temporary, or any) factory.
- ``taxed_temporary_factories``       tax-registered, penalised firms that run a
                                      named temporary factory.
- ``linkage_summary``          per tax ID, how the three registries meet.
- ``repeat_offenders``         firms with several valid penalties, their fines and factories.

All joins are on the canonical tax ID (``ledgerlake.functions.ids``), computed
once per side; NULL IDs never match.  "Without a factory" is a left-anti join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ledgerlake.operators.rows import exclude_matching
from ledgerlake.session import computed_once, new_output_dir
from ledgerlake.sources.tables import Tables

# Decision texts that void a penalty: revoked, error, reissued.
VOIDING_TEXTS = ("撤銷", "錯誤", "另立裁處書")
VOIDING_PATTERN = "|".join(VOIDING_TEXTS)
DECISION_COLUMNS = ("APPEAL_OR_RESCIND", "PETITION_RESULTS")
# Administrative penalty columns left out of the factory extract.
ADMIN_COLUMNS = (
    "TRANSGRESS_LAW", "OPENINFOR", "LAWSUIT_DATE_1", "ILLEGAL_MONEY", "TRACK_ILLEGAL_MONEY",
    "COUNTY_CODE", "PETITION_AGENCY", "GIST_DEFINE", "IMPROVE_DEADLINE", "INSPECTION_CONDITION",
    "TRANSGRESS_CONTROL_ID", "IS_IMPROVE", "INSPECTION_DATETIME_S", "PAYMENTSTATE", "ISREMINDER",
    "ISADMINCOURT", "IsReduceMoney",
)
FACTORY_COLUMNS = ("factory_reg_no", "factory_name", "owner_tax_no", "factory_address", "industry",
                   "reg_status")


def valid_penalties(penalties: DataFrame, key: str | None = "DOCUMENT_NO") -> DataFrame:
    """Penalties whose decision texts contain none of the voiding words, each once.

    Repeated rows are exact copies sharing ``key``, so de-duplicating on the
    key alone is enough (and cheaper than comparing whole rows); pass
    ``key=None`` to compare whole rows.
    """
    kept = exclude_matching(penalties, DECISION_COLUMNS, VOIDING_PATTERN)
    return kept.dropDuplicates([key]) if key else kept.distinct()


# ---------------------------------------------------------------- jobs


def run_valid_penalties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Penalty decisions not revoked, corrected or reissued, each once."""
    return valid_penalties(Tables(spark, tables_dir).penalties)

