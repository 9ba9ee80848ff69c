"""Business rules, implemented as projections over flat operations enriched with the lookups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, left, lit, overlay, trim, when

from creditflow.functions.codes import control_type, is_exit, is_person
from creditflow.functions.text import is_blank, is_true, zero_pad_keep_last
from creditflow.layout import RUNON
from creditflow.operators.renegotiations import NEW_CONTRACT_LENGTH
from creditflow.settings import (
    INSTITUTION_ID_LENGTH,
    Institution,
    RenegotiationMode,
    RenegotiationPolicy,
)

CLIENT_ID_LENGTH = 14
COMPANY_ROOT_LENGTH = 8

# The regulator's codes that the rules read and write.
WRITE_OFF_TYPE = "0316"
WRITE_OFF_QUANTITY = "2"
PLAIN_EXIT_TYPE = "0301"
AGREEMENT_MODALITY = "0299"
AGREEMENT_QUANTITY = "2"
PROBLEM_ASSET = "19"
PROBLEM_ASSET_AGED_LOSS = "19;11"


def apply_rules(enriched_df: DataFrame, policy: RenegotiationPolicy) -> DataFrame:
    """Apply all rules. The special feature is rewritten first because it depends on the original ``info_tp``."""
    df = rewrite_special_feature(normalize_client_ids(enriched_df)).drop("outcome")
    return rewrite_renegotiated(rewrite_write_offs(df), policy)


def normalize_client_ids(operations: DataFrame) -> DataFrame:
    """Add ``cd_1`` (the id after replacement) and ``cpf`` (the fixed-width id); format ``tpctrl`` as two digits."""
    resolved_id = when(is_person("tp"), coalesce("replacement", "cd")).otherwise(
        col("detcli")
    )
    return operations.withColumns(
        {
            "cd_1": resolved_id,
            "cpf": zero_pad_keep_last("cd", CLIENT_ID_LENGTH),
            "tpctrl": control_type("tpctrl"),
        }
    )


def rewrite_special_feature(operations: DataFrame) -> DataFrame:
    """Override ``caracespecial`` if the oldest loss bucket is populated, else clear the problem asset code on exit."""
    original = col("caracespecial")
    is_forced = ~is_blank("v330")
    is_cleared = (original == PROBLEM_ASSET) & is_exit(col("info_tp"))
    return operations.withColumns(
        {
            "caracespecial": when(is_forced, PROBLEM_ASSET_AGED_LOSS)
            .when(is_cleared, None)
            .otherwise(original),
            "outcome": when(is_forced, "forced")
            .when(is_cleared, "cleared")
            .otherwise("kept"),
        }
    )


def rewrite_write_offs(operations: DataFrame) -> DataFrame:
    """Report write-offs without a renegotiation agreement as plain exits, and flag them as ``written_off``."""
    is_write_off = (trim("info_tp") == WRITE_OFF_TYPE) & (
        trim("info_qtd") == WRITE_OFF_QUANTITY
    )
    flagged = operations.withColumns(
        {
            "written_off": is_true(is_write_off) & ~col("renegotiated"),
            "source_0316": col("info_tp") == WRITE_OFF_TYPE,
        }
    )
    null_values = dict.fromkeys(("info_cd", "info_ident", "info_valor", "info_qtd"))
    return _replace_where(
        flagged, col("written_off"), info_tp=PLAIN_EXIT_TYPE, **null_values
    )


def rewrite_renegotiated(
    operations: DataFrame, policy: RenegotiationPolicy
) -> DataFrame:
    """Write the new agreement's id to the operation id or the information element, depending on ``policy.mode``.

    The id is null if the client's tax id or the new contract number is missing.
    """
    company_root = left("detcli", lit(COMPANY_ROOT_LENGTH))
    tax_id = trim(when(is_person("tp"), col("cd")).otherwise(company_root))
    new_id = concat(
        lit(policy.id_prefix),
        tax_id,
        zero_pad_keep_last("new_contract", NEW_CONTRACT_LENGTH),
    )
    if policy.mode == RenegotiationMode.OPERATION_ID:
        return _replace_where(operations, col("renegotiated"), ipoc=new_id)
    return _replace_where(
        operations,
        col("renegotiated"),
        info_cd=new_id,
        info_ident=AGREEMENT_MODALITY,
        info_valor=col("amount").cast("string"),
        info_qtd=AGREEMENT_QUANTITY,
    )


def transfer_runon_operations(
    operations: DataFrame, institution: Institution
) -> DataFrame:
    """Assign the receiving institution's id and postal code to run-on operations."""
    is_runon = col("route") == RUNON
    new_ipoc = overlay("ipoc", lit(institution.id), 1, INSTITUTION_ID_LENGTH)
    updated = _replace_where(operations, is_runon, cep=institution.postal_code)
    return _replace_where(updated, is_runon & ~is_blank("ipoc"), ipoc=new_ipoc)


def _replace_where(
    df: DataFrame, condition: Column, **values: Column | str | None
) -> DataFrame:
    return df.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )
