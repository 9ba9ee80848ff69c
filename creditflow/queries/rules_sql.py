"""DuckDB reference SQL for the queries in ``rules``."""

from creditflow.queries.inputs_sql import BUCKET_CODES, amount, build_query, total, trim

FIRST_CHILD_FIELDS = build_query(
    "SELECT op_id, COLUMNS('^info_'), COLUMNS('^gar_') FROM flat_texts"
)

_BUCKET_ROWS = ", ".join(
    f"{{bucket: {code}, origin: if(venc.v{code} IS NULL, 'inf', 'venc'), raw_text: v{code}}}"
    for code in BUCKET_CODES
)
MATURITY_BUCKET_VALUES = build_query(f"""
    SELECT *, {amount("raw_text")} AS amount
    FROM (SELECT op_id, unnest([{_BUCKET_ROWS}], recursive := true) FROM flat_texts)
    WHERE raw_text IS NOT NULL
""")

CLIENT_ID_NORMALIZE = build_query("SELECT op_id, cd_1, cpf, tpctrl FROM judged_ops")

CLIENT_EXCLUSION_MARKS = build_query("SELECT op_id, contract, excluded FROM judged_ops")

BLOCKED_OPERATION_REMOVAL = build_query(
    "SELECT op_id, dt_data, account, modalidade FROM kept_ops"
)

RENEG_ID_REWRITE = build_query(
    "SELECT op_id, renegotiated, ipoc, new_contract, agreement_month, amount FROM judged_ops"
)

RENEG_INFO_REWRITE = build_query("""
    SELECT op_id, renegotiated, source.ipoc,
        if(renegotiated, agreement_id, info_cd) AS info_cd,
        if(renegotiated, '0299', info_ident) AS info_ident,
        if(renegotiated, amount::VARCHAR, info_valor) AS info_valor,
        if(renegotiated, '2', info_qtd) AS info_qtd
    FROM judged_ops JOIN credit_ops source USING (op_id)
""")

WRITEOFF_REWRITE = build_query("""
    SELECT op_id, written_off, source_0316, info_cd, info_ident, info_tp, info_valor, info_qtd
    FROM judged_ops
""")

SPECIAL_FEATURE_RULE = build_query(
    "SELECT op_id, caracespecial, outcome FROM judged_ops"
)

ROUTE_SPLIT = build_query("SELECT op_id, dt_data, cd, account, route FROM judged_ops")

RUN_MATCH_STATISTICS = build_query("""
    SELECT dt_data, count(*) AS operations, count(*) FILTER (blocked) AS removed,
        count(*) FILTER (NOT blocked AND route = 'RUNON') AS runon,
        count(*) FILTER (NOT blocked AND route = 'RUNOFF') AS runoff,
        count(*) FILTER (NOT blocked AND renegotiated) AS renegotiated,
        count(*) FILTER (NOT blocked AND renegotiated AND ipoc IS NULL) AS null_ids,
        count(*) FILTER (NOT blocked AND written_off) AS written_off,
        count(*) FILTER (NOT blocked AND excluded) AS excluded
    FROM judged_ops GROUP BY dt_data
""")

MISSING_LOOKUPS_RUN = build_query(f"""
    SELECT dt_data,
        if(account IN (SELECT account FROM extract_records WHERE runoff), 'RUNOFF', 'RUNON') AS route,
        count(*) AS operations, 0::BIGINT AS renegotiated, 0::BIGINT AS excluded,
        count(*) FILTER ({trim("info_tp")} = '0316' AND {trim("info_qtd")} = '2') AS written_off,
        {total(amount("vlrcontbr"))} AS vlrcontbr
    FROM flat_texts o
    WHERE NOT EXISTS (
        FROM extract_records r WHERE r.blocked AND r.account = o.account AND {trim("o.modalidade")} = '1904'
    )
    GROUP BY 1, 2
""")
