"""DuckDB SQL expressions and CTEs shared by the reference queries.

The SQL deliberately favors simplicity, using whole-partition windows and correlated subqueries.
Business constants are duplicated rather than imported so that the queries remain an independent
check on the Spark implementation.
"""

from __future__ import annotations

import re

BUCKET_CODES = (
    "20 40 60 80 110 120 130 140 150 160 165 170 175 180 190 199 "
    "205 210 220 230 240 245 250 255 260 270 280 290 310 320 330"
).split()
AMOUNT_COLUMNS = ["vlrcontr", "vlrcontbr", *(f"v{code}" for code in BUCKET_CODES)]
INFO_ATTRIBUTES = "Cd Ident Tp Valor Perc Qtd"
COLLATERAL_ATTRIBUTES = "Tp Ident PercGar VlrOrig VlrData DtReav"
CLIENT_ATTRIBUTES = (
    "Cd Tp Autorzc PorteCli IniRelactCli FatAnual ClassCli TpCtrl CongEcon"
)
CLIENT_COLUMNS = ", ".join(CLIENT_ATTRIBUTES.lower().split())


def trim(expr: str) -> str:
    return f"trim({expr}, ' ')"


def filled(expr: str) -> str:
    return f"coalesce({trim(expr)} <> '', false)"


def contract(expr: str) -> str:
    return f"left({trim(expr)}, 19)"


def account(expr: str) -> str:
    return (
        f"left(translate({trim(expr)}, chr(0) || chr(9) || chr(10) || chr(13), ''), 19)"
    )


def number(expr: str, sql_type: str) -> str:
    pattern = r"^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$"
    return f"try_cast(regexp_extract({expr}, '{pattern}', 1) AS {sql_type})"


def readable(expr: str) -> str:
    return number(f"replace({expr}, ',', '.')", "DECIMAL(18, 2)")


def amount(expr: str) -> str:
    return f"coalesce({readable(expr)}, 0)"


def total(expr: str, condition: str = "true") -> str:
    return f"coalesce(sum({expr}) FILTER ({condition}), 0)::DECIMAL(28, 2)"


def parse_dump_date_sql(expr: str) -> str:
    value = trim(expr)
    return rf"""CASE
        WHEN regexp_matches({value}, '^\d{{4}}-\d\d-\d\d') THEN try_strptime(left({value}, 10), '%Y-%m-%d')
        WHEN regexp_matches({value}, '^\d\d/\d\d/\d{{4}}') THEN try_strptime(left({value}, 10), '%d/%m/%Y')
        WHEN regexp_full_match({value}, '\d{{4}}-\d\d?-\d\d?') THEN try_strptime({value}, '%Y-%m-%d')
        WHEN regexp_full_match({value}, '\d\d-[A-Za-z]{{3}}-\d{{4}}') THEN try_strptime({value}, '%d-%b-%Y')
        WHEN regexp_full_match({value}, '\d\d-[A-Za-z]{{3}}-\d\d')
            THEN try_strptime(left({value}, 7) || '20' || right({value}, 2), '%d-%b-%Y')
    END::DATE"""


def _first_non_null_sql(array: str, prefix: str, field_names: str) -> str:
    return ", ".join(
        f"list_filter({array}, lambda e: e.{name} IS NOT NULL)[1].{name} AS {prefix}_{name}"
        for name in field_names.lower().split()
    )


_BUCKET_VALUES = ", ".join(
    f"coalesce(venc.v{code}, list_filter(inf, lambda e: {trim('e.cd')} = '{code}')[1].valor) AS v{code}"
    for code in BUCKET_CODES
)
_BUCKET_LIST = f"[{', '.join(AMOUNT_COLUMNS[2:])}]"
_STATUSES = "('B', 'H', 'I', 'J', 'L', 'M', 'Q', 'S', 'U', 'X', 'Y')"

# CTEs in dependency order: each must come after the CTEs it references.
_SHARED_CTES = {
    "staged_ops": "SELECT * FROM credit_ops",
    "flat_texts": f"""
        SELECT * REPLACE (coalesce(vlrcontbr, cont.vlrcontbr) AS vlrcontbr),
            {account("contrt")} AS account, {contract("contrt")} AS contract, {_BUCKET_VALUES},
            {_first_non_null_sql("inf", "info", INFO_ATTRIBUTES)}, {_first_non_null_sql("gar", "gar", COLLATERAL_ATTRIBUTES)}
        FROM staged_ops""",
    "flat_ops": f"""
        SELECT *, list_sum(list_transform({_BUCKET_LIST}, lambda v: {amount("v")}))::DECIMAL(28, 2) AS balance
        FROM flat_texts""",
    "extract_fields": f"""
        SELECT line_id, file_name, left(line_text, 3) AS org, {account("line_text[7:25]")} AS account,
            upper({trim("line_text[83]")}) AS status_1, upper({trim("line_text[84]")}) AS status_2,
            coalesce(try_cast(regexp_extract(line_text[171:175], '-?[0-9]+') AS INTEGER), 0) AS days_late,
            line_text[592] IN ('S', 's') AS runoff
        FROM account_lines WHERE length(line_text) >= 175""",
    "extract_records": f"""
        SELECT *, status_1 IN {_STATUSES} OR status_2 IN {_STATUSES} OR days_late > 5 AS blocked
        FROM extract_fields WHERE org NOT IN ('000', '999') AND account <> ''""",
    "listed_flags": f"""
        SELECT lpad({trim("conta")}, 19, '0') AS account,
            flag IS NULL OR coalesce(trunc({number("flag", "DOUBLE")}) = 1 AND flag NOT ILIKE '%e%', false)
                AS runoff
        FROM runoff_list WHERE conta IS NOT NULL""",
    "runoff_set": """
        SELECT account, bool_or(origin = 'extract') AS in_extract, bool_or(origin = 'list') AS in_list
        FROM (
            SELECT account, 'extract' AS origin FROM extract_records WHERE runoff
            UNION ALL SELECT account, 'list' FROM listed_flags WHERE runoff
        ) GROUP BY ALL""",
    "blocked_set": f"""
        SELECT account, modalidade,
            bool_or(origin = 'extract') AS in_extract, bool_or(origin = 'list') AS in_list
        FROM (
            SELECT account, '1904' AS modalidade, 'extract' AS origin FROM extract_records WHERE blocked
            UNION ALL SELECT {account("num_cta_catao")}, coalesce({trim("modalidade")}, '1904'), 'list'
            FROM blocked_list WHERE num_cta_catao IS NOT NULL
        ) GROUP BY ALL""",
    "dump_rows": f"""
        SELECT *, {contract("num_oper")} AS contract, lpad({trim("num_contr")}, 15, '0') AS new_contract,
            {parse_dump_date_sql("hor_atulz")} AS updated,
            coalesce(
                {number("ind_reneg", "DOUBLE")} > 1 AND {number("num_orgnz", "DOUBLE")} = 212
                    AND updated > DATE '2026-04-11',
                false
            ) AS active
        FROM reneg_dump""",
    "active_agreements": f"""
        SELECT contract, ind_docto AS client_cd, updated,
            strftime({parse_dump_date_sql("dat_procm")}, '%m') AS agreement_month, new_contract,
            coalesce({number("val_tot_reneg", "DECIMAL(18, 2)")}, 0) AS amount
        FROM dump_rows WHERE active AND contract IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY contract ORDER BY updated DESC, num_contr, val_tot_reneg, ind_docto, dat_procm
        ) = 1""",
    "matched_ops": f"""
        SELECT o.*, a.new_contract, a.agreement_month, a.amount, a.contract IS NOT NULL AS renegotiated,
            EXISTS (
                FROM blocked_set b WHERE b.account = o.account AND b.modalidade = {trim("o.modalidade")}
            ) AS blocked,
            if(EXISTS (FROM runoff_set r WHERE r.account = o.account), 'RUNOFF', 'RUNON') AS route,
            EXISTS (
                FROM id_exclusions x
                WHERE x.cd = o.cd AND (x.contrt IS NULL OR {contract("x.contrt")} = o.contract)
            ) AS excluded,
            if(
                {trim("o.tp")} = '1',
                coalesce((SELECT min(cdtratado) FROM id_substitutions s WHERE s.cd = o.cd), o.cd),
                o.detcli
            ) AS cd_1,
            right(repeat('0', 14) || {trim("o.cd")}, 14) AS cpf,
            '0951641902991' || trim(if({trim("o.tp")} = '1', o.cd, left(o.detcli, 8)), ' ')
                || right(repeat('0', 15) || {trim("a.new_contract")}, 15) AS agreement_id,
            coalesce({trim("info_tp")} = '0316' AND {trim("info_qtd")} = '2', false) AND a.contract IS NULL
                AS written_off,
            info_tp = '0316' AS source_0316,
            CASE WHEN {filled("v330")} THEN 'forced'
                WHEN caracespecial = '19' AND info_tp LIKE '03%' THEN 'cleared'
                ELSE 'kept' END AS outcome
        FROM flat_ops o LEFT JOIN active_agreements a ON a.contract = o.contract""",
    "judged_ops": f"""
        SELECT * REPLACE (
            if(renegotiated, agreement_id, ipoc) AS ipoc,
            right('0' || {trim("tpctrl")}, 2) AS tpctrl,
            CASE outcome WHEN 'forced' THEN '19;11' WHEN 'kept' THEN caracespecial END AS caracespecial,
            if(written_off, '0301', info_tp) AS info_tp,
            if(written_off, NULL, info_cd) AS info_cd,
            if(written_off, NULL, info_ident) AS info_ident,
            if(written_off, NULL, info_valor) AS info_valor,
            if(written_off, NULL, info_qtd) AS info_qtd
        ) FROM matched_ops""",
    "kept_ops": "SELECT * FROM judged_ops WHERE NOT blocked",
    "date_pairs": """
        SELECT dt_data AS later, lag(dt_data) OVER (ORDER BY dt_data) AS earlier
        FROM (SELECT DISTINCT dt_data FROM credit_ops) QUALIFY earlier IS NOT NULL""",
    "monthly_ops": f"""
        SELECT *, {trim("ipoc")} AS id FROM flat_ops WHERE {filled("ipoc")}
        QUALIFY row_number() OVER (PARTITION BY id, dt_data ORDER BY loaded_at DESC, op_id DESC) = 1""",
}


def build_query(select_sql: str, **extra_ctes: str) -> str:
    """Prepend the CTEs that ``select_sql`` depends on. ``extra_ctes`` extend or override the shared CTEs."""
    required_ctes, included_sql = [], select_sql
    for name, body in reversed({**_SHARED_CTES, **extra_ctes}.items()):
        if re.search(rf"\b{name.split()[0]}\b", included_sql):
            required_ctes.insert(0, f"{name} AS ({body})")
            included_sql += f"\n{body}"
    return (
        "WITH RECURSIVE " + ",\n".join(required_ctes) + f"\n{select_sql}"
        if required_ctes
        else select_sql
    )
