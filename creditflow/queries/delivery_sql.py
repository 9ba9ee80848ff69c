"""DuckDB reference queries for ``delivery``.

DuckDB cannot parse XML, so queries ending in ``_FROM_PARSED`` read two tables that the tests populate
using a separate parser: ``parsed_headers`` and ``parsed_operations``. The latter uses the staging schema.
"""

from creditflow.queries.inputs_sql import (
    CLIENT_ATTRIBUTES,
    CLIENT_COLUMNS,
    COLLATERAL_ATTRIBUTES,
    INFO_ATTRIBUTES,
    AMOUNT_COLUMNS,
    amount,
    filled,
    build_query,
    total,
    trim,
)

_OPERATION_ATTRIBUTES = (
    "IPOC Contrt Mod Cosif OrigemRec Indx PercIndx VarCamb CEP TaxEft DtContr VlrContr NatuOp DtVencOp "
    "ClassOp ProvConsttd DtaProxParcela VlrProxParcela QtdParcelas DiaAtraso DetCli CaracEspecial"
)
_ACCOUNTING_ATTRIBUTES = "ClasAtFin EstInstFin VlrContBr TJE CartProvMin RendMes"
_HEADER_ATTRIBUTES = "DtBase CNPJ Remessa Parte TpArq TotalCli NomeResp EmailResp TelResp MetodApPE MetodDifTJE"


def _attributes(names: str, prefix: str = "") -> str:
    def render_attribute(name: str) -> str:
        column = escaped = prefix + ("modalidade" if name == "Mod" else name.lower())
        for character, entity in (
            ("&", "amp"),
            ("<", "lt"),
            (">", "gt"),
            ('"', "quot"),
            ("''", "apos"),
        ):
            escaped = f"replace({escaped}, '{character}', '&{entity};')"
        return f"""if({filled(column)}, ' {name}="' || {escaped} || '"', '')"""

    return f"concat({', '.join(map(render_attribute, names.split()))})"


def _render_xml_sql(table: str) -> str:
    return f"""
        SELECT *, '<Cli' || {_attributes(CLIENT_ATTRIBUTES)} || '>' AS cli_tag,
            concat('<Op', {_attributes(_OPERATION_ATTRIBUTES)}, '>', nullif(children, '') || E'\\n ', '</Op>') AS op_xml
        FROM (
            SELECT *,
                E'\\n   <Estagio' || nullif({_attributes("Motivo DtAlocacao", "cont.estagio[1].")}, '')
                    || E'/>\\n  ' AS stage_text,
                concat(
                    E'\\n  <Venc' || nullif({_attributes(" ".join(AMOUNT_COLUMNS[2:]))}, '') || '/>',
                    E'\\n  <Gar' || nullif({_attributes(COLLATERAL_ATTRIBUTES, "gar_")}, '') || '/>',
                    E'\\n  <Inf' || nullif({_attributes(INFO_ATTRIBUTES, "info_")}, '') || '/>',
                    E'\\n  <ContInstFinRes4966'
                        || nullif(concat({_attributes(_ACCOUNTING_ATTRIBUTES, "cont.")}, '>', stage_text), '>')
                        || '</ContInstFinRes4966>'
                ) AS children
            FROM {table}
        )"""


_XML_READY_OPS = f"""
    SELECT * REPLACE (
        if(route = 'RUNON' AND {filled("ipoc")}, '09516419' || ipoc[9:], ipoc) AS ipoc,
        if(route = 'RUNON', '05317020', cep) AS cep
    ) FROM kept_ops"""

_MODALITY_SUMS = f"""
    SELECT dt_data, dataset, modalidade, {", ".join(f"{total(amount(name))} AS {name}" for name in AMOUNT_COLUMNS)}
    FROM (SELECT *, unnest(['FIS', route]) AS dataset FROM kept_ops) GROUP BY 1, 2, 3"""

MODALITY_REPORT_WRITE = build_query(_MODALITY_SUMS)

BRANCH_DATASETS_WRITE = build_query(
    f"""
    SELECT dataset, dt_data, count(*) AS row_count, sum(gross)::DECIMAL(28, 2) AS vlrcontbr,
        sum(own)::BIGINT AS own_ids
    FROM (
        SELECT unnest(['data_set', lower(route)]) AS dataset, dt_data, {amount("vlrcontbr")} AS gross,
            NULL::INTEGER AS own FROM kept_ops
        UNION ALL SELECT 'xml_ready_' || lower(route), dt_data, {amount("vlrcontbr")},
            if(ipoc LIKE '09516419%', 1, 0) FROM ready_ops
        UNION ALL SELECT 'audit', dt_data, NULL, NULL FROM kept_ops WHERE renegotiated
        UNION ALL SELECT 'modality_sums', dt_data, vlrcontbr, NULL FROM ({_MODALITY_SUMS})
    ) GROUP BY 1, 2""",
    ready_ops=_XML_READY_OPS,
)

_AUDIT_ENTRY = "string_split(concat(cd, ';', info_cd), chr(10))"

RENEG_AUDIT_WRITE = build_query(f"""
    SELECT DISTINCT dt_data, true AS is_header, 'Cd;CD_2_alterado' AS line_text FROM kept_ops
    UNION ALL SELECT dt_data, false, unnest({_AUDIT_ENTRY}) FROM kept_ops WHERE renegotiated
""")

OPERATION_XML_FRAGMENTS = build_query(
    f"SELECT op_id, op_xml FROM ({_render_xml_sql('flat_texts')})"
)

CLIENT_BLOCK_NESTING = build_query(
    f"""
    SELECT op_id, dt_data, cli_tag, row_number() OVER (block ORDER BY op_pos NULLS FIRST, op_xml, op_id) AS seq,
        count(*) OVER block AS block_size
    FROM ({_render_xml_sql("padded_ops")}) WINDOW block AS (PARTITION BY dt_data, {CLIENT_COLUMNS})""",
    padded_ops=f"SELECT * REPLACE (right('0' || {trim('tpctrl')}, 2) AS tpctrl) FROM flat_texts",
)

_SOURCE_CTES = {
    "staged_ops": "SELECT o.*, file_name, dt_data FROM parsed_operations o JOIN parsed_headers USING (file_id)",
    "ready_ops": _XML_READY_OPS,
    "written_ops": f"""
        SELECT *, row_number() OVER (
            PARTITION BY dt_data, route, {CLIENT_COLUMNS} ORDER BY op_pos NULLS FIRST, op_xml
        ) AS seq
        FROM ({_render_xml_sql("ready_ops")})""",
    "document_figures": f"""
        SELECT dt_data, route, count(*) FILTER (seq = 1) AS clients, count(seq) AS operations,
            coalesce(sum(length(op_xml)), 0)::BIGINT AS op_chars,
            coalesce(sum(len({_AUDIT_ENTRY})) FILTER (renegotiated), 0) AS audited,
            {total(amount("vlrcontr"))} AS vlrcontr, {total(amount("vlrcontbr"))} AS vlrcontbr,
            {total("balance")} AS balance
        FROM (SELECT DISTINCT dt_data, unnest(['RUNON', 'RUNOFF']) AS route FROM kept_ops)
            LEFT JOIN written_ops USING (dt_data, route)
        GROUP BY 1, 2""",
}

REGISTER_NORMALIZE_FROM_PARSED = build_query(
    f"""
    SELECT dt_data, file_name, op_pos, cd, tp, cd_1, cpf, tpctrl, contrt, modalidade, ipoc, info_cd, info_ident,
        info_tp, info_valor, info_qtd, caracespecial, excluded, renegotiated, route,
        {amount("vlrcontr")} AS vlrcontr, {amount("vlrcontbr")} AS vlrcontbr, balance
    FROM kept_ops""",
    **_SOURCE_CTES,
)

REGISTER_DELIVERY_RUN_FROM_PARSED = build_query(
    """
    SELECT dt_data, route, clients AS total_cli, operations,
        (sum(audited) OVER (PARTITION BY dt_data))::BIGINT AS audit_lines, vlrcontr, vlrcontbr
    FROM document_figures""",
    **_SOURCE_CTES,
)

DELIVERY_RESUME_FROM_PARSED = build_query(
    "SELECT dt_data, route, clients, operations, op_chars, true AS closed FROM document_figures",
    **_SOURCE_CTES,
)

DELIVERY_RETENTION_RUN_FROM_PARSED = build_query(
    f"""
    SELECT run_no, output_name, run_no <> dropped_in AS available, if(available, stored, NULL)::BIGINT AS row_count
    FROM (VALUES (1), (2), (3)) runs (run_no), (
        SELECT unnest(['normalized', 'data_set']) AS output_name, 2 AS dropped_in, count(*) AS stored FROM kept_ops
        UNION ALL SELECT unnest(['runon', 'xml_ready_runon']), 2, count(*) FROM kept_ops WHERE route = 'RUNON'
        UNION ALL SELECT unnest(['runoff', 'xml_ready_runoff']), 2, count(*) FROM kept_ops WHERE route = 'RUNOFF'
        UNION ALL SELECT 'audit', 3, count(*) FROM kept_ops WHERE renegotiated
        UNION ALL SELECT 'modality_sums', 3, count(*) FROM ({_MODALITY_SUMS})
        UNION ALL SELECT 'documents', 0, count(*) FROM kept_ops
        UNION ALL SELECT 'audit_files', 0, coalesce(sum(len({_AUDIT_ENTRY})), 0) FROM kept_ops WHERE renegotiated
    )""",
    **_SOURCE_CTES,
)

# XML parsers normalize tabs and line breaks in attribute values to spaces when the output is read back.
DELIVERY_CONTROL_TOTALS_FROM_PARSED = build_query(
    rf"""
    SELECT dt_data, nullif({trim("modalidade")}, '') AS modalidade,
        count(*) FILTER (side = 'source') AS source_ops,
        source_ops - count(*) FILTER (side = 'kept') AS removed_ops,
        count(*) FILTER (side = 'read') AS delivered_ops,
        {total("balance", "side = 'source'")} AS source_balance,
        source_balance - {total("balance", "side = 'kept'")} AS removed_balance,
        {total("balance", "side = 'read'")} AS delivered_balance,
        {total("balance", "side = 'kept'")} AS report_balance,
        {total(amount("gross"), "side = 'read'")} AS delivered_gross,
        {total(amount("gross"), "side = 'kept'")} AS report_gross,
        source_ops = removed_ops + delivered_ops AND report_balance = delivered_balance AS agrees
    FROM (
        SELECT 'source' AS side, dt_data, modalidade, balance, NULL AS gross FROM flat_ops
        UNION ALL SELECT 'kept', dt_data, modalidade, balance, vlrcontbr FROM kept_ops
        UNION ALL SELECT 'read', dt_data, regexp_replace(modalidade, '\r\n|[\t\r\n]', ' ', 'g'), balance,
            cont.vlrcontbr FROM kept_ops
    ) GROUP BY 1, 2""",
    **_SOURCE_CTES,
)

RUNON_DOCUMENT_WRITE_FROM_PARSED = build_query(
    "SELECT dt_data, cli_tag, seq, op_xml FROM written_ops WHERE route = 'RUNON'",
    **_SOURCE_CTES,
)

RUNOFF_DOCUMENT_WRITE_FROM_PARSED = build_query(
    "SELECT dt_data, cli_tag, seq, op_xml FROM written_ops WHERE route = 'RUNOFF'",
    **_SOURCE_CTES,
)

DOCUMENT_HEADERS_FROM_PARSED = build_query(
    f"""
    SELECT dt_data, route, clients AS total_cli, '<Doc3040' || {_attributes(_HEADER_ATTRIBUTES)} || '>' AS root_tag
    FROM (
        SELECT * REPLACE (clients::VARCHAR AS totalcli, if(route = 'RUNON', '09516419', cnpj) AS cnpj)
        FROM document_figures JOIN parsed_headers USING (dt_data)
        QUALIFY row_number() OVER (PARTITION BY dt_data, route ORDER BY file_name, file_id) = 1
    )""",
    **_SOURCE_CTES,
)
