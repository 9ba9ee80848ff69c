"""DuckDB reference queries for ``audits``."""

from creditflow.queries.inputs_sql import (
    CLIENT_ATTRIBUTES,
    COLLATERAL_ATTRIBUTES,
    INFO_ATTRIBUTES,
    AMOUNT_COLUMNS,
    filled,
    readable,
    build_query,
    total,
    trim,
)

AMOUNT_PARSE_AUDIT = build_query(f"""
    SELECT dt_data, field, count(*) AS present, count(*) - count(value) AS unreadable,
        count(value) FILTER (contains(text, ',')) AS comma_decimals, {total("value")} AS total,
        min(text) FILTER (value IS NULL) AS example
    FROM (
        SELECT *, {readable("text")} AS value
        FROM (SELECT dt_data, unnest({AMOUNT_COLUMNS}) AS field, unnest([{", ".join(AMOUNT_COLUMNS)}]) AS text FROM flat_texts)
    ) WHERE {filled("text")} GROUP BY 1, 2
""")


def _child_stats_sql(kind: str, prefix: str, attributes: str) -> str:
    match_condition = " AND ".join(
        f"e.{name} IS NOT DISTINCT FROM {prefix}_{name}"
        for name in attributes.lower().split()
    )
    return f"""
        SELECT dt_data, '{kind}' AS kind, coalesce(list_count({kind}), 0) AS size,
            size > 0 AND len(list_filter({kind}, lambda e: e IS NOT NULL AND {match_condition})) = 0 AS is_mixed
        FROM flat_texts"""


FLATTEN_LOSS_REPORT = build_query(f"""
    SELECT dt_data, kind, count(*) FILTER (size > 0) AS operations, sum(size)::BIGINT AS elements,
        elements - operations AS dropped, count(*) FILTER (is_mixed) AS mixed
    FROM (
        {_child_stats_sql("inf", "info", INFO_ATTRIBUTES)}
        UNION ALL {_child_stats_sql("gar", "gar", COLLATERAL_ATTRIBUTES)}
        UNION ALL SELECT dt_data, 'estagio', coalesce(list_count(cont.estagio), 0), false FROM credit_ops
    ) GROUP BY 1, 2
""")

DUPLICATE_OPERATION_REPORT = build_query(f"""
    SELECT op_id, dt_data, contrt, modalidade, count(*) OVER same AS copies,
        row_number() OVER (same ORDER BY op_id) AS copy_no,
        copy_no > 1 AND coalesce(info_tp IN ('0310', '0399'), false) AS old_rule_drops
    FROM flat_texts WHERE {filled("contrt")}
    WINDOW same AS (PARTITION BY dt_data, contrt, modalidade) QUALIFY copies > 1
""")

OPERATION_ID_COLLISIONS = build_query(f"""
    SELECT o.dt_data, route, if(route = 'RUNON', '09516419' || o.ipoc[9:], o.ipoc) AS ipoc,
        count(DISTINCT [source.ipoc]) AS source_ids, count(*) AS operations,
        count(*) FILTER (renegotiated) AS renegotiated
    FROM kept_ops o JOIN credit_ops source USING (op_id)
    WHERE {filled("o.ipoc")} GROUP BY 1, 2, 3 HAVING source_ids > 1
""")

_CLIENT_ATTRIBUTES = CLIENT_ATTRIBUTES.lower().split()[1:]
_CONFLICTING_ATTRIBUTES = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _CLIENT_ATTRIBUTES
)
CLIENT_ATTRIBUTE_CONFLICTS = f"""
    SELECT dt_data, cd, count(DISTINCT [{", ".join(_CLIENT_ATTRIBUTES)}]) AS variants, count(*) AS operations,
        concat_ws(',', {_CONFLICTING_ATTRIBUTES}) AS differing
    FROM (SELECT * REPLACE (right('0' || {trim("tpctrl")}, 2) AS tpctrl) FROM credit_ops WHERE cd IS NOT NULL)
    GROUP BY 1, 2 HAVING variants > 1
"""

MISSING_STAGE_WORKLIST = build_query(
    """
    SELECT o.op_id, o.dt_data, d.op_id AS donor_op_id, d.motivo, d.dtalocacao
    FROM allocations o LEFT JOIN allocations d
        ON d.complete AND d.id = o.id AND d.stage = o.stage AND d.dt_data < o.dt_data
    WHERE NOT o.complete AND o.stage <> '' AND NOT coalesce(o.info_tp LIKE '03%', false)
    QUALIFY row_number() OVER (PARTITION BY o.op_id ORDER BY d.dt_data DESC, d.loaded_at DESC, d.op_id DESC) = 1
    """,
    allocations=f"""
        SELECT op_id, dt_data, loaded_at, info_tp, nullif({trim("ipoc")}, '') AS id,
            {trim("cont.estinstfin")} AS stage,
            cont.estagio[1].motivo AS motivo, cont.estagio[1].dtalocacao AS dtalocacao,
            {filled("motivo")} AND {filled("dtalocacao")} AS complete
        FROM flat_texts""",
)
