"""DuckDB SQL equivalents of the queries in ``validation``."""

from creditflow.queries.inputs_sql import account, amount, build_query, total, trim


def _extract_attribute_sql(name: str) -> str:
    return f"""regexp_extract_all(line_text, ' {name}="([^"]*)"', 1)[1]"""


def _bucket_total_sql(value_pattern: str) -> str:
    values = f"""regexp_extract_all(line_text, ' v[0-9]+="({value_pattern})"', 1)"""
    return f"if(kind = '<Venc', list_sum(list_transform({values}, lambda v: {amount('v')})), NULL)"


_CONTENT_TAGS_PATTERN = "<Op|<Venc|<Gar|<Inf|<ContInstFinRes4966|<Estagio"
_ANY_VALUE_PATTERN = '[^"]*'

_VALIDATION_CTES = {
    "chosen_lines": "SELECT * FROM delivered_lines",
    "kinded_lines": rf"""
        SELECT *, regexp_replace(line_text, '^[\s\v]+', '') AS content,
            regexp_extract(content, '^({_CONTENT_TAGS_PATTERN}|</Op>|<Cli|</Cli>|<Doc3040)') AS kind,
            list_position(['<Venc', '<Gar', '<Inf', '<ContInstFinRes4966'], kind) AS child_rank,
            coalesce(kind = '<Inf' AND {_extract_attribute_sql("Tp")} LIKE '03%', false) AS exits,
            {account(_extract_attribute_sql("Contrt"))} AS account
        FROM chosen_lines""",
    "placed_lines": """
        SELECT *, row_number() OVER document AS line_no,
            max(line_id) FILTER (kind = '<Op') OVER document AS op_line_id,
            max(line_id) FILTER (kind = '<Cli') OVER document AS cli_line_id
        FROM kinded_lines WINDOW document AS (PARTITION BY doc_name ORDER BY line_id)""",
    "client_lines": f"""
        SELECT line_id AS cli_line_id, {_extract_attribute_sql("Cd")} AS cd FROM kinded_lines WHERE kind = '<Cli'""",
    "operation_lines": f"""
        SELECT op_line_id, producer, route, dt_data, cd, {_extract_attribute_sql("Contrt")} AS contrt,
            {_extract_attribute_sql("Mod")} AS modalidade, {trim("line_text")} AS start_text
        FROM placed_lines LEFT JOIN client_lines USING (cli_line_id) WHERE kind = '<Op'""",
    "check_id_prefix": f"""
        SELECT line_id, doc_name, header_id, {_extract_attribute_sql("IPOC")} AS ipoc
        FROM kinded_lines JOIN (
            SELECT doc_name, min(line_id) AS header_line, arg_min({_extract_attribute_sql("CNPJ")}, line_id) AS header_id
            FROM kinded_lines WHERE kind = '<Doc3040' AND {_extract_attribute_sql("CNPJ")} IS NOT NULL GROUP BY doc_name
        ) USING (doc_name)
        WHERE kind = '<Op' AND line_id > header_line AND length(ipoc) >= 8 AND left(ipoc, 8) <> header_id""",
    "check_child_order": """
        SELECT line_id, doc_name, op_line_id, child_rank,
            max(child_rank) OVER (PARTITION BY doc_name, op_line_id ORDER BY line_id) AS highest_rank
        FROM placed_lines QUALIFY child_rank < highest_rank""",
    "check_missing_stage": f"""
        SELECT line_id, doc_name, op_line_id, contrt
        FROM placed_lines LEFT JOIN operation_lines USING (op_line_id)
        WINDOW operation AS (PARTITION BY doc_name, op_line_id ORDER BY line_id)
        QUALIFY kind = '</Op>'
            AND bool_or(kind = '<ContInstFinRes4966' AND {_extract_attribute_sql("EstInstFin")} IS NOT NULL) OVER operation
            AND NOT bool_or(
                exits OR kind = '<Estagio' AND {_extract_attribute_sql("Motivo")} IS NOT NULL
                    AND {_extract_attribute_sql("DtAlocacao")} IS NOT NULL
            ) OVER operation""",
    "check_small_clients": f"""
        SELECT line_id, doc_name, cli_line_id, cd,
            coalesce(sum({_bucket_total_sql("[0-9.-]+")}) OVER client, 0)::DECIMAL(28, 2) AS total
        FROM placed_lines LEFT JOIN client_lines USING (cli_line_id)
        WINDOW client AS (PARTITION BY doc_name, cli_line_id ORDER BY line_id)
        QUALIFY kind = '</Cli>' AND total < 200 AND NOT bool_or(exits) OVER client""",
    "check_route_consistency": """
        SELECT line_id, doc_name, route, account FROM kinded_lines
        WHERE kind = '<Op' AND account IS NOT NULL AND EXISTS (FROM extract_records WHERE runoff)
            AND route = if(account IN (SELECT account FROM extract_records WHERE runoff), 'RUNON', 'RUNOFF')""",
    "check_blocked_survivors": f"""
        SELECT line_id, doc_name, account FROM kinded_lines
        WHERE kind = '<Op' AND {_extract_attribute_sql("Mod")} = '1904'
            AND account IN (SELECT account FROM extract_records WHERE blocked)""",
}
_VALIDATION_CTES["findings"] = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, doc_name, line_id FROM {name}"
    for name in _VALIDATION_CTES
    if name.startswith("check_")
)
_COMPARISON_CTES = {
    **_VALIDATION_CTES,
    "chosen_lines": "SELECT * FROM delivered_lines WHERE producer IN ('legacy', 'new')",
}

CHECK_ID_PREFIX = build_query("SELECT * FROM check_id_prefix", **_VALIDATION_CTES)
CHECK_CHILD_ORDER = build_query("SELECT * FROM check_child_order", **_VALIDATION_CTES)
CHECK_MISSING_STAGE = build_query(
    "SELECT * FROM check_missing_stage", **_VALIDATION_CTES
)
CHECK_SMALL_CLIENTS = build_query(
    "SELECT * FROM check_small_clients", **_VALIDATION_CTES
)
CHECK_ROUTE_CONSISTENCY = build_query(
    "SELECT * FROM check_route_consistency", **_VALIDATION_CTES
)
CHECK_BLOCKED_SURVIVORS = build_query(
    "SELECT * FROM check_blocked_survivors", **_VALIDATION_CTES
)

CHECK_DOCUMENT_STRUCTURE = build_query(
    f"""
    SELECT doc_name, last(content ORDER BY line_id) FILTER (content <> '') AS last_line,
        coalesce(contains(last_line, '</Doc3040>'), false) AS closed,
        count(*) FILTER (kind = '<Cli') AS clients,
        clients - count(*) FILTER (kind = '</Cli>') AS unclosed_clients,
        try_cast(regexp_extract(
            first({_extract_attribute_sql("TotalCli")} ORDER BY line_id) FILTER (kind = '<Doc3040'), '^[0-9]{{1,18}}$'
        ) AS BIGINT) AS declared_clients,
        coalesce(declared_clients = clients, false) AS count_matches
    FROM kinded_lines GROUP BY doc_name""",
    **_VALIDATION_CTES,
)

VIOLATION_EXAMPLES = build_query(
    """
    SELECT doc_name, check_name, (row_number() OVER (rule ORDER BY line_id))::INTEGER AS example_no,
        line_id, line_no, count(*) OVER rule AS violations
    FROM findings JOIN placed_lines USING (doc_name, line_id)
    WINDOW rule AS (PARTITION BY doc_name, check_name) QUALIFY example_no <= 5""",
    **_VALIDATION_CTES,
)

DELIVERY_VALIDATION_RUN = build_query(
    """
    SELECT doc_name, count(content) AS line_count, count(*) FILTER (kind = '<Cli') AS clients,
        count(*) FILTER (kind = '<Op') AS operations,
        coalesce(contains(last(content ORDER BY line_id) FILTER (content <> ''), '</Doc3040>'), false) AS closed,
        count(*) FILTER (check_name = 'check_id_prefix') AS id_prefix,
        count(*) FILTER (check_name = 'check_child_order') AS child_order,
        count(*) FILTER (check_name = 'check_missing_stage') AS missing_stage,
        count(*) FILTER (check_name = 'check_small_clients') AS small_clients,
        count(*) FILTER (check_name = 'check_route_consistency') AS wrong_route,
        count(*) FILTER (check_name = 'check_blocked_survivors') AS blocked_survivors,
        closed AND id_prefix + child_order + wrong_route + blocked_survivors = 0 AS passed
    FROM (FROM kinded_lines UNION ALL BY NAME FROM findings) GROUP BY doc_name""",
    **_VALIDATION_CTES,
)

LEGACY_RECONCILIATION_RUN = build_query(
    f"""
    SELECT dt_data, modalidade,
        count(*) FILTER (producer = 'legacy') AS legacy_ops, count(*) FILTER (producer = 'new') AS new_ops,
        count(*) FILTER (producer = 'legacy' AND route = 'RUNOFF') AS legacy_runoff,
        count(*) FILTER (producer = 'new' AND route = 'RUNOFF') AS new_runoff,
        {total("balance", "producer = 'legacy'")} AS legacy_balance,
        {total("balance", "producer = 'new'")} AS new_balance,
        legacy_ops = new_ops AND legacy_runoff = new_runoff AND legacy_balance = new_balance AS agrees
    FROM operation_lines JOIN (
        SELECT op_line_id, sum({_bucket_total_sql(_ANY_VALUE_PATTERN)}) AS balance FROM placed_lines GROUP BY 1
    ) USING (op_line_id)
    GROUP BY 1, 2""",
    **_COMPARISON_CTES,
)

LEGACY_OPERATION_DIFF = build_query(
    f"""
    SELECT dt_data, cd, contrt, modalidade,
        sum(if(kind = '<Op', legacy, 0))::BIGINT AS legacy_ops, sum(if(kind = '<Op', new, 0))::BIGINT AS new_ops,
        sum(greatest(legacy - new, 0))::BIGINT AS only_legacy, sum(greatest(new - legacy, 0))::BIGINT AS only_new
    FROM (
        SELECT o.dt_data, cd, {trim("contrt")} AS contrt, modalidade, kind, {trim("line_text")} AS text,
            count(*) FILTER (o.producer = 'legacy') AS legacy, count(*) FILTER (o.producer = 'new') AS new
        FROM placed_lines JOIN operation_lines o USING (op_line_id)
        WHERE regexp_full_match(kind, '{_CONTENT_TAGS_PATTERN}') GROUP BY ALL
    ) GROUP BY ALL HAVING only_legacy + only_new > 0""",
    **_COMPARISON_CTES,
)

LEGACY_REVIEW_SAMPLE = build_query(
    f"""
    SELECT dt_data, modalidade, contrt, count(*) OVER modality AS candidates, legacy_line, new_line
    FROM (
        SELECT dt_data, modalidade, {trim("contrt")} AS contrt,
            arg_min(start_text, op_line_id) FILTER (producer = 'legacy') AS legacy_line,
            arg_min(start_text, op_line_id) FILTER (producer = 'new') AS new_line
        FROM operation_lines WHERE modalidade IS NOT NULL AND contrt IS NOT NULL
        GROUP BY ALL HAVING count(DISTINCT producer) = 2
    )
    WINDOW modality AS (PARTITION BY dt_data, modalidade)
    QUALIFY row_number() OVER (modality ORDER BY sha256(contrt)) <= 20""",
    **_COMPARISON_CTES,
)

EXTRACT_MATCH_CHECK = build_query(
    """
    SELECT *, CASE
        WHEN runoff_accounts = 0 THEN 'no_runoff_accounts'
        WHEN blocked_accounts = 0 THEN 'no_blocked_accounts'
        WHEN operations > 0 AND (known_operations = 0 OR route = 'RUNOFF' AND runoff_matches = 0) THEN 'no_match'
        ELSE 'ok' END AS status
    FROM (
        SELECT doc_name, route, (SELECT count(*) FROM account_lines) AS extract_lines,
            (SELECT count(*) FROM account_lines a WHERE length(a.line_text) < 175 OR a.line_text[:3] IN ('000', '999'))
                AS skipped_lines,
            (SELECT count(DISTINCT r.account) FROM extract_records r WHERE runoff) AS runoff_accounts,
            (SELECT count(DISTINCT r.account) FROM extract_records r WHERE blocked) AS blocked_accounts,
            count(*) FILTER (kind = '<Op') AS operations,
            count(*) FILTER (kind = '<Op' AND account IN (SELECT account FROM extract_records)) AS known_operations,
            count(*) FILTER (kind = '<Op' AND account IN (SELECT account FROM extract_records WHERE runoff))
                AS runoff_matches
        FROM kinded_lines GROUP BY 1, 2
    )""",
    **_VALIDATION_CTES,
)
