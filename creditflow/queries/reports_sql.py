"""DuckDB reference SQL for the queries in ``reports``."""

from creditflow.queries.inputs_sql import (
    amount,
    contract,
    filled,
    build_query,
    total,
    trim,
)

MODALITY_MONTH_CHANGE = build_query(f"""
    SELECT *, (balance - previous_balance)::DOUBLE / nullif(previous_balance, 0)::DOUBLE AS change_ratio
    FROM (
        SELECT later AS dt_data, route, modalidade,
            count(*) FILTER (o.dt_data = later) AS operations,
            count(*) FILTER (o.dt_data = earlier) AS previous_operations,
            {total("o.balance", "o.dt_data = later")} AS balance,
            {total("o.balance", "o.dt_data = earlier")} AS previous_balance
        FROM date_pairs JOIN kept_ops o ON o.dt_data IN (earlier, later) GROUP BY 1, 2, 3
    )
""")

OPERATION_TURNOVER = build_query(f"""
    SELECT later AS dt_data, id AS ipoc,
        CASE WHEN o.dt_data = later THEN 'entered'
            WHEN len(list_filter(inf, lambda e: {trim("e.tp")} LIKE '03%')) > 0 THEN 'exited'
            ELSE 'vanished' END AS movement,
        op_id, balance
    FROM date_pairs JOIN monthly_ops o ON o.dt_data IN (earlier, later)
    QUALIFY count(*) OVER (PARTITION BY later, id) = 1
""")

STAGE_MIGRATION_MATRIX = build_query(f"""
    SELECT *, operations / sum(operations) OVER (PARTITION BY dt_data, from_stage) AS share
    FROM (
        SELECT later AS dt_data,
            coalesce(nullif({trim("a.cont.estinstfin")}, ''), 'none') AS from_stage,
            coalesce(nullif({trim("b.cont.estinstfin")}, ''), 'none') AS to_stage,
            count(*) AS operations, {total(amount("b.vlrcontbr"))} AS vlrcontbr
        FROM date_pairs JOIN monthly_ops a ON a.dt_data = earlier
            JOIN monthly_ops b ON b.dt_data = later AND b.id = a.id
        GROUP BY 1, 2, 3
    )
""")

LARGEST_CLIENT_BALANCES = build_query(f"""
    SELECT dt_data, (row_number() OVER (PARTITION BY dt_data ORDER BY balance DESC, cd))::INTEGER AS place,
        cd, operations, balance,
        balance::DOUBLE / nullif(sum(balance) OVER (PARTITION BY dt_data), 0)::DOUBLE AS share
    FROM (
        SELECT dt_data, {trim("cd")} AS cd, count(*) AS operations, {total("balance")} AS balance
        FROM flat_ops WHERE {filled("cd")} GROUP BY 1, 2
    ) QUALIFY place <= 100
""")

SPLIT_CLIENT_THRESHOLD = build_query(f"""
    SELECT dt_data, cd, route, route_total,
        (sum(route_total) OVER (PARTITION BY dt_data, cd))::DECIMAL(28, 2) AS client_total,
        client_total >= 200 AS caused_by_split
    FROM (
        SELECT dt_data, cd, route, {total("balance")} AS route_total,
            count(*) FILTER (info_tp LIKE '03%') AS exits
        FROM matched_ops WHERE NOT blocked AND cd IS NOT NULL GROUP BY 1, 2, 3
    ) QUALIFY route_total < 200 AND exits = 0
""")


def _resolve_chains_sql(key_col: str, edges_sql: str) -> str:
    """Build SQL that traverses chains backward from their terminal nodes; unreached nodes lead into a cycle."""
    return build_query(
        f"""
        SELECT node AS {key_col}, final AS final_{key_col}, hops, hops IS NULL AS loops
        FROM links LEFT JOIN ending USING (node)""",
        links=edges_sql,
        ending="""
            SELECT node, successor AS final, 1 AS hops FROM links WHERE successor NOT IN (SELECT node FROM links)
            UNION ALL SELECT l.node, final, hops + 1 FROM links l JOIN ending e ON l.successor = e.node""",
    )


ID_SUBSTITUTION_CLOSURE = _resolve_chains_sql(
    "cd",
    f"""
    SELECT cd AS node, min(cdtratado) AS successor FROM id_substitutions
    WHERE {filled("cd")} AND {filled("cdtratado")} GROUP BY cd""",
)

RENEG_CHAIN_RESOLVE = _resolve_chains_sql(
    "contract",
    f"""
    SELECT ltrim(contract, '0') AS node, ltrim({contract("num_contr")}, '0') AS successor
    FROM dump_rows WHERE node <> '' AND successor <> ''
    QUALIFY row_number() OVER (PARTITION BY node ORDER BY updated DESC NULLS LAST, successor) = 1""",
)

CONNECTED_CLIENT_GROUPS = build_query(
    """
    SELECT cd, label AS group_cd, count(*) OVER (PARTITION BY label) AS group_clients
    FROM (SELECT DISTINCT cd FROM client_rows) JOIN smallest_labels ON node = 'id ' || cd""",
    client_rows=f"SELECT {trim('cd')} AS cd, gar, congecon FROM credit_ops WHERE {filled('cd')}",
    partner_links=f"""
        SELECT 'id ' || cd AS a, 'id ' || nullif({trim("unnest(gar).ident")}, '') AS b FROM client_rows
        UNION SELECT 'id ' || cd, 'group ' || nullif({trim("congecon")}, '') FROM client_rows""",
    both_ways="SELECT unnest([a, b]) AS here, unnest([b, a]) AS there FROM partner_links WHERE b IS NOT NULL",
    **{"smallest_labels (node, label) USING KEY (node)": """
        SELECT DISTINCT 'id ' || cd, cd FROM client_rows
        UNION ALL SELECT there, min(changed.label)
        FROM smallest_labels changed JOIN both_ways ON here = changed.node
            LEFT JOIN recurring.smallest_labels known ON known.node = there
        WHERE known.label IS NULL OR changed.label < known.label GROUP BY there"""},
)
