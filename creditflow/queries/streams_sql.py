"""DuckDB reference SQL for the queries in ``streams``, each computed as a single batch query."""

from creditflow.queries.inputs_sql import amount, filled, build_query, total

STREAM_BLOCK_INGEST_FROM_PARSED = build_query(
    """
    SELECT block_id, op_pos, coalesce(dt_data, 'UNKNOWN') AS dt_data, cd, contrt, modalidade, balance
    FROM flat_ops LEFT JOIN parsed_headers USING (file_id) WHERE op_pos IS NOT NULL""",
    staged_ops="SELECT * FROM parsed_operations",
)

STREAM_MODALITY_TOTALS = build_query(f"""
    SELECT dt_data, route, modalidade, count(*) AS operations, {total(amount("vlrcontr"))} AS vlrcontr,
        {total(amount("vlrcontbr"))} AS vlrcontbr, {total("balance")} AS balance
    FROM kept_ops GROUP BY 1, 2, 3
""")

STREAM_RESEND_DEDUP = """
    SELECT dt_data, cd, op_pos, ipoc, contrt, modalidade, vlrcontr
    FROM (SELECT DISTINCT * EXCLUDE (op_id, loaded_at) FROM credit_ops)
"""

STREAM_LOAD_MONITOR = f"""
    SELECT loaded_at::DATE AS load_day, hour(loaded_at)::INTEGER AS load_hour, dt_data, count(*) AS operations,
        count(*) FILTER (NOT {filled("ipoc")}) AS blank_ids,
        count(*) FILTER (
            {filled("cont.estinstfin")}
                AND list_filter(cont.estagio, lambda e: {filled("e.motivo")} AND {filled("e.dtalocacao")})[1]
                    IS NULL
                AND list_filter(inf, lambda e: e.tp LIKE '03%')[1] IS NULL
        ) AS missing_stages
    FROM credit_ops GROUP BY 1, 2, 3
"""

STREAM_ACCOUNT_STATE = build_query("""
    SELECT account, file_name, days_late, runoff, blocked, bool_or(runoff) OVER same AS ever_runoff,
        bool_or(blocked) OVER same AS ever_blocked, count(*) OVER same AS records
    FROM extract_records WINDOW same AS (PARTITION BY account)
    QUALIFY row_number() OVER (same ORDER BY file_name DESC, line_id DESC) = 1
""")

STREAM_RENEG_ALERTS = build_query("""
    SELECT DISTINCT op_id, updated, new_contract, dt_data, contract
    FROM flat_texts JOIN dump_rows USING (contract) WHERE active
""")
