"""DuckDB reference queries for ``history``."""

from creditflow.queries.inputs_sql import amount, build_query, total

BUSINESS_DATE_RELOAD_FROM_PARSED = f"""
    SELECT dt_data,
        CASE WHEN NOT bool_or(loaded) THEN 'kept' WHEN bool_and(loaded) THEN 'added' ELSE 'replaced' END
            AS action,
        count(*) FILTER (NOT loaded) AS rows_before, count(*) FILTER (stays) AS rows_after,
        {total(amount("vlrcontr"), "stays")} AS vlrcontr
    FROM (
        SELECT *, loaded = bool_or(loaded) OVER (PARTITION BY dt_data) AS stays
        FROM (
            SELECT dt_data, vlrcontr, false AS loaded FROM credit_ops
            UNION ALL SELECT dt_data, vlrcontr, true
            FROM parsed_operations JOIN parsed_headers USING (file_id) WHERE op_pos IS NOT NULL
        )
    ) GROUP BY dt_data
"""

CURRENT_OPERATIONS_UPSERT = build_query("""
    SELECT id AS ipoc, op_id, dt_data, cd, modalidade, balance,
        min(dt_data) OVER (PARTITION BY id) AS first_dt_data
    FROM monthly_ops QUALIFY dt_data = max(dt_data) OVER (PARTITION BY id)
""")

CLIENT_HISTORY_MERGE = build_query(
    """
    SELECT cd, dt_data AS valid_from, lead(dt_data) OVER (PARTITION BY cd ORDER BY dt_data) AS valid_to,
        portecli, classcli, congecon
    FROM changed_states""",
    dated_states="""
        SELECT *, [portecli, classcli, congecon] AS state FROM credit_ops WHERE cd IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY cd, dt_data ORDER BY loaded_at DESC, op_id DESC) = 1""",
    changed_states="""
        SELECT * FROM dated_states
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cd ORDER BY dt_data)""",
)
