"""DuckDB reference SQL for the queries in ``source``, using blocks the tests parse into ``parsed_operations``."""

from creditflow.queries.inputs_sql import CLIENT_COLUMNS, build_query

XML_OPERATION_FLATTEN_FROM_PARSED = build_query(
    """
    SELECT block_id, op_pos, cd, tp, ipoc, contrt, modalidade, vlrcontr, vlrcontbr, v110, v330, info_cd,
        info_ident, info_tp, gar_ident, cont.estinstfin,
        cont.estagio[1].motivo AS motivo, cont.estagio[1].dtalocacao AS dtalocacao
    FROM flat_texts""",
    staged_ops="SELECT * FROM parsed_operations",
)

XML_CLIENT_SCAN_FROM_PARSED = f"""
    SELECT file_name, {CLIENT_COLUMNS}, count(op_pos)::INTEGER AS operations,
        coalesce(sum(len(inf)), 0)::INTEGER AS infos, coalesce(sum(len(gar)), 0)::INTEGER AS collaterals
    FROM parsed_operations JOIN register_files USING (file_id)
    GROUP BY block_id, file_name, {CLIENT_COLUMNS}
"""

XML_HEADER_SCAN_FROM_PARSED = "SELECT * FROM parsed_headers"

SOURCE_COUNT_CHECK_FROM_PARSED = """
    SELECT file_id, file_name, dt_data,
        try_cast(regexp_extract(totalcli, '^ *([0-9]{1,18}) *$', 1) AS BIGINT) AS declared_clients,
        count(block_id) AS blocks, count(block_id) - count(parses) AS malformed,
        declared_clients IS NOT DISTINCT FROM blocks AND malformed = 0 AS complete
    FROM parsed_headers LEFT JOIN register_blocks USING (file_id)
        LEFT JOIN (SELECT DISTINCT block_id, true AS parses FROM parsed_operations) USING (block_id)
    GROUP BY 1, 2, 3, 4
"""
