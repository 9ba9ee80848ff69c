"""DuckDB reference SQL for the queries in ``lookups``."""

from creditflow.queries.inputs_sql import (
    account,
    contract,
    parse_dump_date_sql,
    build_query,
    trim,
)

LOOKUP_TABLES_BUILD = build_query(f"""
    SELECT 'runoff' AS lookup_name, account AS lookup_key, '1' AS lookup_value FROM runoff_set
    UNION SELECT 'blocked', account, modalidade FROM blocked_set
    UNION SELECT 'reneg', contract, new_contract FROM active_agreements
    UNION SELECT 'substitution', cd, min(cdtratado) FROM id_substitutions
        WHERE cd IS NOT NULL AND cdtratado IS NOT NULL GROUP BY cd
    UNION SELECT 'exclusion', cd, {contract("contrt")} FROM id_exclusions WHERE cd IS NOT NULL
""")

ACCOUNT_FILE_DECODE = build_query("SELECT * EXCLUDE (file_name) FROM extract_records")

ACCOUNT_FILE_STATISTICS = build_query(f"""
    SELECT l.file_name, count(*) AS line_count,
        count(*) FILTER (length(line_text) < 175) AS short_lines,
        count(*) FILTER (length(line_text) >= 175 AND left(line_text, 3) IN ('000', '999')) AS control_lines,
        count(*) FILTER (
            length(line_text) >= 175 AND left(line_text, 3) NOT IN ('000', '999')
                AND {account("line_text[7:25]")} = ''
        ) AS blank_accounts,
        count(account) AS records,
        count(DISTINCT account) AS accounts,
        count(DISTINCT account) FILTER (runoff) AS runoff_accounts,
        count(DISTINCT account) FILTER (blocked) AS blocked_accounts
    FROM account_lines l LEFT JOIN extract_records USING (line_id) GROUP BY ALL
""")

RUNOFF_ACCOUNT_SET = build_query("SELECT * FROM runoff_set")

BLOCKED_ACCOUNT_SET = build_query("SELECT * FROM blocked_set")

RENEG_DATE_PARSE = f"""
    SELECT field, raw_text, {parse_dump_date_sql("raw_text")} AS parsed, strftime(parsed, '%m') AS month_text,
        count(*) AS occurrences
    FROM (
        SELECT 'hor_atulz' AS field, hor_atulz AS raw_text FROM reneg_dump
        UNION ALL SELECT 'dat_procm', dat_procm FROM reneg_dump
    ) WHERE raw_text IS NOT NULL GROUP BY field, raw_text
"""

RENEG_ACTIVE_LOOKUP = build_query("SELECT * FROM active_agreements")

RENEG_LOAD_STATISTICS = build_query("""
    SELECT count(*) AS raw_rows, count(*) FILTER (active) AS active_rows,
        count(*) - count(updated) AS unparsed_dates,
        count(DISTINCT contract) FILTER (active) AS active_contracts
    FROM dump_rows
""")

RENEG_MATCH_REPORT = build_query(f"""
    SELECT contract, client_cd, count(op_id) AS operations,
        count(*) FILTER ({trim("cd")} <> {trim("client_cd")}) AS other_client,
        CASE WHEN operations = 0 THEN 'no_operation' WHEN other_client > 0 THEN 'other_client'
            ELSE 'matched' END AS status
    FROM active_agreements LEFT JOIN credit_ops ON {contract("contrt")} = contract
    GROUP BY contract, client_cd
""")

ACCOUNT_KEY_MISMATCHES = build_query("""
    SELECT o.account, r.account AS extract_account, count(DISTINCT op_id) AS operations,
        bool_or(runoff) AS runoff, bool_or(blocked) AS blocked
    FROM flat_texts o JOIN extract_records r ON ltrim(o.account, '0') = ltrim(r.account, '0')
    WHERE ltrim(o.account, '0') <> '' AND o.account NOT IN (SELECT account FROM extract_records)
    GROUP BY ALL
""")

LOOKUP_CONFLICT_REPORT = build_query("""
    SELECT lookup_name, lookup_key, count(*) AS row_count, count(DISTINCT value) AS distinct_values,
        min(value) AS min_value, max(value) AS max_value
    FROM (
        SELECT 'substitution' AS lookup_name, cd AS lookup_key, cdtratado AS value FROM id_substitutions
        UNION ALL SELECT 'runoff', account, if(runoff, '1', '0') FROM listed_flags
        UNION ALL SELECT 'reneg', contract, new_contract FROM dump_rows WHERE active
    ) WHERE lookup_key IS NOT NULL AND value IS NOT NULL GROUP BY ALL HAVING distinct_values > 1
""")
