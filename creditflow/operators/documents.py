"""Render the lines of the output files: XML documents, audit files and modality reports.

Each ``*_lines`` function returns ``dt_data``, ``content`` (identifies the file within a date) and ``line``, globally
sorted in file order. A client's operations are never collected into a single value: its tags and operations are
separate rows that sort next to one another, so a block of any size can span many tasks.
``source_id`` is the final tiebreaker, so even identical lines can be split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    lit,
    struct,
    to_csv,
    to_json,
    when,
    xxhash64,
)

from creditflow.functions.markup import only_xml_characters
from creditflow.functions.text import join_fields
from creditflow.layout import (
    CLIENT,
    HEADER,
    OPERATION,
    ROUTES,
    RUNON,
    VALUE_COLUMNS,
    XML_DECLARATION,
)
from creditflow.operators.flatten import flatten_operations
from creditflow.operators.fragments import (
    OPERATION_DEPTH,
    render_client_tag,
    root_tag,
    with_operation_xml,
    get_output_columns,
)
from creditflow.operators.joins import join_lookup
from creditflow.operators.ordering import (
    get_top_n_per_group,
    add_row_numbers_presorted,
    render_and_sort,
)
from creditflow.operators.rules import transfer_runon_operations
from creditflow.operators.totals import POPULATIONS
from creditflow.settings import Institution

AUDIT = "AUDIT"
AUDIT_HEADER = "Cd;CD_2_alterado"
REPORT_PREFIX = "TOTAL_"
REPORT_COLUMNS = ("modalidade", *VALUE_COLUMNS)
FIELD_SEPARATOR = ";"

_HEAD, _BODY, _FOOT = range(3)
_FILE_KEYS = ("dt_data", "content")
_BLOCK_KEYS = ("client", "variant")
_OUTPUT_COLUMNS = tuple(
    column
    for element in OPERATION.walk()
    for column in get_output_columns(element).values()
)


def headers_by_date(headers: DataFrame, operations: DataFrame) -> DataFrame:
    """Return the header of the first source file, ordered by name, for each date that has operations."""
    first_headers = get_top_n_per_group(
        headers, ["dt_data"], ["file_name", "file_id"], 1, "place"
    )
    dates = operations.select("dt_data").distinct()
    return first_headers.join(dates, "dt_data", "left_semi").select(
        "dt_data", *HEADER.columns
    )


def build_client_blocks(operations: DataFrame) -> DataFrame:
    """Return one client block per document and distinct combination of client attributes in routed operations."""
    return operations.select("dt_data", "route", *CLIENT.columns).distinct()


def nest_operations(staged: DataFrame, row_id: str) -> DataFrame:
    """Return each staged row's ``cli_tag``, its position ``seq`` in the client block, and the ``block_size``.

    Rows are flattened after the shuffle, so that sampling for range partitioning does not repeat that work.
    """

    def render(df: DataFrame) -> DataFrame:
        return with_operation_xml(flatten_operations(df))

    block_keys = ["dt_data", *_BLOCK_KEYS]
    operation_rows = staged.select(
        "dt_data",
        *_block_key(),
        "op_pos",
        row_id,
        *CLIENT.columns,
        *OPERATION.struct_type().names,
    )
    sorted_df = render_and_sort(
        operation_rows, [*block_keys, "op_pos"], render, ["op_xml", row_id]
    )
    numbered_df = add_row_numbers_presorted(
        sorted_df.select(*block_keys, row_id, *CLIENT.columns), block_keys
    )
    return numbered_df.select(
        row_id,
        "dt_data",
        render_client_tag().alias("cli_tag"),
        col("row_no").alias("seq"),
        col("group_size").alias("block_size"),
    )


def build_root_tags(
    operations: DataFrame,
    headers: DataFrame,
    institution: Institution,
    routes: Sequence[str] = ROUTES,
) -> DataFrame:
    """Build the ``root_tag`` and actual client count of each document, given one source header per date."""
    block_counts = (
        build_client_blocks(operations)
        .groupBy("dt_data", "route")
        .agg(count("*").alias("blocks"))
    )
    documents = headers.withColumn("route", explode(lit(list(routes))))
    institution_fields = {
        "cnpj": institution.id,
        "nomeresp": institution.contact_name,
        "emailresp": institution.contact_email,
        "telresp": institution.contact_phone,
    }
    overrides = {
        name: when(col("route") == RUNON, value).otherwise(col(name))
        for name, value in institution_fields.items()
        if value
    }
    client_count = coalesce("blocks", lit(0))
    return (
        join_lookup(documents, block_counts, ["dt_data", "route"])
        .withColumns({**overrides, "totalcli": client_count.cast("string")})
        .select(
            "dt_data",
            "route",
            client_count.alias("total_cli"),
            root_tag().alias("root_tag"),
        )
    )


def render_document_lines(
    operations: DataFrame,
    headers: DataFrame,
    institution: Institution,
    routes: Sequence[str] = ROUTES,
) -> DataFrame:
    """Render normalized operations as one XML document, possibly empty, per route and date in ``headers``.

    Evaluation fails if a value contains an illegal XML character, so no malformed document is written.
    """
    routed = operations.filter(col("route").isin(*routes))
    root_tags = build_root_tags(routed, headers, institution, routes)
    prolog = concat(lit(XML_DECLARATION + "\n"), "root_tag")
    file_columns = ("dt_data", col("route").alias("content"))
    block_columns = (*file_columns, lit(_BODY).alias("section"), *_block_key())
    operation_rows = transfer_runon_operations(routed, institution).select(
        *block_columns,
        lit(_BODY).alias("part"),
        "op_pos",
        "source_id",
        struct(*_OUTPUT_COLUMNS).alias("operation"),
        lit(None).cast("string").alias("line"),
    )
    tag_rows = _union_by_name(
        build_client_blocks(routed).select(
            *block_columns,
            _header_and_footer_rows("part", render_client_tag(), CLIENT.end_tag),
        ),
        root_tags.select(
            *file_columns, _header_and_footer_rows("section", prolog, HEADER.end_tag)
        ),
    )

    def render(df: DataFrame) -> DataFrame:
        line = coalesce("line", concat(lit(" " * OPERATION_DEPTH), "op_xml"))
        return with_operation_xml(df.select("*", "operation.*")).withColumn(
            "line", line
        )

    sort_keys = [*_FILE_KEYS, "section", *_BLOCK_KEYS, "part", "op_pos"]
    sorted_df = render_and_sort(
        operation_rows, sort_keys, render, ["line", "source_id"], unique=tag_rows
    )
    return sorted_df.select(*_FILE_KEYS, only_xml_characters(col("line")).alias("line"))


def build_audit_rows(operations: DataFrame) -> DataFrame:
    """Select the client id and information code of each renegotiated operation."""
    return operations.filter("renegotiated").select(
        "dt_data", "cd", "info_cd", "source_id"
    )


def audit_lines(audit_rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Render one audit file per date in ``dates``: the header line, followed by the unquoted audit rows."""
    file_columns = ("dt_data", lit(AUDIT).alias("content"))
    line = join_fields(FIELD_SEPARATOR, "cd", "info_cd")
    sort_keys = (
        F.left(line, lit(32)).alias("start"),
        xxhash64(line).alias("digest"),
        "source_id",
    )
    return _render_table_lines(
        dates.select(*file_columns),
        AUDIT_HEADER,
        audit_rows.select(*file_columns, *sort_keys, line.alias("line")),
    )


def render_report_lines(totals: DataFrame) -> DataFrame:
    """Render one CSV per date and population, sorted by modality. A population without operations is header-only."""
    report_names = lit([REPORT_PREFIX + population for population in POPULATIONS])
    no_trim_options = {
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    line = to_csv(
        struct(*REPORT_COLUMNS),
        {"sep": FIELD_SEPARATOR, "escape": '"', **no_trim_options},
    )
    return _render_table_lines(
        totals.select("dt_data")
        .distinct()
        .withColumn("content", explode(report_names)),
        FIELD_SEPARATOR.join(REPORT_COLUMNS),
        totals.select(
            "dt_data",
            concat(lit(REPORT_PREFIX), "dataset").alias("content"),
            "modalidade",
            line.alias("line"),
        ),
    )


def _block_key() -> list[Column]:
    """Return a bounded-size key for a client block: a client id prefix and a 64-bit hash of all client attributes."""
    parts = (F.left("cd", lit(16)), xxhash64(to_json(struct(*CLIENT.columns))))
    return [part.alias(name) for part, name in zip(parts, _BLOCK_KEYS)]


def _render_table_lines(
    files: DataFrame, header: str, data_rows: DataFrame
) -> DataFrame:
    """Return each file's header followed by its ``data_rows``, sorted by all columns except ``line``."""
    sort_keys = [*_FILE_KEYS, "is_row", *data_rows.drop(*_FILE_KEYS, "line").columns]
    header_rows = files.withColumns({"is_row": lit(False), "line": lit(header)})
    lines = _union_by_name(data_rows.withColumn("is_row", lit(True)), header_rows)
    return (
        lines.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*_FILE_KEYS, "line")
    )


def _header_and_footer_rows(sort_column: str, header: Column, footer: str) -> Column:
    """Generate a header row and a footer row, which sort before and after the body on ``sort_column``."""
    return explode(create_map(lit(_HEAD), header, lit(_FOOT), lit(footer))).alias(
        sort_column, "line"
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
