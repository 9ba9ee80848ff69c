"""Read lookup files supplied by other teams as CSV, JSON Lines or Parquet, with varying column names.

CSV and JSON files are parsed line by line instead of with Spark's built-in readers, which apply one file's
header to a whole folder and cannot distinguish ``conta`` from ``CONTA``. Here the header and format are
resolved per file.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    flatten,
    from_csv,
    from_json,
    get,
    lit,
    ltrim,
    map_keys,
    map_values,
    regexp_count,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from creditflow.functions.text import is_blank
from creditflow.operators.joins import join_lookup
from creditflow.session import run_concurrently
from creditflow.sources.text import number_records, read_records
from creditflow.storage import FileEntry, FileStore

log = logging.getLogger(__name__)

# For each lookup, the canonical column names and their source aliases, in order of precedence.
COLUMN_NAMES = {
    "accounts": {"line_text": ()},
    "reneg": {
        "ind_docto": ("IND_DOCTO",),
        "num_oper": ("NUM_OPER",),
        "dat_procm": ("DAT_PROCM",),
        "num_contr": ("NUM_CONTR",),
        "val_tot_reneg": ("VAL_TOT_RENEG",),
        "ind_reneg": ("IND_RENEG",),
        "num_orgnz": ("NUM_ORGNZ",),
        "hor_atulz": ("HOR_ATULZ", "hor_atulz", "DAT_ATULZ", "dat_atulz"),
    },
    "runoff": {
        "conta": ("CONTA", "NUM_CTA_CATAO", "num_cta_catao", "conta"),
        "flag": ("FLAG", "flag"),
    },
    "blocked": {
        "num_cta_catao": ("NUM_CTA_CATAO", "num_cta_catao", "CONTA", "conta"),
        "modalidade": ("MOD", "mod", "MOD_INT"),
    },
    "substitution": {
        "cd": ("Cd", "cd", "cpf_origem"),
        "cdtratado": ("CdTratado", "cd_tratado", "cpf_destino"),
    },
    "exclusion": {
        "cd": ("Cd", "cd", "cpf"),
        "contrt": ("Contrt19", "contrt19", "Contrt"),
    },
}
KEY_VALUE_LOOKUPS = ("runoff", "blocked", "substitution", "exclusion")
FORMATS = ("csv", "json", "parquet", "text")

_KEY_COLUMNS = {
    name: "num_oper" if name == "reneg" else next(iter(columns))
    for name, columns in COLUMN_NAMES.items()
}


class UnreadableLookupError(ValueError):
    """Raised when a lookup has rows but no recognized key column."""


@dataclass(frozen=True)
class LookupFiles:
    """Lookup locations: a file, folder or glob pattern for each lookup in ``COLUMN_NAMES``.

    A missing lookup is treated as empty, which disables its rule, unless it is listed in ``required``.
    ``formats`` sets each lookup's format. Without an entry, Parquet and JSON Lines are detected from the
    content, and anything else is read as CSV or, for the account extract, as fixed-width text.
    """

    paths: Mapping[str, str]
    required: Collection[str] = ()
    formats: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := {*self.paths, *self.required, *self.formats} - set(COLUMN_NAMES):
            raise ValueError(
                f"unknown lookups {sorted(unknown)}; known are {sorted(COLUMN_NAMES)}"
            )
        for name, file_format in self.formats.items():
            if file_format not in FORMATS or (
                file_format == "text" and name != "accounts"
            ):
                raise ValueError(f"lookup {name} cannot have the format {file_format}")

    @classmethod
    def in_folder(
        cls, spark: SparkSession, folder: str, required: Collection[str] = ()
    ) -> LookupFiles:
        """Discover the files or subfolders in ``folder`` that are named after a lookup, ignoring extensions."""
        paths: dict[str, str] = {}
        for entry in FileStore(spark, folder).children(folder):
            name = entry.name.partition(".")[0]
            if name in paths:
                raise ValueError(
                    f"two candidates for lookup {name}: {paths[name]} and {entry.path}"
                )
            if name in COLUMN_NAMES:
                paths[name] = entry.path
        return cls(paths, required)

    def read_all(self, spark: SparkSession) -> dict[str, DataFrame]:
        """Read all lookups concurrently and return them keyed by name."""
        return dict(
            zip(
                COLUMN_NAMES,
                run_concurrently(
                    spark, *(partial(self.read, spark, name) for name in COLUMN_NAMES)
                ),
            )
        )

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read a lookup as string columns with the canonical names in ``COLUMN_NAMES``, which files may also use.

        Raises ``UnreadableLookupError`` if there are rows but no known key column, e.g. when the format is wrong.
        """
        path = self.paths.get(name)
        sample_file = _find_nonempty_file(spark, path) if path else None
        if not sample_file:
            if name in self.required:
                raise FileNotFoundError(
                    f"required lookup {name} is absent or empty: {path or 'no path given'}"
                )
            log.warning(
                "lookup %s is absent or empty (%s); its rule is off",
                name,
                path or "no path given",
            )
            return (
                spark.range(0)
                .select(
                    *(
                        _coalesce_or_null([]).alias(column)
                        for column in COLUMN_NAMES[name]
                    )
                )
                .limit(0)
            )
        file_format = self.formats.get(name)
        if file_format == "parquet" or (
            not file_format
            and FileStore(spark, path).starts_with(sample_file.path, b"PAR1")
        ):
            return _read_parquet(
                spark, name, path, partitioned="=" in sample_file.path.split("/")[-2]
            )
        if name == "accounts" and file_format in (None, "text"):
            return read_records(spark, path).select("line_text")
        return _read_lines(spark, name, path, file_format)

    def entries(self, spark: SparkSession, name: str) -> DataFrame:
        """Return the distinct raw ``lookup_key`` and ``lookup_value`` pairs for one of ``KEY_VALUE_LOOKUPS``."""
        pairs = self.read(spark, name).toDF("lookup_key", "lookup_value").distinct()
        return pairs.select(lit(name).alias("lookup_name"), "*")


def parse_lines(
    lines: DataFrame, file_key_columns: list[str], is_json: Column
) -> DataFrame:
    """Parse ``line_id`` and ``line_text`` rows into ``names`` and ``values`` arrays, skipping headers and blanks.

    ``file_key_columns`` uniquely identify a file. Lines are parsed as CSV unless ``is_json`` is true; that condition
    may reference the file's ``first_line``. Malformed JSON lines produce null arrays.
    """
    nonblank_lines = lines.filter(~is_blank("line_text"))
    first_row = F.min(struct("line_id", "line_text"))
    first_lines = nonblank_lines.groupBy(*file_key_columns).agg(
        first_row["line_id"].alias("first_id"),
        first_row["line_text"].alias("first_line"),
    )
    num_columns = (
        first_lines.filter(~is_json)
        .agg(F.max(regexp_count("first_line", lit(",")) + 1))
        .first()[0]
        or 1
    )
    files = first_lines.select(
        *file_key_columns,
        "first_id",
        is_json.alias("json"),
        _parse_csv_fields("first_line", num_columns).alias("names"),
    )
    is_json_line = col("json")
    json_map = from_json(
        "line_text", "map<string,string>", {"allowSingleQuotes": "false"}
    )
    return (
        join_lookup(nonblank_lines, files, file_key_columns)
        .filter(is_json_line | (col("line_id") > col("first_id")))
        .withColumn("pairs", when(is_json_line, json_map))
        .select(
            *file_key_columns,
            when(is_json_line, map_keys("pairs"))
            .otherwise(col("names"))
            .alias("names"),
            when(is_json_line, map_values("pairs"))
            .otherwise(_parse_csv_fields("line_text", num_columns))
            .alias("values"),
        )
    )


def extract_key_value_entries(lines: DataFrame) -> DataFrame:
    """Extract distinct key-value entries from the lines of multiple files, each tagged with its ``lookup_name``."""
    lookup_lines = lines.filter(col("lookup_name").isin(*KEY_VALUE_LOOKUPS))

    def get_field_at(index: int) -> Column:
        fields = {
            name: _get_field(list(COLUMN_NAMES[name].values())[index])
            for name in KEY_VALUE_LOOKUPS
        }
        return _coalesce_or_null(
            [when(col("lookup_name") == name, value) for name, value in fields.items()]
        )

    parsed = parse_lines(
        lookup_lines, ["lookup_name", "file_name"], _has_json_extension()
    )
    return parsed.select(
        "lookup_name",
        get_field_at(0).alias("lookup_key"),
        get_field_at(1).alias("lookup_value"),
    ).distinct()


def _find_nonempty_file(spark: SparkSession, path: str) -> FileEntry | None:
    """Return any non-empty file that Spark would read from ``path``, or ``None`` if there is none."""
    store = FileStore(spark, path)
    pending_entries = store.matching(path)
    while pending_entries:
        entry = pending_entries.pop()
        if entry.is_folder:
            pending_entries += store.children(entry.path)
        elif entry.size and not entry.name.startswith(("_", ".")):
            return entry
    return None


def _get_column_aliases(name: str) -> dict[str, tuple[str, ...]]:
    return {
        column: (*aliases, column) for column, aliases in COLUMN_NAMES[name].items()
    }


def _read_parquet(
    spark: SparkSession, name: str, path: str, partitioned: bool
) -> DataFrame:
    df = spark.read.options(recursiveFileLookup=True, mergeSchema=True).parquet(path)
    if partitioned:
        # Declare partition columns as strings to preserve leading zeros.
        discovered_columns = spark.read.schema(df.schema).parquet(path).columns
        partition_fields = [
            StructField(column, StringType())
            for column in discovered_columns
            if column not in df.columns
        ]
        df = spark.read.schema(StructType([*df.schema, *partition_fields])).parquet(
            path
        )
    source_columns = {
        column: [col(alias).cast("string") for alias in aliases if alias in df.columns]
        for column, aliases in _get_column_aliases(name).items()
    }
    if not source_columns[_KEY_COLUMNS[name]] and not df.isEmpty():
        raise UnreadableLookupError(_missing_key_message(name, path))
    return df.select(
        *(
            _coalesce_or_null(values).alias(column)
            for column, values in source_columns.items()
        )
    )


def _read_lines(
    spark: SparkSession, name: str, path: str, file_format: str | None
) -> DataFrame:
    looks_like_json = _has_json_extension() | ltrim("first_line").startswith("{")
    is_json = lit(file_format == "json") if file_format else looks_like_json
    parsed = parse_lines(
        number_records(read_records(spark, path)), ["file_path", "file_name"], is_json
    )
    column_aliases = _get_column_aliases(name)

    has_key = (
        count_if(arrays_overlap("names", lit(list(column_aliases[_KEY_COLUMNS[name]]))))
        > 0
    )
    files = parsed.groupBy("file_path").agg(has_key.alias("has_key"))
    valid_count, invalid_path = files.agg(
        count_if("has_key"), F.min(when(~col("has_key"), col("file_path")))
    ).first()
    if invalid_path and not valid_count:
        raise UnreadableLookupError(_missing_key_message(name, path))
    if invalid_path:
        log.warning(
            "%s; such files add nothing", _missing_key_message(name, invalid_path)
        )
    return parsed.select(
        *(
            _get_field(aliases).alias(column)
            for column, aliases in column_aliases.items()
        )
    )


def _missing_key_message(name: str, path: str) -> str:
    key_aliases = ", ".join(
        dict.fromkeys(_get_column_aliases(name)[_KEY_COLUMNS[name]])
    )
    return f"lookup {name} has rows but no key column ({key_aliases}) in {path}; check its format and separator"


def _has_json_extension() -> Column:
    return col("file_name").rlike(r"(?i)\.jsonl?\z")


def _parse_csv_fields(line_column: str, num_columns: int) -> Column:
    schema = ", ".join(f"c{index} string" for index in range(num_columns))
    parsed = array(from_csv(line_column, schema, {"escape": '"'}))
    fields = flatten(
        transform(
            parsed,
            lambda row: array(*(row[f"c{index}"] for index in range(num_columns))),
        )
    )
    return transform(fields, lambda value: when(value != "", value))


def _get_field(aliases: tuple[str, ...]) -> Column:
    """Return a parsed line's first non-null value among the fields named in ``aliases``."""
    indices = [
        array_position("names", alias).cast("int") - 1
        for alias in dict.fromkeys(aliases)
    ]
    return _coalesce_or_null([get("values", index) for index in indices])


def _coalesce_or_null(values: list[Column]) -> Column:
    return coalesce(*values, lit(None).cast("string"))
