"""Graph analytics on ids and contracts: substitution chains, renegotiation chains and connected clients."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    concat,
    count,
    desc_nulls_last,
    explode,
    lit,
    transform,
)

from creditflow.functions.dates import dump_date
from creditflow.functions.text import (
    contract_key,
    is_blank,
    trim_to_null,
    strip_leading_zeros,
)
from creditflow.operators.graphs import find_component_roots, resolve_chains
from creditflow.operators.joins import join_lookup
from creditflow.operators.ordering import get_top_n_per_group


def resolve_client_ids(substitutions_df: DataFrame) -> DataFrame:
    """Resolve each client id to the end of its substitution chain, flagging chains that reach a cycle."""
    valid_df = substitutions_df.filter(~is_blank("cd") & ~is_blank("cdtratado"))
    successors_df = valid_df.groupBy(col("cd").alias("node")).agg(
        F.min("cdtratado").alias("successor")
    )
    return resolve_chains(successors_df).withColumnsRenamed(
        {"node": "cd", "final": "final_cd"}
    )


def resolve_final_contracts(dump_df: DataFrame) -> DataFrame:
    """Resolve each renegotiated contract to its final contract, using the latest agreement per contract.

    Contract numbers are matched without leading zeros because the dump formats old and new numbers differently.
    """
    edges_df = dump_df.select(
        strip_leading_zeros(contract_key("num_oper")).alias("node"),
        strip_leading_zeros(contract_key("num_contr")).alias("successor"),
        dump_date("hor_atulz").alias("updated"),
    ).dropna(subset=["node", "successor"])
    latest_df = get_top_n_per_group(
        edges_df, ["node"], [desc_nulls_last("updated"), "successor"], 1, "place"
    )
    return resolve_chains(latest_df).withColumnsRenamed(
        {"node": "contract", "final": "final_contract"}
    )


def find_connected_clients(operations_df: DataFrame) -> DataFrame:
    """Return each client with the smallest client id and the client count of its connected component.

    Clients are linked by guarantees and economic groups. Each group is modelled as its own node, so it needs
    one edge per member rather than one per pair.
    """
    valid_df = operations_df.withColumn("cd", trim_to_null("cd")).filter(
        col("cd").isNotNull()
    )
    client_node = concat(lit("id:"), "cd")
    guarantor_nodes = transform(
        "gar.ident", lambda ident: concat(lit("id:"), trim_to_null(ident))
    )
    group_node = concat(lit("group:"), trim_to_null("congecon"))
    adjacent_nodes = array_append(coalesce(guarantor_nodes, array()), group_node)
    edges_df = valid_df.select(
        client_node.alias("a"), explode(adjacent_nodes).alias("b")
    ).dropna()

    roots_df = join_lookup(
        valid_df.select("cd").distinct(),
        find_component_roots(edges_df),
        {"node": client_node},
    )
    members_df = roots_df.withColumn("root", coalesce("root", client_node))
    components_df = members_df.groupBy("root").agg(
        F.min("cd").alias("group_cd"), count("*").alias("group_clients")
    )
    return join_lookup(members_df, components_df, ["root"]).drop("root")
