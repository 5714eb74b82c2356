"""Resolve raw header cells to column names."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.expressions import bind_once, string_array
from rollbook.functions.records import number_repeats, resolve_column_names, snake_case
from rollbook.operators.joins import join_lookup

# A small mapping inlined in the query plan, or an ``(alias_name, canonical_name)`` DataFrame of any size.
Aliases = Mapping[str, str] | DataFrame


def build_alias_table(spark: SparkSession, aliases: Aliases) -> DataFrame:
    if isinstance(aliases, DataFrame):
        return aliases
    alias_map = F.map_from_arrays(string_array(aliases), string_array(aliases.values()))
    return spark.range(0, 1, 1, 1).select(
        F.explode(alias_map).alias("alias_name", "canonical_name")
    )


def with_resolved_names(files: DataFrame, aliases: Aliases) -> DataFrame:
    """Add a ``names`` array with the resolved column name for each entry in ``header_cells``.

    An alias DataFrame is joined to the cells of the distinct headers and gives the same result as a mapping.
    """
    if not isinstance(aliases, DataFrame):
        return files.withColumn("names", resolve_column_names("header_cells", aliases))
    cells = (
        files.select("header_cells")
        .distinct()
        .select(
            F.sha2(F.to_json("header_cells"), 256).alias("_header"),
            F.posexplode("header_cells"),
        )
        .withColumn("alias_name", snake_case("col"))
    )
    indexed_name = F.struct(
        "pos", F.coalesce("canonical_name", "alias_name").alias("name")
    )
    headers = (
        join_lookup(cells, aliases, "alias_name", "left")
        .groupBy("_header")
        .agg(
            bind_once(
                F.sort_array(F.collect_list(indexed_name))["name"], number_repeats
            ).alias("names")
        )
    )
    joined = join_lookup(
        files.withColumn("_header", F.sha2(F.to_json("header_cells"), 256)),
        headers,
        "_header",
        "left",
    )
    # Only headers with no cells are unmatched by the join, so fall back to ``header_cells`` itself.
    return joined.select(
        *files.columns, F.coalesce("names", "header_cells").alias("names")
    )
