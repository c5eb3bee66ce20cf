"""Entity resolution: identify registrations and names that belong to the same company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from quarterbook.functions.tax_ids import is_plausible_tax_id, tax_id_digits
from quarterbook.functions.text import normalize_name, strip_space
from quarterbook.operators.registry import get_rows_with_valid_key
from quarterbook.scaling.components import find_connected_components
from quarterbook.scaling.edit_distance import find_similar_pairs
from quarterbook.scaling.joins import lookup_join
from quarterbook.scaling.sizes import get_shuffle_partitions
from quarterbook.scaling.skew import FrequentKeys
from quarterbook.storage import materialize


def resolve_identity_groups(registry: DataFrame) -> DataFrame:
    """Group keys transitively connected by shared tax ids, returning each key with its group's lowest key and size.

    Keys that share a tax id link only to the lowest of them, so a common id yields a star graph instead of all pairs.
    """
    valid_rows = get_rows_with_valid_key(registry)
    tax_ids = valid_rows.select(
        "registro_ans", tax_id_digits(col("cnpj")).alias("digits")
    )
    tax_ids = tax_ids.filter(is_plausible_tax_id(col("digits")))
    bounds = tax_ids.groupBy("digits").agg(
        F.min("registro_ans").alias("low"), F.max("registro_ans").alias("highest")
    )
    links = lookup_join(tax_ids, bounds.filter(col("low") < col("highest")), ["digits"])
    edges = links.select(col("registro_ans").alias("high"), "low").filter(
        col("high") > col("low")
    )

    non_root_keys = find_connected_components(edges).toDF("registro_ans", "group_key")
    groups = non_root_keys.groupBy("group_key").agg(
        (count("*") + 1).alias("group_size")
    )
    memberships = lookup_join(non_root_keys, groups, ["group_key"]).unionByName(
        groups.withColumn("registro_ans", col("group_key"))
    )
    keys = valid_rows.select("registro_ans").distinct()
    return keys.join(memberships, "registro_ans", "left").select(
        "registro_ans",
        coalesce("group_key", "registro_ans").alias("group_key"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_similar_names(operators: DataFrame, max_edits: int) -> DataFrame:
    """Return all pairs of operators in the same state whose names are within an edit distance of `max_edits`.

    Distances are computed between distinct names and operators are joined back at the end, so the only cost of a
    common name is the output pairs it produces.
    """
    normalized = operators.select(
        "registro_ans", "uf", normalize_name(col("razao_social")).alias("text")
    )
    normalized = normalized.filter(col("uf").isNotNull() & (col("text") != ""))
    names = materialize(
        normalized.groupBy("uf", "text").agg(
            F.min("registro_ans").alias("id"), count("*").alias("bearers")
        ),
        "names",
    )
    exact_matches = names.filter(col("bearers") > 1).select("id", "id", lit(0))
    name_pairs = materialize(
        find_similar_pairs(names, ["uf"], max_edits).union(exact_matches), "pairs"
    )

    name_index = materialize(
        lookup_join(normalized, names, ["uf", "text"]).select(
            "id", "registro_ans", "uf"
        ),
        "bearers",
    )
    left = lookup_join(
        name_index.toDF("id_a", "one", "uf"), name_pairs, ["id_a"], repeats=True
    )
    # The next join fans out, so repartition by operator first even if the input is still small.
    repartitioned = left.repartition(get_shuffle_partitions(left.sparkSession), "one")
    right = name_index.drop("uf").toDF("id_b", "other")
    pairs = lookup_join(
        repartitioned,
        right,
        ["id_b"],
        repeats=True,
        frequent=FrequentKeys(right, ["id_b"]),
    )
    return pairs.filter((col("distance") > 0) | (col("one") < col("other"))).select(
        least("one", "other").alias("key_a"),
        greatest("one", "other").alias("key_b"),
        "uf",
        "distance",
    )


def find_name_conflicts(consolidated: DataFrame, registry: DataFrame) -> DataFrame:
    """Find tax ids with multiple names, counting each name's occurrences in the lines and in the registry."""

    def count_names(df: DataFrame, count_col: str) -> DataFrame:
        # Aggregate the raw values first so the cleaning below runs once per variant instead of once per line.
        return df.groupBy("cnpj", "razao_social").agg(count("*").alias(count_col))

    count_cols = ("line_count", "registry_count")
    variants = count_names(consolidated, "line_count").unionByName(
        count_names(registry, "registry_count"), allowMissingColumns=True
    )
    cleaned = materialize(
        variants.groupBy(
            tax_id_digits(col("cnpj")).alias("cnpj"),
            strip_space(col("razao_social")).alias("razao_social"),
        ).agg(
            *(
                coalesce(F.sum(count_col), lit(0)).alias(count_col)
                for count_col in count_cols
            )
        ),
        "names",
    )
    names = cleaned.filter(
        is_plausible_tax_id(col("cnpj")) & (col("razao_social") != "")
    )
    conflicts = (
        names.groupBy("cnpj")
        .agg(count("*").alias("name_count"))
        .filter(col("name_count") > 1)
    )
    return lookup_join(names, conflicts, ["cnpj"]).select(
        "cnpj", "razao_social", "name_count", *count_cols
    )
