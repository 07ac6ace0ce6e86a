"""Aggregate linked records without double-counting facts whose lists contain duplicates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    explode,
    get,
    inline,
    least,
    lit,
    size,
    struct,
    when,
)

from linkloom.catalog import RECORD_ID
from linkloom.functions.names import column
from linkloom.operators.lists import explode_product


def aggregate_backlinks(
    dimension_df: DataFrame,
    fact_df: DataFrame,
    count_by_link: Mapping[str, str],
    measures: Mapping[str, Column],
    count_as: str = "n_facts",
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add counts and ``measures`` to each dimension record, aggregated over the facts that link to it.

    ``count_by_link`` maps each id-list column of ``fact_df`` to its output count column. Measures and
    ``count_as`` include each fact once, even if it links to the record through multiple columns.
    """
    id_lists = {
        count_col: coalesce(link_col, array())
        for link_col, count_col in count_by_link.items()
    }
    id_lists = {count_as: concat(*id_lists.values()), **id_lists}
    link_structs = [
        struct(lit(name).alias("__count"), array_distinct(ids).alias("__ids"))
        for name, ids in id_lists.items()
    ]
    # Populate fact values only on rows exploded from the combined id list to avoid double-counting.
    value_cols = [
        name for name in fact_df.columns if name not in (*scope, *count_by_link)
    ]
    backlinks_df = fact_df.select("*", inline(array(*link_structs))).select(
        *scope,
        "__count",
        explode("__ids").alias("__id"),
        *(
            when(col("__count") == count_as, column(name)).alias(name)
            for name in value_cols
        ),
    )
    totals_df = backlinks_df.groupBy(*scope, col("__id").alias(RECORD_ID)).agg(
        *(
            count_if(col("__count") == count_col).alias(count_col)
            for count_col in id_lists
        ),
        *(expr.alias(name) for name, expr in measures.items()),
    )
    return dimension_df.join(totals_df, [*scope, RECORD_ID], "left").fillna(
        0, list(id_lists)
    )


def aggregate_by_list_elements(
    fact_df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    members_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Group facts by every combination of distinct elements in the list columns ``group_cols``.

    Returns ``n_facts``, ``total`` (the sum of ``amount_col``) and ``n_members`` (the number of distinct
    elements in the list column ``members_col``). Summing over a bridge would count a fact once per
    member, so only the row for its first member contributes to ``n_facts`` and ``total``.
    """
    list_cols = [*group_cols, members_col]
    deduped_df = fact_df.withColumns({name: array_distinct(name) for name in list_cols})
    non_empty_df = deduped_df.where(
        least(lit(1), *map(size, group_cols)) > 0
    ).withColumn("__first", get(members_col, 0))
    is_first_member = col(members_col).eqNullSafe(col("__first"))
    return (
        explode_product(non_empty_df, list_cols, [*scope, RECORD_ID])
        .dropna(subset=list(group_cols))
        .groupBy(*scope, *group_cols)
        .agg(
            count_if(is_first_member).alias("n_facts"),
            count_distinct(members_col).alias("n_members"),
            F.sum(when(is_first_member, col(amount_col))).alias("total"),
        )
    )
