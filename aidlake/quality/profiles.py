"""Column profiles, referential integrity checks and code dictionaries for the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, length, lit, struct, when

from aidlake.functions.amounts import total
from aidlake.functions.text import null_if_empty
from aidlake.operators.normalize import has_grant_key
from aidlake.schema import AID_KEY, COMPONENT_KEY, Register
from aidlake.scratch import stage
from aidlake.session import settings

# Each task keeps its input's distinct values in memory, at many times their on-disk size.
PROFILED_BYTES_PER_TASK = 8 << 20

# Code type -> (table, code column, label column).
CODE_LISTS = {
    "misura": ("aiuti", "car", "titolo_misura"),
    "procedimento": ("componenti", "cod_procedimento", "des_procedimento"),
    "regolamento": ("componenti", "cod_regolamento", "des_regolamento"),
    "obiettivo": ("componenti", "cod_obiettivo", "des_obiettivo"),
    "strumento": ("strumenti", "cod_strumento", "des_strumento"),
}


def profile_columns(register: Register) -> DataFrame:
    """Compute null, empty and exact distinct counts and max length per string column and year.

    The number of scan and aggregation tasks scales with the tables, so task size stays bounded.
    """
    group_cols = ["table_name", "anno", "column_name"]
    value, row_count = col("value"), col("count")

    def count_values(name: str, table: DataFrame) -> DataFrame:
        string_cols = [column for column, dtype in table.dtypes if dtype == "string"]
        unpivoted = table.unpivot("anno", string_cols, "column_name", "value")
        return (
            unpivoted.withColumn("table_name", lit(name))
            .groupBy(*group_cols, "value")
            .count()
        )

    tables = register.tables()
    value_counts = [count_values(name, table) for name, table in tables.items()]
    profile = (
        reduce(DataFrame.union, value_counts)
        .groupBy(group_cols)
        .agg(
            total(row_count).alias("row_count"),
            total(when(value.isNull(), row_count)).alias("nulls"),
            total(when(value == "", row_count)).alias("empties"),
            count(value).alias("distinct_values"),
            F.max(length(value)).alias("max_length"),
        )
    )
    spark = profile.sparkSession
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(PROFILED_BYTES_PER_TASK)}
    ):
        num_partitions = max(
            1, *[table.rdd.getNumPartitions() for table in tables.values()]
        )
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
        with settings(spark, shuffle_conf):
            return stage(profile, "profile")


def check_referential_integrity(register: Register) -> DataFrame:
    """Count orphaned rows, childless rows and component IDs shared between aids, per year.

    Parent and child rows are counted per key in a single aggregation to avoid join fan-out.
    """
    components = register.components.withColumnsRenamed(
        {"car_aiuto": "car", "cor_aiuto": "cor"}
    )
    parents = col("parents")
    children = col("children")

    def count_unmatched(row_count, match_count, has_key):
        return total(when(~has_key | (match_count == 0), row_count))

    aid_violations = (
        register.aids.selectExpr(*AID_KEY, "1 AS parents", "0 AS children")
        .union(components.selectExpr(*AID_KEY, "0", "1"))
        .groupBy(AID_KEY)
        .agg(F.sum(parents).alias("parents"), F.sum(children).alias("children"))
        .groupBy("anno")
        .agg(
            total(when(~has_grant_key(), parents)).alias("aids_without_key"),
            count_unmatched(parents, children, has_grant_key()).alias(
                "aids_without_component"
            ),
            count_unmatched(children, parents, has_grant_key()).alias(
                "components_without_aid"
            ),
        )
    )
    has_id = col("id_componente_aiuto").isNotNull()
    component_violations = (
        components.groupBy(*COMPONENT_KEY, "car", "cor")
        .agg(count("*").alias("parents"), lit(0).alias("children"))
        .select(*COMPONENT_KEY, parents, children, has_grant_key().alias("owned"))
        .union(register.instruments.selectExpr(*COMPONENT_KEY, "0", "1", "false"))
        .groupBy(COMPONENT_KEY)
        .agg(
            F.sum(parents).alias("parents"),
            F.sum(children).alias("children"),
            count_if("owned").alias("owners"),
        )
        .groupBy("anno")
        .agg(
            count_unmatched(parents, children, has_id).alias(
                "components_without_instrument"
            ),
            count_unmatched(children, parents, has_id).alias(
                "instruments_without_component"
            ),
            count_if(has_id & (col("owners") > 1)).alias("shared_component_ids"),
        )
    )
    return aid_violations.join(component_violations, "anno", "full").fillna(0)


def build_code_dictionary(register: Register) -> DataFrame:
    """Return each code with its most frequent label and its distinct label count.

    Ties are broken by the lexicographically smallest label.
    """
    code_labels = [
        register.table(table).select(
            lit(code_type).alias("kind"),
            col(code_col).alias("code"),
            null_if_empty(col(label_col)).alias("label"),
        )
        for code_type, (table, code_col, label_col) in CODE_LISTS.items()
    ]
    label_sort_key = when(col("label").isNotNull(), struct(-col("count"), "label"))
    return (
        reduce(DataFrame.union, code_labels)
        .filter("code <> ''")
        .groupBy("kind", "code", "label")
        .count()
        .groupBy("kind", "code")
        .agg(
            F.min(label_sort_key)["label"].alias("label"),
            count("label").alias("labels"),
            F.sum("count").alias("row_count"),
        )
    )
