"""Loading the legacy wide history and the terminal export.

A distinct row of the history is rejected when it breaks any rule of the
legacy table; the accepted rows are the history the model is built from.
Exact copies count once. Only rows that share their sale id with another row
can be copies or conflict, so the validation of the history finds these ids first
and compares their rows alone; all others are judged where they are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendero import schema
from tendero.functions.columns import rule_array
from tendero.operators.quality import payment_rule, too_long_any, with_key_conflicts
from tendero.operators.relational import written_once

HISTORY_RULES = ("duplicate_id", "payment_method", "quantity", "warranty_months", "length")
SHORT_RULES = ("duplicate_id", "payment_method", "quantity", "length", "unknown_reference")


def distinct_by_key(df: DataFrame, key: str = "sale_id") -> DataFrame:
    """Drop exact copies after one shuffle on ``key``."""
    return df.repartition(key).dropDuplicates()


def history_rules(df: DataFrame) -> dict[str, Column]:
    return {
        "duplicate_id": F.col("_conflict"),
        "payment_method": payment_rule(),
        "quantity": F.coalesce(F.col("quantity") <= 0, F.lit(False)),
        "warranty_months": F.coalesce(F.col("warranty_months") < 0, F.lit(False)),
        "length": too_long_any(schema.TEXT_LIMITS, df.columns),
    }


def judge_history(raw: DataFrame) -> DataFrame:
    """Distinct history rows with ``rules``: the loading rules each one breaks."""
    repeated = raw.groupBy(F.col("sale_id").alias("_repeated")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    repeated = written_once(repeated, "repeated-ids")
    shared = F.col("sale_id").eqNullSafe(F.col("_repeated"))
    compared = with_key_conflicts(distinct_by_key(raw.join(repeated, shared, "left_semi")), "sale_id")
    rows = raw.join(repeated, shared, "left_anti").withColumn("_conflict", F.lit(False)).unionByName(compared)
    return rows.withColumn("rules", rule_array(history_rules(rows))).drop("_conflict")


def accepted(judged: DataFrame) -> DataFrame:
    """Rows that break no rule, in the 22 declared columns."""
    return judged.where(F.size("rules") == 0).select(*schema.SALES_WIDE.fieldNames())


def rejected(judged: DataFrame) -> DataFrame:
    """Quarantined rows: the 22 columns plus the rules they break."""
    return judged.where(F.size("rules") > 0)


def rule_counts(judged: DataFrame, rules: tuple[str, ...] = HISTORY_RULES) -> DataFrame:
    """Rows breaking each rule plus the accepted count, from one aggregate pass."""
    aggs = [F.count_if(F.array_contains("rules", r)).alias(r) for r in rules]
    aggs.append(F.count_if(F.size("rules") == 0).alias("accepted"))
    names = list(rules) + ["accepted"]
    stack = "stack({n}, {pairs}) as (rule, n_rows)".format(
        n=len(names), pairs=", ".join(f"'{r}', `{r}`" for r in names)
    )
    return judged.agg(*aggs).selectExpr(stack).select("rule", F.col("n_rows").cast("long"))


def short_projection(wide: DataFrame) -> DataFrame:
    """The seven-column short shape of sales; exact copies count once."""
    return distinct_by_key(wide.select(*schema.SALES_SHORT.fieldNames()))
