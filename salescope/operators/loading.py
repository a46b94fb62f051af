"""Whether rows fit the warehouse's declared column types, before they are loaded.

A strict load refuses a text longer than its column, a number outside its type's range once
rounded, and a null where the column needs a value. It silently rounds a number that has more
fraction digits than its column keeps.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.operators.quality import NOT_NULL_COLUMNS, TEXT_WIDTHS
from salescope.operators.star import DIMENSION_SPECS
from salescope.schemas import POSITION_TYPE, PRICE_TYPE, SALES_TYPE

#: Range of a 32-bit whole number.
INT_RANGE = (-(1 << 31), (1 << 31) - 1)


class Target(NamedTuple):
    """A column of the warehouse and the column of a sales line that fills it."""
    table: str
    column: str
    source: str
    declared: str

    def fits(self) -> Column:
        """Whether the type holds the value; true for null."""
        value = F.col(self.source)
        if self.declared.startswith("varchar"):
            within = F.length(value) <= int(self.declared[8:-1])
        elif self.declared == "int":
            within = value.try_cast("decimal(10,0)").between(*INT_RANGE)
        else:
            within = value.try_cast(self.declared).isNotNull()
        return value.isNull() | F.coalesce(within, F.lit(False))

    def refuses(self) -> Column:
        missing = F.col(self.source).isNull() if (self.table, self.column) in NOT_NULL_COLUMNS else F.lit(False)
        return missing | ~self.fits()

    def alters(self) -> Column:
        """Whether the number reads back differently once it has the fraction digits that the type keeps."""
        if self.declared.startswith("varchar"):
            return F.lit(False)
        kept = F.col(self.source).try_cast("decimal(10,0)" if self.declared == "int" else self.declared)
        return ~self.refuses() & F.coalesce(kept.cast("double") != F.col(self.source), F.lit(False))


TARGETS = [
    *[Target(t, c, dict(DIMENSION_SPECS[t].output)[c], f"varchar({width})") for t, c, width in TEXT_WIDTHS],
    Target("dim_customer", "latitude", "latitude", POSITION_TYPE.simpleString()),
    Target("dim_customer", "longitude", "longitude", POSITION_TYPE.simpleString()),
    Target("fact_sales", "quantity", "quantity", "int"),
    Target("fact_sales", "price", "price", PRICE_TYPE.simpleString()),
    Target("fact_sales", "sales", "sales", SALES_TYPE.simpleString()),
]


def with_refusals(lines: DataFrame) -> DataFrame:
    """`lines` with `refused_by`: the columns, as table.column, that cannot take the row."""
    named = [F.when(t.refuses(), F.lit(f"{t.table}.{t.column}")) for t in TARGETS]
    return lines.withColumn("refused_by", F.array_compact(F.array(*named)))


def load_check(lines: DataFrame) -> DataFrame:
    """One row per target column: how many rows it would refuse, and how many numbers it would round."""
    counts = lines.agg(*[F.count_if(t.refuses()).alias(f"r{i}") for i, t in enumerate(TARGETS)],
                       *[F.count_if(t.alters()).alias(f"a{i}") for i, t in enumerate(TARGETS)])
    entries = [F.struct(F.lit(t.table).alias("tbl"), F.lit(t.column).alias("column_name"),
                        F.lit(t.declared).alias("declared_type"), F.col(f"r{i}").alias("refused"),
                        F.col(f"a{i}").alias("altered")) for i, t in enumerate(TARGETS)]
    return counts.select(F.inline(F.array(*entries)))
