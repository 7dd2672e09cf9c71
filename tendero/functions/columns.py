"""Column expressions: amounts, months, latest-row order, JSON images, rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendero import schema

# Options for sale images as JSON: keep NULL fields and write timestamps
# with microseconds, so images compare as values.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def amount(quantity: str = "quantity", price: str = "unit_price") -> Column:
    """Sale amount, quantity x unit price as decimal(21,2); NULL if either is NULL."""
    return (F.col(quantity) * F.col(price)).cast(schema.AMOUNT)


def month_start(ts: str | Column) -> Column:
    """First day of the calendar month of a timestamp, as a date."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), "month")


def latest_first(ts: str = "sold_at", tie: str = "sale_id") -> list[Column]:
    """Order putting the latest row first: greatest time, NULL times last, highest id."""
    return [F.col(ts).desc_nulls_last(), F.col(tie).desc()]


def legal_payment(c: str = "payment_method") -> Column:
    """True when the label is exactly one of the five legal ones; NULL when NULL."""
    return F.col(c).isin(*schema.PAYMENT_LABELS)


def as_revenue(c: Column) -> Column:
    return c.cast(schema.REVENUE)


def image_of(values: dict[str, Column], price_as_text: bool = True) -> Column:
    """A sale as a JSON object with the nine sales keys; NULL fields kept.

    ``values`` maps each sales column to its value. ``unit_price`` is
    written as decimal text, as the change feed does, or as a number.
    """
    fields = []
    for name in schema.SALE_COLUMNS:
        c = values[name]
        if name == "unit_price" and price_as_text:
            c = c.cast("string")
        fields.append(c.alias(name))
    return F.to_json(F.struct(*fields), JSON_OPTIONS)


def sale_image(**changed: Column) -> Column:
    """Image of the sale held in the sales columns, with a numeric price and ``changed`` values."""
    values = {name: F.col(name) for name in schema.SALE_COLUMNS}
    return image_of(values | changed, price_as_text=False)


def rule_array(rules: dict[str, Column]) -> Column:
    """Names of the rules whose failure condition holds, as an array."""
    flagged = [F.when(cond, F.lit(name)) for name, cond in rules.items()]
    return F.filter(F.array(*flagged), lambda x: x.isNotNull())
