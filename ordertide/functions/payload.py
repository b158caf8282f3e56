"""Decoding of binary topic payloads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordertide.sources.schemas import CUSTOMER_ORDER_PAYLOAD

# The JSON types, as Spark names them, that a field of each column type may have.
_JSON_TYPES = {"string": "^STRING$", "double": r"^(BIGINT|DOUBLE|DECIMAL.*)$", "bigint": "^BIGINT$"}


def with_parsed(df: DataFrame, value: str = "value", out: str = "_parsed") -> DataFrame:
    """Add the payload as a parsed variant.

    It comes out of a generator, through which Spark pushes no filter, so a payload is
    parsed once however many fields and conditions use it.
    """
    # Spark's parser stops after the first value.  Within a list that ends in a
    # mark, anything between that value and the mark shows.
    text = F.col(value).cast("string")
    listed = F.when(text.rlike(r"(?s)^\s*\{.*\}\s*$"), F.try_parse_json(F.concat(F.lit("["), text, F.lit(', "end"]'))))
    return df.select("*", F.explode(F.array(listed)).alias(out))


def customer_order(parsed: str = "_parsed") -> dict[str, Column]:
    """The fields order_id, customer, amount and order_ts of a payload from :func:`with_parsed`.

    Fields that are missing or of another JSON type come out null: the number 12
    is no order id and the text "12" no amount.  A value that is not a single
    complete object gives nulls.
    """
    item = lambda path: F.try_variant_get(parsed, path, "variant")
    whole = (F.try_variant_get(parsed, "$[1]", "string") == "end") & item("$[2]").isNull()

    def field(name: str, kind: str) -> Column:
        path = f"$[0].{name}"
        fits = F.schema_of_variant(item(path)).rlike(_JSON_TYPES[kind])
        return F.when(whole & fits, F.try_variant_get(parsed, path, kind))

    return {f.name: field(f.name, f.dataType.simpleString()) for f in CUSTOMER_ORDER_PAYLOAD.fields}
