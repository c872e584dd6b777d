"""Reading JSON response bodies of the weather API with Spark's VARIANT type.

A body is accepted when the whole of it is one valid JSON array; repeated keys in an
object are valid, and the last one counts.  Each element that is a JSON
object is one record; ``flight_id``, ``weather_conditions`` and ``updated_at`` take the
value as sent (a non-string value gives its JSON text, missing or null gives null)
and ``delay_minutes`` is a JSON number as a double (anything else gives null).
Parsing happens on the executors, one body at a time, never on the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

TEXT_FIELDS = ("flight_id", "weather_conditions", "updated_at")
NUMBER_FIELD = "delay_minutes"

# Variant scalar types that are JSON numbers.
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def json_array_elements(body: Column | str) -> Column:
    """``array<variant>`` of an accepted body's elements (null when it is not a JSON array)."""
    c = F.col(body) if isinstance(body, str) else body
    return F.try_variant_get(F.try_parse_json(c), "$", "array<variant>")


def is_json_array(body: Column | str) -> Column:
    """True when the whole body is one valid JSON array.

    The parser stops behind the first complete value, so text that follows an array would pass
    unseen.  The body is therefore parsed as the first of two elements of another array.  The second
    is a random text, so that no body can end that array itself.
    """
    c = F.col(body) if isinstance(body, str) else body
    end = uuid.uuid4().hex
    pair = F.try_parse_json(F.concat(F.lit("["), c, F.lit(f',"{end}"]')))
    closed = F.try_variant_get(pair, "$[1]", "string") == end
    return F.coalesce(closed & F.try_variant_get(pair, "$[0]", "array<variant>").isNotNull(), F.lit(False))


def allow_repeated_keys(spark: SparkSession) -> None:
    """Let the session parse JSON objects with repeated keys, which the API sends at times."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def is_json_object(element: Column) -> Column:
    return F.schema_of_variant(element).startswith("OBJECT")


def json_type(value: Column) -> Column:
    """JSON type of a variant: string, number, boolean, object, array or null."""
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (
        F.when(kind == "VOID", "null")
        .when(kind.isin("STRING", "BOOLEAN"), F.lower(kind))
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def weather_record(element: Column) -> Column:
    """Struct of the four record fields of one array element (assumed an object)."""
    cols = [F.try_variant_get(element, f"$.{f}", "string").alias(f) for f in TEXT_FIELDS]
    number = F.variant_get(element, f"$.{NUMBER_FIELD}", "variant")
    delay = F.when(
        F.schema_of_variant(number).rlike(_NUMERIC_VARIANT),
        F.try_variant_get(number, "$", "double"),
    )
    return F.struct(*cols, delay.alias(NUMBER_FIELD))
