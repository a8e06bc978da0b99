"""Strict parsing of JSON documents with elements of arbitrary type."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_array(body: Column, element_type: str) -> Column:
    """Parse ``body`` as a single JSON array, or return null if invalid. Elements of the wrong type become null.

    Each element is parsed as a separate variant, so Spark's variant size limit does not apply to the whole array.
    Spark's parser ignores anything after the first value. To detect trailing content, the body is wrapped in a pair
    with its own hash as a checksum, which is parsed as the second element only if nothing follows the array.
    """
    checksum = F.xxhash64(body)

    def validate_and_extract(pair: Column) -> Column:
        checksum_matches = (
            F.try_variant_get(F.get(F.get(pair, 1), 0), "$", "bigint") == checksum
        )
        return F.when(
            checksum_matches,
            F.transform(
                pair[0], lambda element: F.try_variant_get(element, "$", element_type)
            ),
        )

    # Bind the parsed pair to a lambda argument so it can be referenced twice but is parsed only once.
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(",["), checksum.cast("string"), F.lit("]]")
    )
    return F.transform(
        F.array(
            F.from_json(wrapped_json, "array<array<variant>>", _STRICT_JSON_OPTIONS)
        ),
        validate_and_extract,
    )[0]


def json_array_size(body: Column) -> Column:
    """Return the number of elements, or null if ``body`` is not a single valid JSON array."""
    return F.array_size(parse_json_array(body, "boolean"))


def json_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for numbers and all other types."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
