"""JSON kinds over Spark's VARIANT values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


_KINDS = {"OBJECT": "object", "ARRAY": "array", "STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def kind(v: Column) -> Column:
    """JSON type of a variant value: object, array, string, number, boolean or null.
    A SQL null (absent value) gives SQL null.  The variant's schema is computed
    once; a map lookup turns its head into the kind (other heads are numbers)."""
    head = F.substring_index(F.schema_of_variant(v), "<", 1)
    names = F.create_map(*[x for k, n in _KINDS.items() for x in (F.lit(k), F.lit(n))])
    return F.when(v.isNotNull(), F.coalesce(F.try_element_at(names, head), F.lit("number")))


def as_string(v: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))
