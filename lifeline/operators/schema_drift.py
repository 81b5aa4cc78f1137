"""Compare untyped JSON objects with a declared schema, field by field."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, DataType, DoubleType, FloatType, IntegralType, StringType, StructType,
)

FINDING = "array<struct<field:string,finding:string>>"


def _none() -> Column:
    return F.array().cast(FINDING)


def _report(paths: Column, finding: str) -> Column:
    return F.transform(paths, lambda path: F.struct(path.alias("field"), F.lit(finding).alias("finding")))


def _has_type(value: Column, declared: DataType) -> Column:
    found = F.schema_of_variant(value)
    if isinstance(declared, StringType):
        return found == "STRING"
    if isinstance(declared, BooleanType):
        return found == "BOOLEAN"
    if isinstance(declared, IntegralType):
        return found == "BIGINT"
    if isinstance(declared, (DoubleType, FloatType)):
        return found.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL.*)$")
    if isinstance(declared, ArrayType):
        return found.startswith("ARRAY")
    if isinstance(declared, StructType):
        return found.startswith("OBJECT")
    raise ValueError(f"JSON has no type for {declared.simpleString()}")


def _findings(value: Column, declared: DataType, path: str) -> Column:
    """What is wrong with ``value`` and all below it; NULL is always right."""
    below = _none()
    if isinstance(declared, ArrayType):
        elements = F.try_variant_get(value, "$", "array<variant>")
        below = F.flatten(F.transform(elements, lambda x: _findings(x, declared.elementType, path)))
    elif isinstance(declared, StructType):
        # The fields are looked at many times, so they are taken apart once.
        fields = F.array(F.try_variant_get(value, "$", "map<string,variant>"))
        below = F.flatten(F.transform(fields, lambda held: _field_findings(held, declared, path)))
    wrong = F.array(F.struct(F.lit(path).alias("field"), F.lit("wrong_type").alias("finding")))
    return F.when(value.isNull() | F.is_variant_null(value), _none()) \
        .when(~_has_type(value, declared), wrong).otherwise(F.coalesce(below, _none()))


def _field_findings(held: Column, declared: StructType, path: str) -> Column:
    prefix = f"{path}." if path else ""
    names = F.array(*[F.lit(name) for name in declared.names])
    full = lambda found: F.transform(found, lambda name: F.concat(F.lit(prefix), name))
    parts = [_report(full(F.array_except(F.map_keys(held), names)), "unknown"),
             _report(full(F.array_except(names, F.map_keys(held))), "missing")]
    parts += [_findings(F.try_element_at(held, F.lit(f.name)), f.dataType, prefix + f.name) for f in declared.fields]
    return F.concat(*parts)


def schema_drift(objects: DataFrame, json: str, declared: StructType, keys: list[str]) -> DataFrame:
    """Count the objects in column ``json`` (text) that depart from ``declared``.

    One row per ``keys``, ``field`` (dotted path; elements of a list share the path of
    the list) and ``finding``: unknown (not declared), missing (declared but
    absent) or wrong_type.  An object counts once for each finding.  NULL is of every type,
    and nothing below a NULL or absent value is missing.  Text that is not JSON, or
    no object, is a wrong type at the empty path.
    """
    value = F.try_parse_json(F.col(json))
    found = F.when(F.col(json).isNotNull() & value.isNull(), F.array(F.struct(
        F.lit("").alias("field"), F.lit("wrong_type").alias("finding")))).otherwise(_findings(value, declared, ""))
    return objects.select(*keys, F.explode(F.array_distinct(found)).alias("found")) \
        .groupBy(*keys, "found.field", "found.finding").agg(F.count("*").alias("objects"))
