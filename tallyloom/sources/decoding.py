"""The decoder of Spark's image data source, exposed as a column expression.

The data source only accepts a list of paths held on the driver, and Spark has no public function
to decode a binary column. The decoder call is therefore built from Catalyst object expressions.
These are Spark internals, so any version other than the one this module was written for is
rejected.
"""

from __future__ import annotations

from typing import Any

from pyspark.ml.image import ImageSchema
from pyspark.sql import Column, SparkSession

SPARK_VERSION = "4.1"


def decode_images(spark: SparkSession, content: Column) -> Column:
    """Decode ``content`` into an array of one image, or an empty array if decoding fails.

    The image struct has the data source's fields ``height``, ``width``, ``nChannels``, ``mode``
    and ``data``.
    """
    if not spark.version.startswith(f"{SPARK_VERSION}."):
        raise RuntimeError(
            f"Decoding images needs Spark {SPARK_VERSION}, not {spark.version}"
        )
    spark_pkg = spark._jvm.org.apache.spark
    expressions = spark_pkg.sql.catalyst.expressions
    types = spark_pkg.sql.types
    expr_utils = spark_pkg.sql.classic.ExpressionUtils
    to_seq = spark._jvm.PythonUtils.toSeq
    literal = getattr(getattr(expressions, "Literal$"), "MODULE$")

    def load_class(class_name: str) -> Any:
        return spark_pkg.util.Utils.classForName(class_name, True, False)

    def invoke(target: Any, method: str, return_type: Any, *args: Any) -> Any:
        data_type = (
            types.ObjectType(load_class(return_type))
            if isinstance(return_type, str)
            else return_type
        )
        return expressions.objects.Invoke(
            target, method, data_type, to_seq(list(args)), to_seq([]), True, True, True
        )

    # The decoder is a non-serialisable Scala object, so each task looks it up by reflection.
    decoder_class = "org.apache.spark.ml.image.ImageSchema$"
    placeholder = literal.fromObject("")
    field_name = literal.fromObject("MODULE$")
    module_field = invoke(
        literal.fromObject(load_class(decoder_class)),
        "getField",
        "java.lang.reflect.Field",
        field_name,
    )
    decoder = invoke(module_field, "get", decoder_class, placeholder)
    decoded = invoke(
        decoder,
        "decode",
        "scala.Option",
        placeholder,
        expr_utils.expression(content._jc),
    )
    rows = invoke(decoded, "toList", "scala.collection.immutable.List")

    row_class = "org.apache.spark.sql.Row"
    row = expressions.objects.LambdaVariable(
        "row", types.ObjectType(load_class(row_class)), False, 1
    )
    image = invoke(row, "getStruct", row_class, literal.apply(0))
    fields = []
    for i, field in enumerate(ImageSchema.columnSchema):
        if field.name != "origin":
            data_type = types.DataType.fromJson(field.dataType.json())
            fields += [
                literal.apply(field.name),
                invoke(image, "get", data_type, literal.apply(i)),
            ]
    struct = expressions.CreateNamedStruct(to_seq(fields))
    as_array = spark._jvm.scala.Option.empty()
    return Column(
        expr_utils.column(expressions.objects.MapObjects(row, struct, rows, as_array))
    )
