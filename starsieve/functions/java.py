"""Compile the Java helpers at runtime with Spark's bundled Janino, so no build step is needed."""

import io
import threading
import zipfile
from functools import cache
from importlib import resources

from py4j.java_gateway import JavaGateway, JavaObject
from pyspark.sql import SparkSession

from starsieve.session import make_scratch_path
from starsieve.sources.filesystem import Location

_COMPILE_LOCK = threading.Lock()


@cache
def _compile_class(gateway: JavaGateway, name: str) -> JavaObject:
    compiler = gateway.jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath(f"{name}.java").read_text())
    return compiler


def _register_jar(spark: SparkSession, name: str, compiler: JavaObject) -> None:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(class_name.replace(".", "/") + ".class", bytes(bytecode))
    jar_file = Location(spark, make_scratch_path(spark, name, lasting=True) + ".jar")
    jar_file.create(buffer.getvalue())
    spark.sql(f'ADD JAR "{jar_file.uri()}"')


def create_java_instance(spark: SparkSession, java_class: str) -> JavaObject:
    """Compile and instantiate a class or ``Outer$Nested``, registering its JAR once per session."""
    name = java_class.partition("$")[0]
    conf_key = f"starsieve.shipped.{name}"
    with _COMPILE_LOCK:
        compiler = _compile_class(spark.sparkContext._gateway, name)
        if spark.conf.get(conf_key, None) is None:
            _register_jar(spark, name, compiler)
            spark.conf.set(conf_key, "true")
    return compiler.getClassLoader().loadClass(f"starsieve.{java_class}").newInstance()
